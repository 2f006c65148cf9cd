"""Backoff scores against a count in plain Python."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from coachline.llm import likelihood


def expected(docs):
    words = {k: (t or "").lower().split() for k, t in docs}
    single = Counter(w for x in words.values() for w in x)
    pairs = {k: Counter(zip(x, x[1:])) for k, x in words.items()}
    total = sum(pairs.values(), Counter())
    out = {}
    for k, x in words.items():
        score, known = math.log(single[x[0]] / single.total()) if x else None, 0
        for pair in zip(x, x[1:]):
            others = total[pair] - pairs[k][pair]
            known += others > 0
            score += math.log(others / single[pair[0]] if others else 0.4 * single[pair[1]] / single.total())
        out[k] = (len(x), known, score / len(x) if x else None)
    return out


def test_scores(spark):
    rnd = random.Random(2)
    word = lambda: "w" + str(int(rnd.expovariate(0.05)))
    docs = [(k, " ".join(word() for _ in range(rnd.choice([1, 2, 10, 300])))) for k in range(60)]
    docs += [(100, None), (101, ""), (102, "Alone"), (103, docs[5][1]), (104, "never seen words here"), (105, "w1 " * 30_000)]
    got = {r.doc_id: tuple(r)[1:] for r in likelihood.score_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    want = expected(docs)
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    for k, (_, _, score) in want.items():
        assert got[k][2] == (score if score is None else pytest.approx(score, abs=2e-3))


def test_every_word_has_its_own_count(spark):
    docs = [(k, " ".join(f"w{n}" for n in range(k * 10_000, (k + 1) * 10_000))) for k in range(40)]
    once = math.log(1 / 400_000) + 9_999 / 10_000 * math.log(0.4)
    got = likelihood.score_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.score for r in got} == {k: pytest.approx(once, abs=1e-6) for k in range(40)}


def test_a_common_pair_is_one_entry_per_block():
    block = pa.table({"text": ["common passage"] * 1000, "block": [3] * 1000})
    rows = likelihood.ask(likelihood.RANGE_BITS)(block).to_pylist()
    assert [n for r in rows for n in likelihood.unpacked(r["n"])] == [1000] * 3


def test_no_documents(spark):
    assert likelihood.score_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
