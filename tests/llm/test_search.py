"""Ranked search equals a plain loop over all items, terms and documents."""

import math
import random
import re
from collections import Counter

import numpy as np

from coachline.llm import search
from coachline.llm.search import SharedSums

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall((text or "").encode().lower().decode())


def ranked(docs, items, top=50):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, wanted in asked.items():
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // max(1, total)
            score = 0
            for t in wanted & c.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, k, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def run(docs, items, **options):
    return sorted((tuple(r) for r in search.search(docs, items, **options).collect()), key=str)


def test_made_up_documents(spark, monkeypatch):
    monkeypatch.setattr(search, "SIDE_BY_SIDE", 7)
    rnd = random.Random(2)
    words = ["Bus", "bus", "stop", "é", "É", "7", "a_b", "x-y", *(f"w{k}" for k in range(30))]
    docs = [(k, " ".join(rnd.choices(words, k=rnd.choice([1, 3, 20])))) for k in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "!?"), (1003, "w1 " * 5000), *((2000 + k, "w2 w3") for k in range(80))]
    items = [(f"i{k}", " ".join(rnd.choices(words, k=rnd.choice([1, 4, 12])))) for k in range(25)]
    items += [items[0], ("i1", "other w5"), (None, "bus w2"), ("none", None), ("nowhere", "zebra")]
    d = spark.createDataFrame([(*x, "z") for x in docs], "doc_id long, text string, item_id string").repartition(5)
    i = spark.createDataFrame([(*x, 1) for x in items], "item_id string, text string, doc_id int")
    want = ranked(docs, items)
    assert run(d, i) == want
    assert run(d, i, top=3) == ranked(docs, items, 3)
    monkeypatch.setattr(search, "PASS_CHARS", 300)
    assert run(d, i) == want
    assert run(d.limit(0), i) == run(d, i.limit(0)) == []


def test_shared_sums_add_every_term_once():
    rnd = random.Random(1)
    items = [sorted(rnd.sample(range(40), rnd.choice([0, 1, 5, 20]))) for _ in range(60)]
    sums, values = SharedSums(items, 40), np.array([[rnd.randrange(1000) for _ in range(9)] for _ in range(40)])
    assert (sums(values) == np.array([values[x].sum(axis=0) for x in items])).all()
    additions = len(sums.pairs) + sum(max(0, len(x) - 1) for x in sums.items)
    assert additions < 0.7 * sum(max(0, len(x) - 1) for x in items)


def test_real_documents(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    want = ranked(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert sorted((tuple(r) for r in search.benchmark_matches(spark, sf0001).collect()), key=str) == want
