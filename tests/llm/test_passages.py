"""Benchmark passages in documents, against a search that tries every position."""

import hashlib
import random
import re

from coachline.llm import passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(docs, items, window):
    out = {}
    known = {i: WORD.findall(lower(t)) for i, t in items}
    for doc_id, text in docs:
        words = WORD.findall(lower(text))
        hit, found = set(), set()
        for item, w in known.items():
            n = min(window, len(w))
            runs = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if n else set()
            for k in range(len(words) - n + 1 if n else 0):
                if tuple(words[k : k + n]) in runs:
                    hit |= set(range(k, k + n))
                    found.add(str(item))
        out[doc_id] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def sample(seed):
    # Invented words of few letters, so that parts of passages also occur by chance.
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["a", "b", "é", "D4", "ab"])
    items = [(k, " ".join(word() for _ in range(rnd.choice([1, 3, 9, 10, 11, 30])))) for k in range(2, 14)]
    items += [(20, items[0][1]), (21, ""), (22, None), (23, "., !")]
    docs = [(k, "-".join(word() for _ in range(rnd.choice([0, 1, 5, 40, 1200])))) for k in range(40)]
    docs += [(100 + k, f"x y {t.upper()}, z!" if t else t) for k, t in items]
    return docs, items


def run(spark, root, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return {r[0]: tuple(r)[1:] for r in passages.benchmark_overlap(spark, str(root)).collect()}


def test_every_occurrence_is_found(spark, tmp_path):
    docs, items = sample(1)
    assert run(spark, tmp_path, docs, items) == expected(docs, items, 10)


def test_several_passes_give_the_same(spark, tmp_path, monkeypatch):
    docs, items = sample(2)
    monkeypatch.setattr(passages, "PASS_CHARS", 200)
    assert run(spark, tmp_path, docs, items) == expected(docs, items, 10)


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path / "a", [], [(1, "a b")]) == {}
    assert run(spark, tmp_path / "b", [(1, "a b")], [])[1][:3] == (2, 0, 0)


def test_removal_keeps_clean_documents_and_their_columns(spark):
    docs = spark.createDataFrame(
        [(1, "one two three four", "n", 1), (2, None, "n", 2), (3, "zero one two", "n", 3)],
        "doc_id long, text string, items string, n_words int",
    )
    items = spark.createDataFrame([(1, "Two, three")], "item_id long, text string")
    kept = passages.without_passages(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
