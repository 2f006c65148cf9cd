"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from coachline.llm import near_duplicates as nd
from coachline.llm.components import components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(docs):
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_texts(seed):
    """Groups of edited copies of all sizes, some sharing a passage, and odd texts."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n\t", "One two", "one  TWO", "one", "É", "é", "a b c d e", "a b c d e f"]
    for length in (6, 12, 30, 60, 70, 100, 150, 400, 1500):
        for _ in range(3):
            base = [word() for _ in range(length)] + (passage if rnd.random() < 0.5 else [])
            for _ in range(rnd.choice([1, 4, 25])):
                copy = list(base)
                for _ in range(rnd.randint(0, max(1, length // 28))):
                    copy[rnd.randrange(len(copy))] = word()
                texts.append(" ".join(copy))
    rnd.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("seed", [1, 2])
def test_every_link_counts(spark, seed):
    docs = made_up_texts(seed)
    got = nd.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == expected(docs)


def test_blocks_of_a_family_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_ROWS", 7)
    docs = made_up_texts(3)
    got = nd.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == expected(docs)


def test_shared_passages_alone_bring_no_documents_together(spark):
    rnd = random.Random(6)
    words = lambda n: " ".join("".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    passages = [words(30), words(30)]
    texts = [" ".join([*passages, words(40)]) for _ in range(60)]
    near = [texts[0] + " one", texts[0] + " one more"]
    docs = spark.createDataFrame(list(enumerate(texts + near)), "doc_id long, text string")
    sets = docs.select("doc_id", arrow_udf(nd.describe_sets, "n long, set long", ArrowUDFType.SCALAR_ITER)("text").alias("s"))
    classes = sets.select("s.set", F.col("doc_id").alias("first"))
    ids = {r["set"]: r["first"] for r in classes.collect()}
    families = components(nd.candidate_edges(docs, classes)).collect()
    assert {ids[r.node] for r in families} == {0, 60, 61}


def test_sets_of_a_run_are_tied_across_batches():
    made = [(run, 10 * run + k, 10, nd.bit_sketch(np.arange(10, dtype=np.uint64) << np.uint64(32))) for run in (1, 2, 3) for k in range(7)]
    rows = pa.record_batch([pa.array(c) for c in zip(*made)], names=["run", "set", "n", "bits"])
    for size in (1, 4, 7, 30):
        got = [e for b in nd.tie_by_runs(rows.slice(k, size) for k in range(0, 21, size)) for e in zip(*(c.to_pylist() for c in b.columns))]
        assert sorted(got) == [(10 * run, 10 * run + k) for run in (1, 2, 3) for k in range(1, 7)]


def test_one_of_each_keeps_columns_and_the_smallest_id(spark):
    rows = [(3, "a b c d e f", 1, None), (2, "a b c d e f", 2, "x"), (4, None, 3, "y"), (5, None, 4, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, component_id string")
    kept = nd.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5]


def test_one_of_each_tells_rows_with_one_id_apart(spark):
    text, other = "a b c d e f", "u v w x y z"
    rows = [(1, text), (1, text), (5, text), (5, other), (7, other), (None, other), (None, "alone"), (9, None), (9, None)]
    kept = nd.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, text), (5, other), (None, "alone"), (9, None), (9, None)], key=str)


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(200)] + [(500, 501), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(201)} | {500: 500, 501: 500}


def test_components_with_hubs(spark):
    rnd = random.Random(4)
    edges = [(0, k) for k in range(1, 300)] + [(k, 999) for k in range(400, 700)] + [(0, 0), (299, 350), (350, 360)]
    edges += [(rnd.randrange(2000, 2400), rnd.randrange(2000, 2400)) for _ in range(150)]
    root = {k: k for e in edges for k in e if e[0] != e[1]}
    for _ in root:
        before = dict(root)
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    assert {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()} == root
