"""Ranked word search: the best documents for each of many items at once.

A document's score for an item is a sum over the item's terms, and items share
many terms.  Pairs of terms that several items have in common are therefore
added up once: the pair that most items share becomes a sum of its own, which
stands for both terms in these items and can be paired again, until no two are
shared any more.  What results is a graph whose leaves are terms, whose inner
nodes are partial sums, and in which every item adds up a few nodes.

Documents are read twice.  The first pass keeps each document's length and the
terms that any item asks for.  Once the corpus is counted, the second pass
takes these short rows, fills in the graph for a few hundred documents at a
time, and keeps the best documents of each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachline.functions.workers import ship_with_job
from coachline.llm.tables import read
from coachline.llm.words import PUNCTUATION, WordHasher, portions
from coachline.session import written

ship_with_job(__name__)

#: Documents that are scored side by side, and characters of item text searched for in one pass.
SIDE_BY_SIDE, PASS_CHARS = 512, 1_000_000

POSTINGS = "doc_id long, n_terms long, terms binary, counts binary"


class SharedSums:
    """Items as sums over a graph of shared partial sums.

    Node ``k`` below ``n_terms`` is a term, the others add up the two nodes in ``pairs``.
    """

    def __init__(self, items: list[list[int]], n_terms: int):
        self.n_terms, self.pairs = n_terms, []
        self.items = [set(x) for x in items]
        holders: dict[int, set[int]] = {}
        for k, terms in enumerate(self.items):
            for t in terms:
                holders.setdefault(t, set()).add(k)
        shared = Counter((a, b) for terms in self.items for a in terms for b in terms if a < b and len(holders[a]) > 1 < len(holders[b]))
        levels: dict[int, list[tuple[int, int]]] = {}
        for pair, n in shared.items():
            levels.setdefault(n, []).append(pair)
        for n in range(max(levels, default=0), 1, -1):
            todo = sorted(levels.pop(n, []))
            while todo:
                a, b = todo.pop()
                both = holders[a] & holders[b]
                if len(both) < n:  # a term has gone into another sum since
                    if len(both) > 1:
                        levels.setdefault(len(both), []).append((a, b))
                    continue
                node = n_terms + len(self.pairs)
                self.pairs.append((a, b))
                together: Counter[int] = Counter()
                for k in both:
                    self.items[k] -= {a, b}
                    together.update(self.items[k])
                    self.items[k].add(node)
                holders[a] -= both
                holders[b] -= both
                holders[node] = both
                for other, m in together.items():
                    if m == n:
                        todo.append((other, node))
                    elif m > 1:
                        levels.setdefault(m, []).append((other, node))
        self.items = [np.array(sorted(x), np.int64) for x in self.items]

    def __call__(self, terms: np.ndarray) -> np.ndarray:
        """One row for each item from one row for each term; columns are documents."""
        nodes = np.empty((self.n_terms + len(self.pairs), terms.shape[1]), np.int64)
        nodes[: self.n_terms] = terms
        for k, (a, b) in enumerate(self.pairs, self.n_terms):
            np.add(nodes[a], nodes[b], out=nodes[k])
        out = np.zeros((len(self.items), terms.shape[1]), np.int64)
        for k, x in enumerate(self.items):
            if len(x):
                nodes[x].sum(axis=0, out=out[k])
        return out


def find_terms(vocabulary: np.ndarray):
    """Each document's number of terms, and those among the sorted hashes in ``vocabulary`` with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION)
        names = [part.split()[0] for part in POSTINGS.split(", ")]
        for batch in batches:
            done = 0
            for texts in portions(batch.column(1)):
                words, at = hasher(texts)
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == words)
                doc = np.searchsorted(at, known, "right") - 1
                keys, counts = np.unique(doc * len(vocabulary) + place[known], return_counts=True)
                cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * len(vocabulary))
                terms, counts = (keys % len(vocabulary)).astype("<i4"), counts.astype("<i4")
                parts = list(zip(cuts, cuts[1:]))
                columns = [
                    batch.column(0).slice(done, len(texts)), pa.array(np.diff(at)),
                    *(pa.array([x[a:b].tobytes() for a, b in parts], pa.binary()) for x in (terms, counts)),
                ]
                done += len(texts)
                yield pa.record_batch(columns, names=names)

    return run


def count_documents(n_vocabulary: int):
    """How many documents of a task hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_vocabulary, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=n_vocabulary)
        some = np.flatnonzero(held)
        yield pa.record_batch([pa.array(some), pa.array(held[some])], names=["term", "n"])

    return run


def best_documents(sums: SharedSums, ids: list, weights: np.ndarray, n_docs: int, all_terms: int, top: int):
    """The ``top`` documents of each item within one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(ids), np.int64)
        kept = np.zeros((3, 0), np.int64)  # item, document, score
        found, waiting = [], 0
        for batch in batches:
            for low in range(0, len(batch), SIDE_BY_SIDE):
                part = batch.slice(low, SIDE_BY_SIDE)
                terms, counts = part.column(2).to_pylist(), part.column(3).to_pylist()
                doc = np.repeat(np.arange(len(part)), [len(x) // 4 for x in terms])
                term, tf = (np.frombuffer(b"".join(x), "<i4").astype(np.int64) for x in (terms, counts))
                length = 50 + 50 * part.column(1).to_numpy() * n_docs // max(1, all_terms)
                values = np.zeros((sums.n_terms, len(part)), np.int64)
                values[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[doc]))
                scores = sums(values)
                item, doc = np.nonzero(scores >= least[:, None])
                found.append(np.stack([item, part.column(0).to_numpy()[doc], scores[item, doc]]))
                waiting += len(item)
                if waiting > 20 * top * len(ids):
                    kept, found, waiting = first_of_each(np.concatenate([kept, *found], axis=1), top), [], 0
                    at = np.flatnonzero(np.bincount(kept[0], minlength=len(ids)) == top)
                    least[at] = kept[2][np.searchsorted(kept[0], at, "right") - 1]
        kept = first_of_each(np.concatenate([kept, *found], axis=1), top)
        columns = [pa.array([ids[k] for k in kept[0]], pa.string()), pa.array(kept[1]), pa.array(kept[2])]
        yield pa.record_batch(columns, names=["item_id", "doc_id", "score"])

    return run


def first_of_each(rows: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` columns of every item by falling score, then rising document id."""
    rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
    return rows[:, np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0]) < top]


def search_pass(docs: DataFrame, items: list, top: int) -> DataFrame:
    """Candidates for the best documents of ``items`` (id and texts): the best of every task."""
    hasher = WordHasher(PUNCTUATION)
    words, at = hasher(pa.array([" ".join(x.texts) for x in items], pa.large_string()))
    vocabulary, terms = np.unique(np.append(words, np.uint64(0)), return_inverse=True)
    asked = [np.unique(terms[a:b]).tolist() for a, b in zip(at, at[1:])]

    postings = written(docs.mapInArrow(find_terms(vocabulary), POSTINGS), "postings")
    n_docs, all_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    counts = postings.select("terms").mapInArrow(count_documents(len(vocabulary)), "term long, n long")
    for term, n in counts.groupBy("term").agg(F.sum("n")).collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    best = best_documents(SharedSums(asked, len(vocabulary)), [x.id for x in items], weights, n_docs, all_terms, top)
    return postings.mapInArrow(best, "item_id string, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z as a-z.
    A rare term weighs more, repeats count ever less, and long documents need more of them.
    Equal scores are ranked by ``doc_id``; documents without any of an item's terms are left out.
    Null texts have no terms.  Rows with one ``item_id``, null included, are one item that has the
    terms of all of them.  A document that is given twice is ranked twice.  Other columns are ignored.

    Items are searched for in passes of about ``PASS_CHARS`` characters, which bounds what each task is sent.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    own_type = items.schema["item_id"].dataType
    items = items.groupBy(F.col("item_id").cast("string").alias("id")).agg(F.collect_set("text").alias("texts"))
    chars = items.agg(F.sum(F.length(F.array_join("texts", " ")))).first()[0] or 0
    passes = chars // PASS_CHARS + 1
    blocks = [items.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).collect() for k in range(passes)]
    found = reduce(DataFrame.unionByName, [search_pass(docs, block, top) for block in blocks])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select(F.col("item_id").cast(own_type).alias("item_id"), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search(read(spark, root, "documents"), read(spark, root, "benchmark"))
