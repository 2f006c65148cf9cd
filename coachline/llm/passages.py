"""Passages of benchmark items inside documents, found by a multi-pattern search.

The alphabet of the search is words, so spacing, punctuation and case do not
hide a passage.  Every run of ``window`` consecutive words of an item is a
pattern; a shorter item is one pattern.  The search keeps three tables:

* a shift table says, for each pair of words, how far the text may move on
  because no pattern could end before;
* where the shift is zero, the last pair of words selects the patterns that
  end with it;
* those patterns are compared with the text word by word.

All documents of a batch are searched in step: one cursor for each stretch of
text, moved by array operations, so most words are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from coachline.functions.workers import ship_with_job
from coachline.llm.tables import read
from coachline.session import written
from coachline.llm.words import PUNCTUATION, WordHasher, runs_of

ship_with_job(__name__)

#: Characters of item text searched for in one pass; bounds what each task is sent.
PASS_CHARS = 8_000_000
STRETCH = 512
FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


class PatternSet:
    """Patterns of one length over a flat array of item words."""

    BITS = 18

    def __init__(self, words: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int):
        self.words, self.length = words, length
        self.block = min(2, length)
        ends = self.key(words, starts + length - 1)
        order = np.argsort(ends, kind="stable")
        self.ends, self.starts, self.owners = ends[order], starts[order], owners[order]
        self.far = length - self.block + 1
        self.shifts = np.full(1 << self.BITS, self.far, dtype=np.int64)
        for back in range(self.far - 1, -1, -1):
            self.shifts[self.slot(self.key(words, starts + length - 1 - back))] = back

    def key(self, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The block of words that ends at each position, as one number."""
        if self.block == 1:
            return words[last]
        return words[last - 1] * np.uint64(3) + words[last]

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.BITS)).astype(np.int64)

    def search(self, text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and item of every occurrence; ``at`` bounds the documents in ``text``."""
        room = np.maximum(np.diff(at) - self.length + 1, 0)
        parts = -(-room // STRETCH)
        begin = np.repeat(at[:-1], parts) + spread(parts) * STRETCH + self.length - 1
        stop = np.minimum(begin + STRETCH, np.repeat(at[1:], parts))
        found, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(begin):
            keys = self.key(text, begin)
            move = self.shifts[self.slot(keys)]
            ready = np.flatnonzero(move == 0)
            if len(ready):
                first, owner = self.compare(text, begin[ready], keys[ready])
                found.append(first)
                owners.append(owner)
            begin = begin + np.maximum(move, 1)
            open_ = begin < stop
            begin, stop = begin[open_], stop[open_]
        return np.concatenate(found), np.concatenate(owners)

    def compare(self, text: np.ndarray, last: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.searchsorted(self.ends, keys, "left")
        count = np.searchsorted(self.ends, keys, "right") - low
        pattern = np.repeat(low, count) + spread(count)
        first = np.repeat(last, count) - self.length + 1
        for k in range(self.length):
            same = text[first + k] == self.words[self.starts[pattern] + k]
            first, pattern = first[same], pattern[same]
        return first, self.owners[pattern]


class PassageFinder:
    def __init__(self, ids: list[str], texts: list[str | None], window: int):
        self.ids, self.window = np.array(ids, dtype=object), window
        words, at = WordHasher(PUNCTUATION)(pa.array(texts, type=pa.large_string()))
        size = np.diff(at)
        self.sets = []
        for length in np.unique(np.minimum(size[size > 0], window)):
            mine = np.flatnonzero(size >= window if length == window else size == length)
            many = size[mine] - length + 1
            starts = np.repeat(at[:-1][mine], many) + spread(many)
            self.sets.append(PatternSet(words, starts, np.repeat(mine, many), int(length)))

    def __call__(self, columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(PUNCTUATION)
        for column in columns:
            text, at = hasher(column)
            yield self.rows(text, at)

    def rows(self, text: np.ndarray, at: np.ndarray) -> pa.Array:
        edge = np.zeros(len(text) + 1, dtype=np.int64)
        pairs = [np.zeros((0, 2), np.int64)]
        for patterns in self.sets:
            first, owner = patterns.search(text, at)
            np.add.at(edge, first, 1)
            np.add.at(edge, first + patterns.length, -1)
            doc = np.searchsorted(at, first, "right") - 1
            pairs.append(np.unique(np.stack([doc, owner], axis=1), axis=0))
        hit = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
        turns = hit[1:] != hit[:-1]
        inner = at[1:-1][hit[at[1:-1]] & hit[at[1:-1] + 1]]
        opens = np.union1d(np.flatnonzero(turns & hit[1:]), inner)
        closes = np.union1d(np.flatnonzero(turns & hit[:-1]), inner)
        doc = np.searchsorted(at, opens, "right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(opens - at[doc]), pa.array(closes - at[doc])], names=["start", "end"]
        )
        pairs = np.unique(np.concatenate(pairs), axis=0)
        rows = np.arange(len(at))
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(at)),
                pa.ListArray.from_arrays(np.searchsorted(doc, rows).astype(np.int32), spans),
                pa.ListArray.from_arrays(
                    np.searchsorted(pairs[:, 0], rows).astype(np.int32),
                    pa.array(self.ids[pairs[:, 1]], type=pa.string()),
                ),
            ],
            names=["n_words", "spans", "items"],
        )


def finders(items: DataFrame, window: int, id_col: str, text_col: str) -> list[Column]:
    """One search function for each pass over the items; all but huge benchmarks need one pass."""
    items = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = chars // PASS_CHARS + 1
    out = []
    for k in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        finder = PassageFinder([r.id for r in rows], [r.text for r in rows], window)
        out.append(arrow_udf(finder.__call__, FOUND, ArrowUDFType.SCALAR_ITER))
    return out


def merged(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones joined."""
    none = F.array().cast("array<struct<start:long,end:long>>")
    return F.aggregate(
        F.array_sort(spans),
        none,
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] <= F.element_at(done, -1)["end"]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["start"].alias("start"),
                        F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Per document: ``n_words``, the word ``spans`` that repeat an item, and those ``items``' ids.

    Null and empty texts have no words and no spans; an item without words is
    never found, one without id goes by the empty string, and repeated items
    count once.  Ids of documents are unique.  Other columns are ignored.
    """
    ready = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = [ready.select("doc_id", f("text").alias("f")).select("doc_id", "f.*") for f in finders(items, window, item_id, item_text)]
    if len(found) == 1:
        return found[0]
    parts = [written(x, "passages") for x in found]
    every = parts[0]
    for x in parts[1:]:
        every = every.unionByName(x)
    return every.groupBy("doc_id").agg(
        F.first("n_words").alias("n_words"),
        merged(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.flatten(F.collect_list("items")).alias("items"),
    )


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no benchmark passage occurs, with all their columns."""
    for k, f in enumerate(finders(items, window, "item_id", "text")):
        docs = docs if k == 0 else written(docs, "passages")
        docs = docs.filter(F.size(f("text")["spans"]) == 0)
    return docs


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of ten words or more from the benchmark, and of which items."""
    found = find_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    ids = F.array_sort(F.array_distinct("items"))
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
