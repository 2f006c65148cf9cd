"""How expected a text's words are, by stupid backoff over the whole corpus.

A word after another scores the share of that other word's occurrences that
it follows, as counted in all *other* documents; a pair that occurs nowhere
else backs off to 0.4 times the word's own share of the corpus.  Junk and rare
languages score low, boilerplate high.

Counts of words and of pairs are exact and grow with the corpus, so no task
has them all.  Documents are dealt into blocks, and a block counts each of its
words and pairs once.  These counts are cut by ranges of hashes; a range of all
blocks is added up in one place, and every block gets back the totals of what
it asked for.  The most common pair is thus one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.functions.workers import ship_with_job
from coachline.llm.tables import read
from coachline.llm.words import SPACES, WordHasher, portions, runs_of

ship_with_job(__name__)

BACKOFF = math.log(0.4)
#: Words in a block of documents, about 8 MB of text.
BLOCK_WORDS = 1_300_000
#: Hash ranges: at least so many, and more where one would hold over ``RANGE_WORDS`` of the corpus's words.
RANGE_BITS, RANGE_WORDS = 9, 4_000_000


def packed(values: np.ndarray) -> bytes:
    """64-bit values as eight planes of bytes: the upper ones hardly change, so they compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(SPACES)
    n = sum(len(hasher(part)[0]) for batch in batches for part in portions(batch.column(0)))
    yield pa.record_batch([pa.array([n], pa.int64())], names=["n"])


class Words:
    """All words of a block and the pairs they form, as hashes."""

    def __init__(self, texts: pa.ChunkedArray):
        hasher = WordHasher(SPACES)
        found = [hasher(part) for chunk in texts.chunks for part in portions(chunk)]
        words = np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in found)])
        sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(at) for _, at in found)])
        #: The row of each word.
        self.row = np.repeat(np.arange(len(sizes)), sizes)
        #: Places of the words that another one follows in their text.
        self.first = np.flatnonzero(self.row[:-1] == self.row[1:])
        self.n = len(words)
        self.hashes = np.concatenate([words, runs_of(words, 2)[self.first]])


def ask(bits: int):
    """A block's distinct words and pairs with their counts, one row for each range of hashes."""

    def count(table: pa.Table) -> pa.Table:
        keys, n = np.unique(Words(table["text"]).hashes, return_counts=True)
        ranges, starts = np.unique(keys >> np.uint64(64 - bits), return_index=True)
        cuts = [*starts.tolist(), len(keys)]
        parts = list(zip(cuts, cuts[1:]))
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()),
            "range": pa.array(ranges.astype(np.int64)),
            "keys": pa.array([packed(keys[a:b]) for a, b in parts], pa.binary()),
            "n": pa.array([packed(n[a:b]) for a, b in parts], pa.binary()),
        })

    return count


def add_up(table: pa.Table) -> pa.Table:
    """The rows of one range with the totals over all blocks in place of each block's own counts."""
    keys = [unpacked(x) for x in table["keys"].to_pylist()]
    n = np.concatenate([unpacked(x) for x in table["n"].to_pylist()])
    _, where = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(where, weights=n).astype(np.int64)[where]
    parts = np.split(total, np.cumsum([len(x) for x in keys])[:-1])
    return table.select(["block", "range"]).append_column("n", pa.array([packed(x) for x in parts], pa.binary()))


def score(all_words: int):
    """The scores of a block's documents from the totals of its words and pairs."""

    def judge(docs: pa.Table, totals: pa.Table) -> pa.Table:
        words = Words(docs["text"])
        keys, where = np.unique(words.hashes, return_inverse=True)
        found = totals.sort_by("range")["n"].to_pylist()
        total = np.concatenate([np.zeros(0, np.int64), *(unpacked(x).astype(np.int64) for x in found)])[where]
        row, first, logs = words.row, words.first, np.log(total[: words.n])

        _, same, own = np.unique(row[first] * len(keys) + where[words.n :], return_inverse=True, return_counts=True)
        others = total[words.n :] - own[same]
        known = others > 0
        scores = logs - math.log(max(1, all_words))
        scores[first + 1] = np.where(known, np.log(np.maximum(others, 1)) - logs[first], scores[first + 1] + BACKOFF)

        size = np.bincount(row, minlength=len(docs))
        mean = np.bincount(row, scores, len(docs)) / np.maximum(size, 1)
        return pa.table({
            "doc_id": docs["doc_id"],
            "n_words": pa.array(size, pa.int64()),
            "n_known": pa.array(np.bincount(row[first], known, len(docs)).astype(np.int64)),
            "score": pa.array(mean, pa.float64(), mask=size == 0),
        })

    return judge


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_known`` (words that follow their predecessor elsewhere too) and ``score``.

    The score is the mean natural logarithm per word.  Texts without words
    have none.  Ids are unique whole numbers; other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    all_words = docs.select("text").mapInArrow(count_words, "n long").agg(F.sum("n")).first()[0] or 0
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(2 * parts, all_words // BLOCK_WORDS + 1)
    bits = max(RANGE_BITS, (all_words // RANGE_WORDS).bit_length())

    # Both uses of the dealt documents have the same columns, so Spark shuffles the texts once.
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInArrow(ask(bits), "block long, range long, keys binary, n binary")
    totals = asked.groupBy("range").applyInArrow(add_up, "block long, range long, n binary")
    return (
        dealt.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(score(all_words), "doc_id long, n_words long, n_known long, score double")
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How expected each document's words are, judged by all other documents."""
    return score_documents(read(spark, root, "documents"))
