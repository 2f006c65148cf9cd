"""Token sequences of a fixed size, filled with whole documents.

Texts are tokenized and closed with an end id; a document that exceeds the
sequence size is cut, all but its first piece being full.  Pieces are then
packed best fit, longest first: a segment tree counts the open sequences by
the room they have left, so the tightest one that still takes a piece is found
in logarithmic time.

Pieces are dealt at random into groups of about ``GROUP`` rows, packed side by
side.  With thousands of pieces each, a group leaves at most a few sequences
open that another group could have filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.functions.workers import ship_with_job
from coachline.llm.byte_pairs import BytePairs, vocabulary
from coachline.llm.tables import read
from coachline.session import written

ship_with_job(__name__)

SIZE = 2048
GROUP = 20_000
END = 0


def tokenize(docs: DataFrame, size: int = SIZE, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """Pieces of each document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (32-bit, little-endian).

    A null text counts as empty and is one piece that holds only the end id.
    """
    ranks = ranks or vocabulary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = BytePairs(ranks).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(encode(text or ""), np.uint32(END)).astype("<u4")
                edges = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class OpenSequences:
    """Sequences by the room they have left, under a segment tree that counts them."""

    def __init__(self, size: int):
        self.size, self.leaves = size, 1 << size.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]
        self.made = 0

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The least room that takes ``length``, or None."""
        tree, node = self.tree, length + self.leaves
        if not tree[node]:
            while node & 1 or not tree[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that takes a piece, and the piece's offset there."""
        room = self.tightest(length)
        if room is None:
            room, number = self.size, self.made
            self.made += 1
        else:
            number = self.by_room[room].pop()
            self._count(room, -1)
        if room > length:
            self.by_room[room - length].append(number)
            self._count(room - length, 1)
        return number, self.size - room


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each; every length is from 1 to ``size``."""
    pieces = written(pieces, "pieces")
    groups = pieces.count() // GROUP + 1
    names = pieces.columns

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        open_ = OpenSequences(size)
        placed = [open_.place(n) for n in table["length"].to_pylist()]
        first = table["_group"][0].as_py() << 32
        return (
            table.select(names)
            .append_column("sequence_id", pa.array([first + x[0] for x in placed], pa.int64()))
            .append_column("offset", pa.array([x[1] for x in placed], pa.int64()))
        )

    schema = ", ".join(f"`{n}` {t}" for n, t in [*pieces.dtypes, ("sequence_id", "long"), ("offset", "long")])
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("_group", group).groupBy("_group").applyInArrow(fill, schema)


def sequences(docs: DataFrame, size: int = SIZE, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, its ``ids`` and its documents in order."""
    pieces = written(tokenize(docs, size, ranks), "tokens")
    places = pack(pieces.drop("ids"), size).select("doc_id", "piece", "sequence_id", "offset")
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.join(places, ["doc_id", "piece"])
        .groupBy("sequence_id")
        .agg(parts.alias("p"))
        .select(
            "sequence_id",
            F.aggregate("p", F.lit(b""), lambda all_, x: F.concat(all_, x["ids"])).alias("ids"),
            F.col("p.doc_id").alias("doc_ids"),
        )
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    pieces = tokenize(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into as few 2048-token training sequences as best fit finds."""
    return pack_documents(read(spark, root, "documents"))
