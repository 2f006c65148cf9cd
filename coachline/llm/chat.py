"""Conversations formatted for training as a prefix tree that holds shared turns once.

A turn reads ``<s>role<|>text</s>``; where a role or text holds one of these
marks, a backslash after its ``<`` keeps the two apart, and marks that already
have backslashes get one more, so the original comes back exactly.

Conversations are sorted by the hashes of their turns, which brings those that
start alike together.  Each one then adds only the turns that its predecessor
does not share; in this order the tree comes out depth first.  Every partition
of the sorted conversations is a stream of its own: it repeats the turns it
shares with the partition before once, and needs nothing from it.

Each row of the output is one turn: its token ids, its place in the stream, the
position its first token has in the conversation, the stream intervals of the
turns before it, to which attention is limited, and the tokens to learn from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachline.functions.workers import ship_with_job
from coachline.llm.byte_pairs import BytePairs, vocabulary
from coachline.session import written

ship_with_job(__name__)

OPEN, MIDDLE, CLOSE = "<s>", "<|>", "</s>"
MARK = re.compile(r"<(\\*)(s>|\|>|/s>)")
ESCAPED = re.compile(r"<\\(\\*)(s>|\|>|/s>)")
LEARNED = "assistant"

INTERVALS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
TREE = pa.schema(
    [
        ("stream", pa.int32()), ("rank", pa.int64()), ("depth", pa.int64()), ("ids", pa.binary()), ("start", pa.int64()),
        ("position", pa.int64()), ("attends", INTERVALS), ("learn_from", pa.int64()), ("learn_to", pa.int64()),
    ]
)
TREE_DDL = (
    "stream int, rank long, depth long, ids binary, start long, position long, "
    "attends array<struct<start:long,end:long>>, learn_from long, learn_to long"
)


def escape(text: str) -> str:
    return MARK.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1\2", text)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their ``depth`` from 0 and two hashes of role and text."""
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return rows.select(
        "conv_id", (F.row_number().over(order) - 1).cast("long").alias("depth"), "role", "text",
        F.array(F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "text", "role")).alias("hash"),
    )


def place_in_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted conversations, how many turns each shares with the one before, and whose last turn it ends on."""
    stream, rank, before, leaf = TaskContext.get().partitionId(), 0, np.zeros(0, np.int64), 0
    for batch in batches:
        rows = []
        for conv_id, path in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = path.values.to_numpy(zero_copy_only=False)
            least = min(len(own), len(before))
            other = np.flatnonzero(own[:least] != before[:least])
            shared = (int(other[0]) if len(other) else least) // 2
            leaf = leaf if 2 * shared == len(own) else rank
            rows.append((conv_id, stream, rank, shared, leaf, len(own) // 2))
            rank, before = rank + 1, own
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        names = ["conv_id", "stream", "rank", "shared", "leaf", "n_turns"]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)], names=names)


def order_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation's place in depth-first order.

    A conversation travels as the hashes of its turns only.  Equal ones are
    told apart by id, so a frequent one can spread over partitions.
    """
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array_sort(F.collect_list(F.struct("depth", "hash")))
    paths = turns.groupBy("conv_id").agg(F.flatten(F.transform(steps, lambda s: s["hash"])).alias("path"))
    ordered = paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    places = "conv_id long, stream int, rank long, shared long, leaf long, n_turns long"
    return written(ordered.mapInArrow(place_in_tree, places), "conversations")


def append_turns(ranks: dict[bytes, int]):
    """Tokenize the turns of each stream and lay them end to end; rows come sorted by stream, rank and depth."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(ranks)
        now, end, path = None, 0, []
        for batch in batches:
            rows = []
            for stream, rank, depth, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if stream != now:
                    now, end, path = stream, 0, []
                del path[depth:]
                position, attends = path[-1] if path else (0, [])
                head, body, tail = (
                    coder.encode(part, markers=False) for part in (OPEN + escape(role) + MIDDLE, escape(text), CLOSE)
                )
                ids = np.concatenate([head, body, tail])
                learned = (len(head), len(head) + len(body)) if role == LEARNED else (0, 0)
                rows.append((stream, rank, depth, ids.tobytes(), end, position, attends, *learned))
                after = end + len(ids)
                if attends and attends[-1]["end"] == end:
                    attends = [*attends[:-1], {"start": attends[-1]["start"], "end": after}]
                else:
                    attends = [*attends, {"start": end, "end": after}]
                path.append((position + len(ids), attends))
                end = after
            columns = zip(*rows) if rows else [()] * len(TREE)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, TREE)], schema=TREE)

    return run


def format_conversations(conversations: DataFrame, ranks: dict[bytes, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """The prefix tree (one row per distinct turn) and each conversation's place in it.

    Turns follow each other by ``turn``, then role and text; null turns come
    first, null roles and texts are empty, repeated rows are repeated turns.
    A conversation is the path to depth ``n_turns - 1`` of rank ``leaf`` in its stream.
    """
    turns = numbered_turns(conversations)
    places = order_conversations(turns)
    same = turns["conv_id"].eqNullSafe(places["conv_id"])
    new = turns.drop("hash").join(places, same).filter("depth >= shared").select("stream", "rank", "depth", "role", "text")
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = new.repartitionById(parts, F.col("stream")).sortWithinPartitions("stream", "rank", "depth")
    return written(dealt.mapInArrow(append_turns(ranks or vocabulary()), TREE_DDL), "chat-tree"), places


def read_turns(ranks: dict[bytes, int]):
    """Digests of the conversation that ends at each turn, decoded from the stream's ids alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = BytePairs(ranks).decode
        now, path = None, []
        for batch in batches:
            rows = []
            for stream, rank, depth, ids, low, high in zip(*(c.to_pylist() for c in batch.columns)):
                if stream != now:
                    now, path = stream, []
                del path[depth:]
                turns, learned, n_learned, n_chars = path[-1] if path else (hashlib.sha256(), hashlib.sha256(), 0, 0)
                ids = np.frombuffer(ids, dtype="<u4")
                whole = decode(ids).decode()
                role, _, text = whole.removeprefix(OPEN).removesuffix(CLOSE).partition(MIDDLE)
                lesson = unescape(decode(ids[low:high]).decode())
                turns, learned = turns.copy(), learned.copy()
                turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                learned.update(lesson.encode())
                path.append((turns, learned, n_learned + len(lesson), n_chars + len(whole)))
                rows.append((stream, rank, depth, turns.hexdigest(), path[-1][2], learned.hexdigest(), path[-1][3]))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = ["stream", "leaf", "depth", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, kinds)], names=names)

    return run


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back from the token streams, and describe what came back."""
    ranks = vocabulary()
    tree, places = format_conversations(conversations, ranks)
    parts = int(tree.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    streams = tree.select("stream", "rank", "depth", "ids", "learn_from", "learn_to").repartitionById(parts, F.col("stream"))
    found = streams.sortWithinPartitions("stream", "rank", "depth").mapInArrow(
        read_turns(ranks),
        "stream int, leaf long, depth long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
    ends = places.select("conv_id", "stream", "leaf", "n_turns", (F.col("n_turns") - 1).alias("depth"))
    return ends.join(found, ["stream", "leaf", "depth"]).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"
    )
