"""Documents whose word runs overlap: an n-gram Jaccard join on parity sketches.

A document is the set of its runs of five words.  Two documents link when the
sets' intersection is at least 80 % of their union, so at most a ninth of
their joint size may differ.

**Sketches.**  Each run flips one position of a long, mostly empty bit sketch,
and the sketch is cut into segments.  Of two sketches, no more segments can
differ than runs differ, so the Hamming distance of the segments bounds the
sets' difference from below.  A segment is kept as the exclusive or of the
hashes of what fell into it.

**Pigeonholes.**  Documents are sketched per size band, with as many segments
as leave at least ``AGREE`` of them untouched and filled for two documents
that only just link.  With one run per segment (short documents) this holds by
counting; in longer ones it is the expected number over the random hash, and
fewer than ``SHARED`` agree with a probability under 1e-8.  Documents meet in
the pigeonhole of an equal segment.

**Crowded pigeonholes** come from wide-spread passages and from large groups of
copies.  Pairs are listed only in small ones.  A document may ignore its
crowded ones as long as at most half of ``SHARED`` are crowded.

**Rare runs.**  The other documents, mostly made of what many share, are compared
among themselves.  Of two that link, each has a common run among its rarest:
those that the smallest possible intersection can leave out, and one more.  So
they meet there, and a wide-spread passage doesn't bring documents together
that have nothing else in common.  Bit sketches part those that differ too much.

**Verification.**  Documents joined by candidates form a family; each family is
read once and compared exactly, in blocks of bounded size.  Exact copies are
one class from the start and are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from coachline.functions.workers import ship_with_job
from coachline.llm.components import components
from coachline.llm.tables import read
from coachline.session import written
from coachline.llm.words import SPACES, WordHasher, mix, portions, runs_of

ship_with_job(__name__)

RUN = 5
PERCENT = 80
SINGLE = 64
AGREE = 40
SHARED = 14
LISTED = 8
SKETCH_BITS = 1024
BLOCK_RUNS = 500_000
BLOCK_ROWS = 1000


# ---------------------------------------------------------------- sets of runs


def run_sets(column: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The sorted distinct run hashes of each text; a text under five words is one run."""
    for part in portions(column):
        words, at = hasher(part)
        runs = runs_of(words, RUN)
        for low, high in zip(at[:-1].tolist(), at[1:].tolist()):
            if high - low >= RUN:
                yield np.unique(runs[low : high - RUN + 1])
            else:
                yield runs_of(words[low:high], high - low) if high > low else runs[:0]


def set_id(runs: np.ndarray) -> int:
    """The same number for equal sets."""
    both = np.bitwise_xor.reduce(mix(runs)) + runs.sum(dtype=np.uint64) * np.uint64(len(runs) * 2 + 1)
    return int(np.int64(both.astype(np.int64)))


def describe_sets(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hasher = WordHasher(SPACES)
    for column in columns:
        sets = [(len(s), set_id(s) if len(s) else 0) for s in run_sets(column, hasher)]
        yield pa.StructArray.from_arrays(
            [pa.array([x[0] for x in sets], pa.int64()), pa.array([x[1] for x in sets], pa.int64())], names=["n", "set"]
        )


# ---------------------------------------------------------------- sketches


def agreeing(segments: int, size: float, other: float) -> float:
    """Expected segments that are filled and equal when sets of these sizes only just link."""
    differ = (size + other) * (100 - PERCENT) / (100 + PERCENT)
    common = (size + other - differ) / 2
    return segments * math.exp(-differ / segments) * (1 - math.exp(-common / segments))


def size_bands(top: int = 1 << 40) -> list[tuple[int, int, int]]:
    """(smallest size, largest size, segments) of each band of sketched documents."""
    out, low = [], SINGLE + 1
    while low < top:
        high = low * 3 // 2
        ends = ((high, high), (low, low * PERCENT / 100))
        few, many = AGREE, 2 * high
        while few < many:
            mid = (few + many) // 2
            if min(agreeing(mid, *e) for e in ends) >= AGREE:
                many = mid
            else:
                few = mid + 1
        out.append((low, high, few))
        low = high + 1
    return out


BANDS = size_bands()


def sketch(runs: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Pigeonhole keys of a set in every band where it may meet a partner, with the least number partners share."""
    n = len(runs)
    if n <= SINGLE:
        yield mix(runs + np.uint64(1)), math.ceil(n * PERCENT / 100)
    for k, (low, high, segments) in enumerate(BANDS):
        if high < n:
            continue
        if low * PERCENT > n * 100:
            break
        place = (runs >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        held = np.bitwise_xor.reduceat(mix(runs), starts)
        yield mix(held ^ mix(place[starts] * np.uint64(64) + np.uint64(k + 2))), SHARED


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of every distinct set among a task's texts; copies of a set seen before add nothing."""
    hasher, seen = WordHasher(SPACES), set()
    for batch in batches:
        keys, sets, shared = [], [], []
        for runs in run_sets(batch.column(0), hasher):
            if not len(runs) or (own := set_id(runs)) in seen:
                continue
            seen.add(own)
            for key, least in sketch(runs):
                keys.append(key.astype(np.int64))
                sets.append(np.full(len(key), own))
                shared.append(np.full(len(key), least, dtype=np.int32))
        if keys:
            yield pa.record_batch(
                [pa.array(np.concatenate(x)) for x in (keys, sets, shared)], names=["key", "set", "shared"]
            )


# ---------------------------------------------------------------- pigeonholes


def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs ``a``, ``b`` in small pigeonholes, members ``b`` of crowded ones with their first member ``a``.

    Rows come sorted by key and set.  A pigeonhole that a batch cuts is held
    back until it ends or is known to be crowded, so at most ``LISTED`` rows
    are held.
    """
    held, crowded, leader = np.zeros((3, 0), np.int64), None, 0
    for batch in chain(batches, [None]):
        rows = held
        if batch is not None:
            rows = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
        if not rows.shape[1]:
            continue
        new = np.ones(rows.shape[1], dtype=bool)
        new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        rows = rows[:, new]
        starts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        sizes = np.diff(np.append(starts, rows.shape[1]))
        many, leaders = sizes > LISTED, rows[1, starts]
        if crowded is not None and rows[0, 0] == crowded:
            many[0], leaders[0] = True, leader
        leaders = np.repeat(leaders, sizes)[np.repeat(many, sizes)]
        held = rows[:, :0]
        if batch is not None:
            crowded, leader = (int(rows[0, -1]), int(leaders[-1])) if many[-1] else (None, 0)
            if not many[-1]:
                held = rows[:, starts[-1] :]
                starts, sizes, many = starts[:-1], sizes[:-1], many[:-1]
        members = rows[:, : sizes.sum()][:, np.repeat(many, sizes)]
        found = [np.stack([members[0], leaders, members[1], members[2], np.ones_like(leaders)])]
        for size in range(2, LISTED + 1):
            own = starts[(sizes == size) & ~many]
            one, two = np.triu_indices(size, 1)
            a, b = (own[:, None] + one).ravel(), (own[:, None] + two).ravel()
            shared = np.minimum(rows[2, a], rows[2, b])
            found.append(np.stack([rows[0, a], rows[1, a], rows[1, b], shared, np.zeros_like(a)]))
        *columns, full = np.concatenate(found, axis=1)
        yield pa.record_batch(
            [*map(pa.array, columns), pa.array(full == 1)], names=["key", "a", "b", "shared", "crowded"]
        )


def small_hole_pairs(holes: DataFrame) -> DataFrame:
    """Pairs that share enough small pigeonholes.

    Partners that share fewer have more than half of what they must share in crowded ones.
    """
    return (
        holes.filter("not crowded")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"), F.min("shared").alias("shared"))
        .filter(F.col("n") >= F.col("shared") - F.floor(F.col("shared") / 2))
        .select("a", "b")
    )


def crowded_sets(holes: DataFrame) -> DataFrame:
    """Sets that may have partners in crowded pigeonholes only."""
    met = holes.filter("crowded").groupBy(F.col("b").alias("set"), "shared").agg(F.count(F.lit(1)).alias("n"))
    return met.filter(F.col("n") > F.floor(F.col("shared") / 2)).select("set").distinct()


# ---------------------------------------------------------------- rare runs


def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(SPACES)
    for batch in batches:
        for part in portions(batch.column(0)):
            sets = [s for s in run_sets(part, hasher) if len(s)]
            if sets:
                own = np.repeat([set_id(s) for s in sets], [len(s) for s in sets])
                yield pa.record_batch([pa.array(own), pa.array(np.concatenate(sets).astype(np.int64))], names=["set", "run"])


def bit_sketch(runs: np.ndarray) -> bytes:
    """One bit per place, flipped by every run that falls there; two sketches differ in no more bits than their sets in runs."""
    places = (runs.astype(np.uint64) >> np.uint64(32)) % np.uint64(SKETCH_BITS)
    return np.packbits((np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).tobytes()


def rarest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sets whose runs come with the rarest first: those runs among which any partner has one, if another set has them too."""
    for batch in batches:
        found = []
        for own, runs in zip(batch.column(0).to_pylist(), batch.column(1)):
            held, run = (runs.values.field(k).to_numpy() for k in ("held", "run"))
            n = len(run)
            first = n - math.ceil(n * PERCENT / 100) + 1
            bits = bit_sketch(run)
            found += [(r, own, n, bits) for r in run[:first][held[:first] > 1].tolist()]
        if found:
            yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["run", "set", "n", "bits"])


def alike(size: np.ndarray, bits: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """Which of the ``others`` may link with ``one``, by sizes and sketches; no link is missed."""
    differ = np.bitwise_count(bits[others] ^ bits[one]).sum(axis=1, dtype=np.int64)
    both, least = size[others] + size[one], np.minimum(size[others], size[one])
    fits = 100 * least >= PERCENT * (both - least)
    return fits & ((100 + PERCENT) * differ <= (100 - PERCENT) * both)


def tie_alike(sets: np.ndarray, size: np.ndarray, bits: np.ndarray) -> list[tuple[int, int]]:
    """Edges that join all sets which may link, directly or through others."""
    free, out = np.arange(len(sets)), []
    while len(free) > 1:
        reached, free = [free[0]], free[1:]
        while reached and len(free):
            one = reached.pop()
            near = alike(size, bits, one, free)
            out += [(int(sets[one]), int(b)) for b in sets[free[near]]]
            reached += free[near].tolist()
            free = free[~near]
    return out


def tie_by_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges among the sets of each run; rows come sorted by run."""
    held = []
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            held.append(batch)
        if not held or batch is not None and held[0].column(0)[0] == held[-1].column(0)[-1]:
            continue
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        run, sets, size = (rows.column(k).to_numpy() for k in range(3))
        bits = np.frombuffer(b"".join(rows.column(3).to_pylist()), dtype=np.uint64).reshape(len(run), -1)
        starts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]])).tolist()
        # The last run may go on in the next batch.
        held = [rows.slice(starts.pop())] if batch is not None else []
        out = []
        for low, high in zip(starts, [*starts[1:], len(run) - sum(b.num_rows for b in held)]):
            out += tie_alike(sets[low:high], size[low:high], bits[low:high])
        yield pa.record_batch([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], names=["a", "b"])


def rare_run_edges(texts: DataFrame) -> DataFrame:
    """Edges that join every two of these texts which link, directly or through others."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = written(texts.mapInArrow(list_runs, "set long, run long"), "runs")
    held = runs.groupBy("run").agg(F.count(F.lit(1)).alias("held"))
    ordered = F.array_sort(F.collect_set(F.struct("held", "run"))).alias("runs")
    rare = runs.join(held, "run").groupBy("set").agg(ordered).mapInArrow(rarest_runs, "run long, set long, n long, bits binary")
    return rare.repartition(parts, "run").sortWithinPartitions("run", "set").mapInArrow(tie_by_runs, "a long, b long")


def candidate_edges(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Edges between sets; any two that link are joined by them, directly or through others."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select("text").mapInArrow(sketch_batches, "key long, set long, shared int")
    holes = keys.repartition(parts, "key").sortWithinPartitions("key", "set")
    holes = written(holes.mapInArrow(list_pairs, "key long, a long, b long, shared long, crowded boolean"), "pigeonholes")
    first = classes.join(crowded_sets(holes), "set").select(F.col("first").alias("doc_id"))
    texts = docs.join(first, "doc_id", "left_semi").select("text")
    return small_hole_pairs(holes).unionByName(rare_run_edges(texts)).distinct()


# ---------------------------------------------------------------- families


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from products of membership matrices a slice of runs at a time."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    rows, column = rows[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 2048
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - low)), dtype=np.float32)
        part[rows[a:b], column[a:b] - low] = 1
        out += part @ part.T
    return out.astype(np.int64)


def link_family(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Each linked document with one document of its component in this block."""
    size = np.array([len(s) for s in sets])
    common = overlaps(sets)
    linked = 100 * common >= PERCENT * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(linked, False)
    free, out = linked.any(axis=0), []
    for root in np.flatnonzero(free):
        if not free[root]:
            continue
        free[root], edge = False, np.array([root])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & free)
            free[edge] = False
            out += [(ids[k], ids[root]) for k in edge]
    return out


def verify_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each block pair of a family; rows come sorted by family and block pair."""
    hasher, now, ids, sets = WordHasher(SPACES), None, [], []
    for batch in chain(batches, [None]):
        out = []
        if batch is None:
            out += link_family(ids, sets) if sets else []
        else:
            keys = zip(*(batch.column(k).to_pylist() for k in range(3)))
            for key, own, runs in zip(keys, batch.column(3).to_pylist(), run_sets(batch.column(4), hasher)):
                if key != now:
                    out += link_family(ids, sets) if sets else []
                    now, ids, sets = key, [], []
                ids.append(own)
                sets.append(runs)
        yield pa.record_batch(
            [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.int64())], names=["a", "b"]
        )


def family_texts(docs: DataFrame, classes: DataFrame, families: DataFrame) -> DataFrame:
    """One text for each class in a family, dealt to all pairs of the family's blocks."""
    members = classes.join(families.withColumnRenamed("node", "set"), "set")
    size = members.groupBy("root").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_RUNS, F.count(F.lit(1)) / BLOCK_ROWS)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    dealt = (
        members.join(size, "root")
        .withColumn("own", block)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set", "first")
    )
    return dealt.join(docs, dealt["first"] == docs["doc_id"]).select("root", "i", "j", "set", "text")


# ---------------------------------------------------------------- the join


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Null and empty texts and texts of white space have no runs and stay alone.
    Rows with equal sets, repeated rows among them, share a component.  Ids
    are whole numbers; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    describe = arrow_udf(describe_sets, "n long, set long", ArrowUDFType.SCALAR_ITER)
    sets = written(docs.select("doc_id", describe("text").alias("s")).select("doc_id", "s.n", "s.set"), "sets")
    classes = sets.filter("n > 0").groupBy("set").agg(F.min("doc_id").alias("first"), F.first("n").alias("n"))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    families = components(candidate_edges(docs, classes))
    texts = family_texts(docs, classes, families).repartition(parts, "root", "i", "j")
    links = texts.sortWithinPartitions("root", "i", "j", "set").mapInArrow(verify_families, "a long, b long")
    linked = components(links).withColumnRenamed("node", "set").join(classes, "set")
    least = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = linked.join(least, "root").select("set", "component_id")
    known = classes.join(linked, "set", "left").select("set", F.coalesce("component_id", "first").alias("component_id"))
    # Texts without words all have the same empty set; they stay out of the join on it.
    found = sets.filter("n > 0").join(known, "set").select("doc_id", "n", F.coalesce("component_id", "doc_id").alias("component_id"))
    alone = sets.filter("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumnRenamed("n", "n_shingles")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copies among the documents: five-word runs overlapping by 80 % or more, linked transitively."""
    return near_duplicates(read(spark, root, "documents"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, that with the smallest id, with all its columns.

    Rows are told apart by number, so repeated rows leave one, and different
    texts under one id are judged each for itself.  Rows without an id come last in their group.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = near_duplicates(rows, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    several = found.filter("component_id <> _row").select("component_id").distinct()
    members = found.join(several, "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    stay = members.groupBy("component_id").agg(first.alias("_row"))
    leave = members.join(stay, ["component_id", "_row"], "left_anti")
    return rows.join(leave, "_row", "left_anti").select(*docs.columns)
