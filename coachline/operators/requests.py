"""The raw request log: typed, de-duplicated and split by kind.

Calls arrive with a unique ``seq``; a redelivered call repeats its whole row,
so one row per ``seq`` is kept.  Kinds other than ``cancel``, ``issue`` and
``status`` are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ["cancel", "issue", "status"]
REQUEST_COLUMNS = [
    "seq", "requested_at", "kind", "trip_id", "price", "quantity", "new_status", "user_id",
]


def distinct_requests(raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``seq``, keeping ``cols`` (all columns by default).

    A redelivered call repeats its whole row, so a hash ``distinct`` over
    ``seq`` and the kept columns removes repeats exactly.
    """
    keep = ["seq"] + [c for c in (cols or REQUEST_COLUMNS) if c != "seq"]
    return raw.filter(F.col("seq").isNotNull()).select(*keep).distinct()


def delivered_requests(raw: DataFrame, kinds: list[str], cols: list[str]) -> DataFrame:
    """Requests of some kinds as often as they were delivered, for jobs that tell repeats later and cheaper."""
    return raw.filter(F.col("seq").isNotNull() & F.col("kind").isin(kinds)).select("seq", *cols)


def with_request(outcomes: DataFrame, raw: DataFrame, cols: list[str]) -> DataFrame:
    """``outcomes`` with ``cols`` of their requests.

    Repeats are removed after the join: outcomes of interest are few, the log is long.
    """
    given = raw.filter(F.col("seq").isNotNull()).select("seq", *cols)
    return outcomes.join(given, "seq").distinct()


def requests_of(raw: DataFrame, kind: str, cols: list[str] | None = None) -> DataFrame:
    """Distinct requests of one kind."""
    return distinct_requests(raw.filter(F.col("kind") == kind), cols)


def quarantined_requests(raw: DataFrame) -> DataFrame:
    """Distinct requests of an unknown kind."""
    return distinct_requests(raw.filter(~F.col("kind").isin(KINDS) | F.col("kind").isNull()))


def most_requested_trips(raw: DataFrame, trips: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` trips by distinct request count, ties by trip id; ``known`` if the trip exists.

    The ranking is a top-k: each partition keeps its own best ``top`` rows
    before one final sort of at most ``top`` rows per partition.
    """
    counts = (
        raw.filter(F.col("trip_id").isNotNull())
        .select("trip_id", "seq")
        .distinct()
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    best = counts.orderBy(F.desc("request_count"), F.asc("trip_id")).limit(top)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("request_count"), F.asc("trip_id"))).cast("int"),
    )
    known = trips.select("trip_id").withColumn("_known", F.lit(True))
    return (
        ranked.join(known, "trip_id", "left")
        .select(
            "rank", "trip_id", "request_count", F.coalesce("_known", F.lit(False)).alias("known")
        )
        .orderBy("rank")
    )
