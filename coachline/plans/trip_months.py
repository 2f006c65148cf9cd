"""The trips table stored by month, of which a refresh rewrites only the months that changed.

Each run writes the months it changed into a folder of its own, and then one
small list that names, for every month, the run that wrote it last.  Readers go by the
newest list.  So months that did not change keep their files, a month without
trips is no longer listed, and a run that stops half-way has changed nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.functions.columns import in_period
from coachline.operators.audit import TRIP_COLUMNS
from coachline.session import written
from coachline.sources.schemas import TRIPS

MONTH = ["year", "month"]
LISTED = "year int, month int, writer int, run int"
NONE = "__HIVE_DEFAULT_PARTITION__"


def with_month(trips: DataFrame) -> DataFrame:
    return trips.select(*TRIP_COLUMNS, F.year("trip_date_time").alias("year"), F.month("trip_date_time").alias("month"))


def month_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per month of departure in either table: its trips in both, and how many trips are not the same in both.

    Rows are compared by counting equal ones, after they have been dealt by trip once.
    """
    marked = with_month(old).withColumn("side", F.lit(-1)).unionByName(with_month(new).withColumn("side", F.lit(1)))
    rows = marked.repartition("trip_id").groupBy(*MONTH, *TRIP_COLUMNS).agg(
        F.count_if(F.col("side") < 0).alias("old"), F.count_if(F.col("side") > 0).alias("new")
    )
    trips = rows.groupBy(*MONTH, "trip_id").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"), F.max(F.col("old") != F.col("new")).alias("changed")
    )
    return trips.groupBy(*MONTH).agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"), F.count_if("changed").alias("changed_rows"),
        F.max("changed").alias("rewritten"),
    )


def listed_months(spark: SparkSession, store: str) -> list:
    """The months of the newest list; a store that was never written has none."""
    try:
        lists = spark.read.schema(LISTED).parquet(f"{store}/months")
    except AnalysisException:
        return []
    newest = lists.agg(F.max("run")).first()[0]
    return lists.filter(F.col("run") == newest).collect()


def read_trips(spark: SparkSession, store: str, start=None, end=None) -> DataFrame:
    """The stored trips; with a period, of that period only, and no other month's folder is opened."""
    months = [m for m in listed_months(spark, store) if m.writer is not None]
    if start is not None:
        low, high = str(start)[:7], str(end)[:7]
        months = [m for m in months if m.year is not None and low <= f"{m.year:04}-{m.month:02}" <= high]
    if not months:
        return spark.createDataFrame([], TRIPS)
    paths = [f"{store}/rows/run={m.writer}/year={m.year or NONE}/month={m.month or NONE}" for m in months]
    trips = spark.read.schema(TRIPS).parquet(*paths)
    return trips if start is None else trips.filter(in_period(start, end))


def refresh_trips(spark: SparkSession, store: str, new: DataFrame) -> DataFrame:
    """Bring the stored trips up to ``new``; returns what :func:`month_changes` says about every month.

    Large months are written by several tasks, small ones by one.
    """
    before = {(m.year, m.month): m.writer for m in listed_months(spark, store)}
    run = 1 + max((m.run for m in listed_months(spark, store)), default=-1)
    changes = written(month_changes(read_trips(spark, store), new), "month-changes")
    months = changes.collect()
    number = F.coalesce(F.col("year") * 12 + F.col("month"), F.lit(-1))
    stale = [m.year * 12 + m.month if m.year is not None else -1 for m in months if m.rewritten and m.new_rows]
    if stale:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = with_month(new).filter(number.isin(stale)).repartitionByRange(parts, *MONTH, "trip_id")
        rows.write.mode("overwrite").partitionBy(*MONTH).parquet(f"{store}/rows/run={run}")
    now = [(m.year, m.month, run if m.rewritten else before[m.year, m.month]) for m in months if m.new_rows]
    listed = spark.createDataFrame(now or [(None, None, None)], "year int, month int, writer int")
    listed.coalesce(1).write.mode("overwrite").parquet(f"{store}/months/run={run}")
    return changes
