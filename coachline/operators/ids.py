"""Consecutive ids in a total order, computed without a single-partition window.

Rows are range-partitioned on the order columns, sorted inside each partition
and numbered there; a row's number plus the row count of all earlier
partitions is its rank.  The numbered rows are written before they are
counted, so that counts and numbers come from the same split.  The counts are
one row per partition, so joining them back is a broadcast of a table whose
size is the partition count, not the data.  With unique order keys the ids
depend only on the order, never on how the data was split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachline.session import written

_POS_BITS = 33


def assign_ids(
    df: DataFrame,
    order_by: list[str],
    start: int | Column = 0,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + rank of the row in ``order_by`` (ascending, from 0).

    ``order_by`` must be unique over the rows.  ``start`` may be a column,
    such as a scalar subquery over the existing ids.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    mono = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_mono", mono)
    tagged = tagged.withColumn("_part", F.shiftright("_mono", _POS_BITS)).withColumn(
        "_pos", F.col("_mono") - F.shiftleft(F.col("_part"), _POS_BITS)
    )
    tagged = written(tagged, "ids")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (start_col + F.col("_off") + F.col("_pos")).cast("bigint"))
        .drop("_mono", "_part", "_pos", "_off")
    )


def next_id_start(existing: DataFrame, col: str, floor: int) -> Column:
    """max(``floor``, largest existing id + 1), as a scalar subquery."""
    top = existing.agg(F.max(col).alias("m")).select(
        F.greatest(F.lit(floor).cast("bigint"), F.coalesce(F.col("m") + 1, F.lit(floor)))
    )
    return top.scalar()


def request_ids(requests: DataFrame, start: int = 100000) -> DataFrame:
    """One row per distinct ``seq``: ``request_id`` = start + number of smaller seqs."""
    seqs = requests.select("seq").filter(F.col("seq").isNotNull()).distinct()
    return assign_ids(seqs, ["seq"], start, "request_id").select("seq", "request_id")
