"""Joins on columns that are mostly null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_named(df: DataFrame, other: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join on ``key`` that does not send all rows without a key to one task.

    Such rows match nothing, so they are dealt by ``spread_by`` instead, under
    a flag that keeps them apart from rows of ``other`` with the same number.
    """
    right = other.filter(F.col(key).isNotNull()).withColumnRenamed(key, "_key").withColumn("_none", F.lit(False))
    left = df.withColumn("_key", F.coalesce(F.col(key), F.col(spread_by))).withColumn("_none", F.col(key).isNull())
    return left.join(right, ["_key", "_none"], "left").drop("_key", "_none")
