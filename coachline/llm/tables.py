"""Reading the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name``, one Parquet dataset under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
