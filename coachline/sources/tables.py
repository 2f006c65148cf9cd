"""Typed readers for the station tables.

Tables are Parquet, one dataset per table named ``<root>/<name>.parquet``.
They are always read with their declared schema, so a column that is missing
or of another type fails the read instead of being inferred.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coachline.sources.schemas import ALL_SCHEMAS, READABLE


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _strip_nullability(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Raise :class:`SchemaMismatch` when the stored footer differs from the declaration.

    Only Parquet footers are read; no data is scanned.
    """
    stored = spark.read.parquet(table_path(root, name)).schema
    declared = READABLE[name]
    if _strip_nullability(stored) != _strip_nullability(declared):
        raise SchemaMismatch(
            f"{name}: stored {stored.simpleString()} differs from declared {declared.simpleString()}"
        )


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table with its declared schema; ``strict`` also checks the footer first."""
    if strict:
        check_schema(spark, root, name)
    return spark.read.schema(READABLE[name]).parquet(table_path(root, name))


class Station(Mapping):
    """Lazy mapping of table name to DataFrame under one root folder.

    Operators take a ``Station`` (or any mapping of name to DataFrame), so
    tests can hand in small DataFrames built in memory.
    """

    def __init__(self, spark: SparkSession, root: str, strict: bool = False):
        self.spark = spark
        self.root = root
        self.strict = strict
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in READABLE:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.strict)
        return self._cache[name]

    def __iter__(self):
        return iter(ALL_SCHEMAS)

    def __len__(self) -> int:
        return len(ALL_SCHEMAS)


def station(spark: SparkSession, root: str, strict: bool = False) -> Station:
    return Station(spark, root, strict)


def from_frames(frames: Mapping[str, DataFrame], names: Iterable[str] | None = None) -> dict:
    """Copy a mapping, keeping only ``names`` when given."""
    return {k: v for k, v in frames.items() if names is None or k in set(names)}
