"""Trips from text files: every value is converted to its column's type, or reported as it stood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.operators.audit import TRIP_COLUMNS
from coachline.sources.schemas import DECIMAL_INTEGER_DIGITS, INTEGER_DIGITS, TEXT_LIMITS, TRIPS

#: The columns of a line; the status is not exported, since every loaded trip starts out scheduled.
LINE_COLUMNS = ["line_no", *(c for c in TRIP_COLUMNS if c != "trip_status")]
DATE_FORMAT = "dd/MM/yyyy HH:mm"


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """The values of an export with comma-separated, quoted columns, as they stand there."""
    schema = ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in LINE_COLUMNS)
    return spark.read.schema(schema).csv(path, escape='"', multiLine=False, mode="FAILFAST")


def rounded(text: Column, digits: int, scale: int = 0) -> Column:
    """A number rounded half away from zero; null if it is none, or has more than ``digits`` digits before the point."""
    number = F.round(text.try_cast("decimal(38,10)"), scale)
    return F.when(F.abs(number) < F.lit(10**digits).cast("decimal(38,0)"), number)


def convert(name: str) -> Column:
    """A line's value in the type of its trips column, null if it does not fit."""
    text = F.trim(F.col(name))
    if name in TEXT_LIMITS["trips"]:
        return F.when((text != "") & (F.char_length(text) <= TEXT_LIMITS["trips"][name]), text)
    if name == "trip_date_time":
        return F.try_to_timestamp(text, F.lit(DATE_FORMAT)).cast("timestamp_ntz")
    if name == "distance":
        return rounded(text, DECIMAL_INTEGER_DIGITS["trips"][name], 2).cast(TRIPS[name].dataType)
    return rounded(text, INTEGER_DIGITS["trips"].get(name, 18)).cast(TRIPS[name].dataType)


def convert_trips(lines: DataFrame) -> DataFrame:
    """One row per line: the trip's columns, spaces around values removed, and ``bad_columns`` whose values do not fit."""
    given = [c for c in LINE_COLUMNS if c != "line_no"]
    found = lines.select("line_no", *[convert(c).alias(c) for c in given])
    bad = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in given]))
    return found.withColumn("trip_status", F.lit("Scheduled")).select("line_no", *TRIP_COLUMNS, bad.alias("bad_columns"))


def bad_values(lines: DataFrame, converted: DataFrame) -> DataFrame:
    """Each value that does not fit, as it stood, with its line and column."""
    bad = converted.filter(F.size("bad_columns") > 0).select("line_no", F.explode("bad_columns").alias("column_name")).distinct()
    given = lines.unpivot("line_no", [c for c in LINE_COLUMNS if c != "line_no"], "column_name", "value").distinct()
    return given.join(bad, ["line_no", "column_name"])
