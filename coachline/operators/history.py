"""The history of every trip: its versions with the time each held, and questions about a moment in the past."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachline.functions.columns import is_active_detail, ts_literal
from coachline.operators.audit import TRIP_COLUMNS, trip_struct
from coachline.operators.kpis import unique_by_ticket


def trip_history(trips: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every trip: ``version`` from 1, the change that started it, and when it started and ended.

    ``changes`` has one row per ``seq`` with the images that each action needs;
    one whose image lacks a ``trip_id`` is left out.  The stored trips come
    first.  An insert or update ends the trip's current version and starts
    another; a delete, and an update that gives a trip another id, only end it.
    Late changes take effect when the trip's previous change did, so the
    versions of a trip never overlap.
    """
    old, new = F.col("before.trip_id"), F.col("after.trip_id")
    named = changes.filter((F.col("before").isNull() | old.isNotNull()) & (F.col("after").isNull() | new.isNotNull()))
    starts = named.filter("after is not null").select("seq", "changed_at", new.alias("id"), F.col("after").alias("trip"))
    ends = named.filter(old.isNotNull() & ~old.eqNullSafe(new)).select("seq", "changed_at", old.alias("id"), F.lit(None).alias("trip"))
    stored = trips.select(
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.col("trip_id").alias("id"), trip_struct().alias("trip"),
    )
    in_order = Window.partitionBy("id").orderBy(F.col("seq").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = (
        stored.unionByName(starts).unionByName(ends)
        .withColumn("valid_from", F.max("changed_at").over(so_far))
        .withColumn("version", F.count("trip").over(so_far).cast("int"))
        .withColumn("valid_to", F.lead("valid_from").over(in_order))
    )
    rest = [F.col("trip")[c].alias(c) for c in TRIP_COLUMNS if c != "trip_id"]
    return events.filter("trip is not null").select(F.col("id").alias("trip_id"), "version", "seq", "valid_from", "valid_to", *rest)


def trips_as_of(history: DataFrame, moment) -> DataFrame:
    """The trips table as it stood at a moment."""
    at = ts_literal(moment)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.filter(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*TRIP_COLUMNS)


def rescheduled_passengers(t: Mapping[str, DataFrame], history: DataFrame) -> DataFrame:
    """Active passengers whose trip departs at another time than when they booked.

    Only trips with several departure times are looked at.  Their versions and their passengers'
    bookings are put into one order by time, in which every booking sees the last version before it.
    """
    departures = history.select("trip_id", "version", "valid_from", F.struct("trip_date_time").alias("departure"))
    moved = (
        departures.groupBy("trip_id")
        .agg(F.max_by("departure", "version").alias("present"), F.size(F.collect_set("departure")).alias("n"))
        .filter("n > 1").drop("n")
    )
    tickets = t["tickets"].select("ticket_id", "trip_id").join(moved, "trip_id")
    details = unique_by_ticket(t["booking_details"].filter(is_active_detail()), "passenger_name")
    booked = details.join(tickets, "ticket_id").join(t["bookings"].select("booking_id", "booking_date_time"), "booking_id")
    events = departures.join(moved.select("trip_id"), "trip_id", "left_semi").withColumnRenamed("valid_from", "at").unionByName(
        booked.withColumnRenamed("booking_date_time", "at"), allowMissingColumns=True
    )
    by_time = Window.partitionBy("trip_id").orderBy(F.col("at").asc_nulls_first(), F.col("version").asc_nulls_last())
    seen = F.last("departure", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = events.withColumn("old", seen).filter("ticket_id is not null and old is not null")
    return found.filter(~F.col("old.trip_date_time").eqNullSafe(F.col("present.trip_date_time"))).select(
        "booking_id", "ticket_id", "trip_id", "passenger_name",
        F.col("old.trip_date_time").alias("old_date_time"), F.col("present.trip_date_time").alias("new_date_time"),
    )
