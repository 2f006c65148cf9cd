"""Trip KPIs: passenger counts, load factor, passenger yield and net revenue.

``t`` is any mapping of table name to DataFrame (see :class:`coachline.sources.Station`).
Exact repeats of booking detail rows count once: rows equal in
``(booking_id, ticket_id)`` are copies, so a ``distinct`` over the key plus the
columns in use removes them without reading the rest of the row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachline.functions.columns import (
    KPI_END,
    KPI_START,
    below_ratio,
    has_text,
    in_period,
    is_active_detail,
    is_ended,
    money,
    ratio,
    route_label,
)
from coachline.functions.joins import left_join_named


def distinct_details(t: Mapping[str, DataFrame], *cols: str) -> DataFrame:
    """Booking details reduced to one row per copy, keeping the key and ``cols``.

    They are dealt by ticket first, so copies go and the join with the tickets
    that follows both happen in that one shuffle.
    """
    return unique_by_ticket(t["booking_details"], *cols)


def unique_by_ticket(details: DataFrame, *cols: str) -> DataFrame:
    keep = ["booking_id", "ticket_id"] + [c for c in cols if c not in ("booking_id", "ticket_id")]
    return details.select(*keep).repartition("ticket_id").distinct()


def tickets_of(t: Mapping[str, DataFrame], trips: DataFrame | None, *cols: str) -> DataFrame:
    """Tickets with ``cols``, of the given trips only when there are any given."""
    tickets = t["tickets"].select("ticket_id", "trip_id", *cols)
    return tickets if trips is None else tickets.join(trips.select("trip_id"), "trip_id", "left_semi")


def active_detail_tickets(t: Mapping[str, DataFrame], trips: DataFrame | None = None) -> DataFrame:
    """Active details joined to their tickets: ``trip_id, price, has_ic`` per detail."""
    details = unique_by_ticket(t["booking_details"].filter(is_active_detail()), "passenger_ic")
    return details.join(tickets_of(t, trips, "price"), "ticket_id").select(
        "trip_id", "price", has_text("passenger_ic").alias("has_ic")
    )


def trip_activity(t: Mapping[str, DataFrame], trips: DataFrame | None = None) -> DataFrame:
    """Per trip with an active detail: all active details, those with an IC, and their fares."""
    return active_detail_tickets(t, trips).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("active_details"),
        F.count(F.when(F.col("has_ic"), 1)).alias("passenger_count"),
        F.sum("price").alias("revenue"),
    )


def trip_passenger_counts(t: Mapping[str, DataFrame]) -> DataFrame:
    """Active passengers of every trip, 0 when it has none."""
    counts = active_detail_tickets(t).groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        t["trips"]
        .select("trip_id")
        .join(counts, "trip_id", "left")
        .select("trip_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("passenger_count"))
    )


def _ended_activity(t: Mapping[str, DataFrame], period: Column | None = None) -> DataFrame:
    trips = t["trips"] if period is None else t["trips"].filter(period)
    ended = trips.filter(is_ended()).select(
        "trip_id", "trip_date_time", "available_seats", "distance", "start_terminal",
        "end_terminal", "bus_id",
    )
    return ended.join(trip_activity(t, ended), "trip_id")


def _low_load(t: Mapping[str, DataFrame], threshold, period: Column | None = None) -> DataFrame:
    base = _ended_activity(t, period)
    pax = F.col("passenger_count")
    den = F.col("available_seats") + pax
    return base.filter(below_ratio(pax, den, threshold)).withColumn("load_factor", ratio(pax, den))


def low_load_trips(t: Mapping[str, DataFrame], threshold=0.4) -> DataFrame:
    """Ended trips with an active booking whose load factor is strictly below ``threshold``.

    load factor = passengers with an IC / (unsold seats + those passengers).
    Fullest first: passengers descending, then empty slots, then trip id.
    """
    return (
        _low_load(t, threshold)
        .select(
            "trip_date_time",
            "trip_id",
            F.col("available_seats").alias("empty_slots"),
            "passenger_count",
            "load_factor",
        )
        .orderBy(F.desc("passenger_count"), F.asc("empty_slots"), F.asc("trip_id"))
    )


def _label(df: DataFrame, t: Mapping[str, DataFrame]) -> DataFrame:
    buses = t["buses"].select("bus_id", "bus_type", "company_id")
    companies = t["companies"].select("company_id", "company_name")
    return df.join(buses, "bus_id").join(companies, "company_id")


def low_load_trip_details(
    t: Mapping[str, DataFrame], start=KPI_START, end=KPI_END, threshold=0.4
) -> DataFrame:
    """Low-load ended trips within the period, with route, operator and bus type."""
    trips = _low_load(t, threshold, in_period(start, end))
    return _label(trips, t).select(
        "trip_id", route_label().alias("route"), "company_name", "bus_type", "load_factor"
    )


def _yield(t: Mapping[str, DataFrame], period: Column | None = None) -> DataFrame:
    base = _ended_activity(t, period)
    rpk = F.col("passenger_count") * F.col("distance")
    return base.select(
        "*",
        money(F.col("revenue")).alias("revenue_m"),
        money(rpk).alias("rpk"),
    ).withColumn("revenue_per_rpk", ratio(F.col("revenue_m"), F.col("rpk")))


def trip_passenger_yield(t: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue per passenger-km of every ended trip with an active booking, highest first."""
    return (
        _yield(t)
        .select(
            "trip_date_time",
            "trip_id",
            F.col("revenue_m").alias("revenue"),
            "passenger_count",
            "rpk",
            "revenue_per_rpk",
        )
        .orderBy(F.desc_nulls_last("revenue_per_rpk"), F.asc("trip_id"))
    )


def trip_yield_details(t: Mapping[str, DataFrame], start=KPI_START, end=KPI_END) -> DataFrame:
    """Passenger yield of ended trips within the period, labelled with route and operator."""
    trips = _yield(t, in_period(start, end))
    return _label(trips, t).select(
        "trip_id", route_label().alias("route"), "company_name", "revenue_per_rpk"
    )


def trip_net_revenue(t: Mapping[str, DataFrame], trips: DataFrame | None = None) -> DataFrame:
    """Fares plus extension fees minus refunds over every booking detail of each trip, or of ``trips`` alone.

    Details count whatever their status, when their ticket and booking exist;
    an unmatched extension or refund adds 0.
    """
    details = distinct_details(t, "extension_id", "refund_id")
    details = details.join(t["bookings"].select("booking_id"), "booking_id", "left_semi")
    ext = t["extensions"].select("extension_id", "extension_fees")
    ref = t["refunds"].select("refund_id", "refund_amount")
    joined = details.join(tickets_of(t, trips, "price"), "ticket_id")
    joined = left_join_named(joined, ext, "extension_id", "ticket_id")
    joined = left_join_named(joined, ref, "refund_id", "ticket_id")
    amount = (
        F.col("price")
        + F.coalesce("extension_fees", F.lit(0))
        - F.coalesce("refund_amount", F.lit(0))
    )
    return joined.groupBy("trip_id").agg(money(F.sum(amount)).alias("net_revenue"))


def ended_trips_without_passengers(t: Mapping[str, DataFrame]) -> DataFrame:
    """Ended trips none of whose tickets carries an active booking detail."""
    ended = t["trips"].filter(is_ended())
    busy = active_detail_tickets(t, ended).select("trip_id")
    return (
        ended.join(busy, "trip_id", "left_anti")
        .select("trip_id", "trip_date_time", "available_seats", "trip_status")
    )


def company_revenue_reconciliation(t: Mapping[str, DataFrame]) -> DataFrame:
    """Stored company revenue against the net revenue of its ended trips."""
    ended = t["trips"].filter(is_ended()).select("trip_id", "bus_id")
    buses = t["buses"].select("bus_id", "company_id")
    per_company = (
        ended.join(buses, "bus_id")
        .join(trip_net_revenue(t, ended), "trip_id", "left")
        .groupBy("company_id")
        .agg(F.sum(F.coalesce("net_revenue", F.lit(0))).alias("recomputed"))
    )
    return (
        t["companies"]
        .select("company_id", "company_name", "company_revenue")
        .join(per_company, "company_id", "left")
        .select(
            "company_id",
            "company_name",
            F.col("company_revenue").alias("stored_revenue"),
            money(F.coalesce("recomputed", F.lit(0))).alias("recomputed_revenue"),
        )
        .withColumn(
            "difference", money(F.col("stored_revenue") - F.col("recomputed_revenue"))
        )
    )


def bus_distance_reconciliation(t: Mapping[str, DataFrame]) -> DataFrame:
    """Stored travelled distance of each bus against the distance of its ended trips."""
    per_bus = (
        t["trips"]
        .filter(is_ended())
        .groupBy("bus_id")
        .agg(F.sum("distance").alias("recomputed"))
    )
    return (
        t["buses"]
        .select("bus_id", "travelled_distance")
        .join(per_bus, "bus_id", "left")
        .select(
            "bus_id",
            F.col("travelled_distance").alias("stored_distance"),
            money(F.coalesce("recomputed", F.lit(0))).alias("recomputed_distance"),
        )
        .withColumn(
            "difference", money(F.col("stored_distance") - F.col("recomputed_distance"))
        )
    )
