"""Sales, seats and payments seen from the single booking detail, and drivers' shifts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachline.functions.columns import has_text, is_active_detail, is_ended, money
from coachline.functions.joins import left_join_named
from coachline.operators.kpis import distinct_details, unique_by_ticket
from coachline.operators.quality import apply_defaults
from coachline.sources.schemas import BOOKING_DETAILS


def double_booked_seats(t: Mapping[str, DataFrame]) -> DataFrame:
    """Seats of a trip that two or more active passengers hold, on one ticket or on several."""
    details = unique_by_ticket(t["booking_details"].filter(is_active_detail()))
    held = details.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        held.join(t["tickets"].select("ticket_id", "trip_id", "seat_no"), "ticket_id")
        .groupBy("trip_id", "seat_no")
        .agg(F.sum("n").alias("passenger_count"), F.count(F.lit(1)).alias("ticket_count"))
        .filter("passenger_count > 1")
    )


def reconcile_payments(t: Mapping[str, DataFrame]) -> DataFrame:
    """What each payment took against the fares of all details of its bookings, whatever their status."""
    details = distinct_details(t).join(t["tickets"].select("ticket_id", "price"), "ticket_id")
    fares = details.groupBy("booking_id").agg(F.sum("price").alias("fares"))
    paid = (
        t["bookings"].select("booking_id", "payment_id").join(fares, "booking_id", "left")
        .groupBy("payment_id")
        .agg(F.count(F.lit(1)).alias("booking_count"), F.sum("fares").alias("fares"))
    )
    total = money(F.coalesce("fares", F.lit(0)))
    return t["payments"].select("payment_id", "payment_amount").join(paid, "payment_id", "left").select(
        "payment_id",
        "payment_amount",
        F.coalesce("booking_count", F.lit(0)).cast("bigint").alias("booking_count"),
        total.alias("fares"),
        money(F.col("payment_amount") - total).alias("difference"),
    )


def sales(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct booking detail with its trip, route, operator, booking and money; none is dropped."""
    trips = (
        t["trips"].select("trip_id", "trip_date_time", "start_terminal", "end_terminal", "bus_id")
        .join(t["buses"].select("bus_id", "company_id"), "bus_id", "left")
    )
    tickets = t["tickets"].select("ticket_id", "trip_id", "price").join(trips, "trip_id", "left")
    x = distinct_details(t, "status", "extension_id", "refund_id").join(tickets, "ticket_id", "left")
    x = x.join(t["bookings"].select("booking_id", "booking_date_time", "member_id"), "booking_id", "left")
    x = left_join_named(x, t["extensions"].select("extension_id", "extension_fees"), "extension_id", "ticket_id")
    x = left_join_named(x, t["refunds"].select("refund_id", "refund_amount"), "refund_id", "ticket_id")
    amount = [F.coalesce(c, F.lit(0)) for c in ("price", "extension_fees", "refund_amount")]
    return x.select(
        "booking_id", "ticket_id", "trip_id", "trip_date_time", "start_terminal", "end_terminal", "bus_id", "company_id",
        "booking_date_time", "member_id", F.coalesce(is_active_detail(), F.lit(False)).alias("active"),
        "price", "extension_fees", "refund_amount",
        money(amount[0] + amount[1] - amount[2]).alias("net_amount"),
    )


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Number and net amount of sales by operator, route and month, with all subtotals and the grand total.

    Sales are added up to the finest level first, so that the eight groupings
    work on few rows.  Columns of dimensions that a row adds up over are null.
    An empty row that counts for nothing makes sure that there is a grand total.
    """
    known = sales.filter("trip_date_time is not null and company_id is not null")
    finest = known.groupBy(
        "company_id", F.struct("start_terminal", "end_terminal").alias("route"),
        F.struct(F.year("trip_date_time").alias("year"), F.month("trip_date_time").alias("month")).alias("month"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("net_amount").alias("amount"))
    nothing = sales.sparkSession.range(1).select(F.lit(0).cast("long").alias("n"), money(F.lit(0)).alias("amount"))
    cube = (
        finest.unionByName(nothing, allowMissingColumns=True).cube("company_id", "route", "month")
        .agg(F.sum("n").alias("sale_count"), money(F.sum("amount")).alias("net_amount"), F.grouping_id().alias("level"))
        .filter("sale_count > 0 or level = 7")
    )
    return cube.select(
        "company_id", "route.start_terminal", "route.end_terminal", "month.year", F.col("month.month").alias("month"),
        "sale_count", "net_amount",
    )


def booking_curves(t: Mapping[str, DataFrame]) -> DataFrame:
    """Active sales of each route's ended trips by full days left until departure, and how many were sold by then."""
    trips = t["trips"].filter(is_ended()).select("trip_id", "trip_date_time", "start_terminal", "end_terminal")
    tickets = t["tickets"].select("ticket_id", "trip_id").join(trips, "trip_id")
    details = unique_by_ticket(t["booking_details"].filter(is_active_detail())).join(tickets, "ticket_id")
    booked = details.join(t["bookings"].select("booking_id", "booking_date_time"), "booking_id")
    left = F.unix_micros(F.col("trip_date_time").cast("timestamp")) - F.unix_micros(F.col("booking_date_time").cast("timestamp"))
    route = ["start_terminal", "end_terminal"]
    daily = booked.groupBy(*route, F.floor(left / 86_400_000_000).cast("int").alias("days_before")).agg(F.count(F.lit(1)).alias("sold"))
    whole = Window.partitionBy(*route)
    so_far = F.sum("sold").over(whole.orderBy(F.desc("days_before")))
    return daily.select(
        *route, "days_before", "sold", so_far.alias("sold_so_far"), (so_far / F.sum("sold").over(whole)).alias("sold_share")
    )


def judge_new_sales(t: Mapping[str, DataFrame], landed: DataFrame) -> DataFrame:
    """Each distinct landed sale as a booking detail with its declared defaults, and whether it can be loaded.

    ``outcome`` is ``LOADED`` or the first reason against it: ``LOADED_BEFORE``,
    ``MISSING_VALUE``, ``UNKNOWN_BOOKING`` or ``UNKNOWN_TICKET``.
    """
    new = apply_defaults(landed.distinct(), "booking_details")

    def known(table: str, *key: str) -> DataFrame:
        return t[table].select(*key).distinct().withColumn(f"_{table}", F.lit(True))

    found = new.join(known("booking_details", "booking_id", "ticket_id"), ["booking_id", "ticket_id"], "left")
    found = found.join(known("bookings", "booking_id"), "booking_id", "left").join(known("tickets", "ticket_id"), "ticket_id", "left")
    outcome = (
        F.when(F.col("_booking_details"), "LOADED_BEFORE")
        .when(~has_text("passenger_name") | ~has_text("passenger_ic"), "MISSING_VALUE")
        .when(F.col("_bookings").isNull(), "UNKNOWN_BOOKING")
        .when(F.col("_tickets").isNull(), "UNKNOWN_TICKET")
        .otherwise("LOADED")
    )
    return found.select(*BOOKING_DETAILS.fieldNames(), outcome.alias("outcome"))


def driver_shift_conflicts(driver_lists: DataFrame) -> DataFrame:
    """Pairs of trips whose shifts overlap for one driver.

    Shifts meet on driver and day, so a driver with a long record is compared
    day by day; a pair counts on the day on which its overlap starts.
    """
    shifts = driver_lists.select("driver_id", "trip_id", "start_time", "end_time").distinct().filter("end_time > start_time")
    days = F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time")))
    daily = shifts.withColumn("day", days)
    other = daily.select(
        "driver_id", "day", F.col("trip_id").alias("second_trip_id"),
        F.col("start_time").alias("start_2"), F.col("end_time").alias("end_2"),
    )
    start, end = F.greatest("start_time", "start_2"), F.least("end_time", "end_2")
    return (
        daily.join(other, ["driver_id", "day"])
        .filter(F.col("trip_id") < F.col("second_trip_id"))
        .filter((start < end) & (F.to_date(start) == F.col("day")))
        .select(
            "driver_id", F.col("trip_id").alias("first_trip_id"), "second_trip_id",
            start.alias("overlap_start"), end.alias("overlap_end"),
        )
    )
