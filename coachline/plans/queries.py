"""Named station queries: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding one Parquet dataset per table.  Periods,
run time and user take the station's standard values (the 2024-2025 report
period, 2025 for KPI details, ``2026-01-15 10:30:00`` and ``etl``); call the
operators directly for other values.  Jobs that write snapshots write into a
fresh folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.operators import audit, bookings, history, ids, kpis, lifecycle, requests
from coachline.plans import nightly, snapshots, ticket_buckets, trip_months
from coachline.session import fresh_dir, tune, written
from coachline.sources.tables import read_table, station


def _t(spark: SparkSession, root: str):
    tune(spark)
    return station(spark, root)


# ---------------------------------------------------------------- KPIs


def trip_passenger_counts(spark: SparkSession, root: str) -> DataFrame:
    return kpis.trip_passenger_counts(_t(spark, root))


def low_load_trips(spark: SparkSession, root: str) -> DataFrame:
    return kpis.low_load_trips(_t(spark, root))


def low_load_trip_details(spark: SparkSession, root: str) -> DataFrame:
    return kpis.low_load_trip_details(_t(spark, root))


def trip_passenger_yield(spark: SparkSession, root: str) -> DataFrame:
    return kpis.trip_passenger_yield(_t(spark, root))


def trip_yield_details(spark: SparkSession, root: str) -> DataFrame:
    return kpis.trip_yield_details(_t(spark, root))


def trip_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    return kpis.trip_net_revenue(_t(spark, root))


def ended_trips_without_passengers(spark: SparkSession, root: str) -> DataFrame:
    return kpis.ended_trips_without_passengers(_t(spark, root))


def company_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return kpis.company_revenue_reconciliation(_t(spark, root))


def bus_distance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return kpis.bus_distance_reconciliation(_t(spark, root))


# ---------------------------------------------------------------- reports


# ---------------------------------------------------------------- requests


def ingest_trip_requests(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return snapshots.run_request_ingest(spark, t["trip_requests"], fresh_dir(spark, "requests"))


def assign_request_ids(spark: SparkSession, root: str) -> DataFrame:
    return ids.request_ids(_t(spark, root)["trip_requests"])


def most_requested_trips(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return requests.most_requested_trips(t["trip_requests"], t["trips"])


def request_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected requests per kind and reason, each kind judged on its own."""
    t = _t(spark, root)
    raw = t["trip_requests"]
    parts = [
        ("cancel", lifecycle.judge_cancellations(t, raw)),
        ("issue", lifecycle.judge_ticket_requests(t, raw)),
        ("status", lifecycle.judge_status_changes(t, raw)),
    ]
    out = None
    for kind, outcomes in parts:
        counted = (
            outcomes.select(
                F.lit(kind).alias("kind"),
                F.coalesce("reason", F.lit("ACCEPTED")).alias("outcome"),
            )
            .groupBy("kind", "outcome")
            .agg(F.count(F.lit(1)).alias("request_count"))
        )
        out = counted if out is None else out.unionByName(counted)
    return out


# ---------------------------------------------------------------- cancellation


def cancel_trips(spark: SparkSession, root: str) -> DataFrame:
    """Run the cancellation job into a fresh snapshot; returns its outcomes."""
    t = _t(spark, root)
    out = snapshots.run_cancellations(spark, t, t["trip_requests"], fresh_dir(spark, "cancel"))
    return out["outcomes"]


def cancellation_refunds(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    outcomes = lifecycle.judge_cancellations(t, t["trip_requests"])
    return lifecycle.cancellation_refunds(t, outcomes)


def cancelled_booking_details(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    outcomes = lifecycle.judge_cancellations(t, t["trip_requests"])
    return lifecycle.cancelled_booking_details(t, lifecycle.cancellation_refunds(t, outcomes))


def cancelled_trips(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lifecycle.cancelled_trips(t, lifecycle.judge_cancellations(t, t["trip_requests"]))


def cancellation_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lifecycle.cancellation_audit(t, lifecycle.judge_cancellations(t, t["trip_requests"]))


# ---------------------------------------------------------------- ticket issue


def issue_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Run the ticket issue job into a fresh snapshot; returns its outcomes."""
    t = _t(spark, root)
    out = snapshots.run_ticket_issue(spark, t, t["trip_requests"], fresh_dir(spark, "issue"))
    return out["outcomes"]


def issued_tickets(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    raw = t["trip_requests"]
    return lifecycle.issued_tickets(t, raw, lifecycle.judge_ticket_requests(t, raw))


def issued_trip_seats(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    raw = t["trip_requests"]
    return lifecycle.issued_trip_seats(t, raw, lifecycle.judge_ticket_requests(t, raw))


def ticket_issue_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    raw = t["trip_requests"]
    return lifecycle.ticket_issue_audit(t, raw, lifecycle.judge_ticket_requests(t, raw))


# ---------------------------------------------------------------- status changes


def apply_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Run the status change job into a fresh snapshot; returns its outcomes."""
    t = _t(spark, root)
    out = snapshots.run_status_changes(spark, t, t["trip_requests"], fresh_dir(spark, "status"))
    return out["outcomes"]


def status_change_trips(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    raw = t["trip_requests"]
    return lifecycle.status_change_trips(t, raw, lifecycle.judge_status_changes(t, raw))


def settled_bus_distances(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lifecycle.settled_bus_distances(t, lifecycle.judge_status_changes(t, t["trip_requests"]))


def settled_company_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lifecycle.settled_company_revenue(
        t, lifecycle.judge_status_changes(t, t["trip_requests"])
    )


def status_change_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    raw = t["trip_requests"]
    return lifecycle.status_change_audit(t, raw, lifecycle.judge_status_changes(t, raw))


# ---------------------------------------------------------------- change feed and audit


def audit_trip_changes(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_trip_changes(_t(spark, root)["trip_changes"])


def ingest_trip_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return snapshots.run_change_ingest(spark, t["trip_changes"], fresh_dir(spark, "changes"))


# ---------------------------------------------------------------- quality


def validate_station_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the validation job into a fresh folder; returns the per-table summary."""
    return snapshots.run_validation(spark, _t(spark, root), fresh_dir(spark, "validation"))


def load_station_snapshot(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    return snapshots.load_station_snapshot(spark, root, fresh_dir(spark, "snapshot"))


def trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")


# ---------------------------------------------------------------- analytics


def route_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from coachline.operators import analytics

    return analytics.route_fare_quantiles(_t(spark, root))


def approx_distinct_passengers(spark: SparkSession, root: str) -> DataFrame:
    from coachline.operators import analytics

    return analytics.approx_distinct_passengers(_t(spark, root))


def terminal_reachability(spark: SparkSession, root: str) -> DataFrame:
    from coachline.operators import analytics

    return analytics.terminal_reachability(_t(spark, root)["trips"])


def forecast_trip_passengers(spark: SparkSession, root: str) -> DataFrame:
    from coachline.operators import analytics

    return analytics.forecast_trip_passengers(_t(spark, root))


# ---------------------------------------------------------------- replays


def replay_trip_requests(spark: SparkSession, root: str) -> DataFrame:
    """Replay all requests into a fresh snapshot; returns their outcomes."""
    t = _t(spark, root)
    return snapshots.run_replay(spark, t, t["trip_requests"], fresh_dir(spark, "replay"))["outcomes"]


def run_nightly_changes(spark: SparkSession, root: str) -> DataFrame:
    """Run one night's jobs into fresh folders; returns the audit history that they leave."""
    t = _t(spark, root)
    past = fresh_dir(spark, "trip-history")
    nightly.run_night(spark, t, t["trip_requests"], fresh_dir(spark, "night"), past)
    return nightly.read_history(spark, past)


def upsert_trips(spark: SparkSession, root: str) -> DataFrame:
    """Merge the trip change feed into a fresh snapshot; returns the changes' outcomes."""
    t = _t(spark, root)
    return snapshots.run_trip_merge(spark, t, t["trip_changes"], fresh_dir(spark, "merge"))["outcomes"]


# ---------------------------------------------------------------- bookings and shifts


def build_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write the sales table into a fresh folder; returns its rows."""
    return snapshots.run_sales_mart(spark, _t(spark, root), fresh_dir(spark, "sales-mart"))


def double_booked_seats(spark: SparkSession, root: str) -> DataFrame:
    return bookings.double_booked_seats(_t(spark, root))


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    return bookings.reconcile_payments(_t(spark, root))


def driver_shift_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return bookings.driver_shift_conflicts(_t(spark, root)["driver_lists"])


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    return bookings.revenue_cube(bookings.sales(_t(spark, root)))


def booking_curves(spark: SparkSession, root: str) -> DataFrame:
    return bookings.booking_curves(_t(spark, root))


def resold_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Store tickets and booking details in buckets by ticket, and list the tickets that were sold more than once."""
    folder, buckets = fresh_dir(spark, "ticket-buckets"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    ticket_buckets.store_buckets(_t(spark, root), folder, buckets)
    t = ticket_buckets.open_buckets(spark, folder, buckets)
    return ticket_buckets.resold_tickets(t["tickets"], t["booking_details"])


def load_new_sales(spark: SparkSession, root: str) -> DataFrame:
    """Add the agencies' landed sales to the booking details in a fresh snapshot; returns each with its outcome."""
    t = _t(spark, root)
    return snapshots.run_sales_load(spark, t, t["detail_landing"], fresh_dir(spark, "sales-load"))


# ---------------------------------------------------------------- trips over time


def trip_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return history.trip_history(t["trips"], snapshots.ingest_trip_changes(t["trip_changes"])[0])


def rescheduled_passengers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return history.rescheduled_passengers(t, written(trip_history(spark, root), "history"))


def refresh_trip_months(spark: SparkSession, root: str) -> DataFrame:
    """Store the trips by month, bring them up to the next snapshot, and return what changed in each month."""
    t = _t(spark, root)
    store = fresh_dir(spark, "trip-months")
    trip_months.refresh_trips(spark, store, t["trips"])
    return trip_months.refresh_trips(spark, store, t["trips_next"])


def trips_from_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Load exported trips into a fresh snapshot; returns each line's trip and the columns that did not fit."""
    tune(spark)
    return snapshots.run_trip_load(spark, lines, fresh_dir(spark, "trip-load"))
