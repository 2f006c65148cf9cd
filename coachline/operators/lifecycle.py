"""Bulk trip lifecycle: cancel trips, issue tickets, change trip status.

Each job takes the request log and the station tables and returns outcomes
(``seq, trip_id, accepted, reason, code``) plus the rows it would write.  A
rejected request changes nothing; requests of one trip apply in ``seq``
order.  The first failing rule names the rejection.

Ids of new rows run consecutively from max(floor, largest existing id + 1)
in a stated order, so a rerun over the same input yields the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.functions.columns import RUN_NOW, RUN_USER, has_text, is_active_detail, ts_literal
from coachline.operators import fold
from coachline.operators.audit import AUDIT_ID_START, TRIP_COLUMNS, stamp_updates, trip_struct
from coachline.operators.ids import assign_ids, next_id_start
from coachline.operators.kpis import active_detail_tickets, trip_net_revenue, unique_by_ticket
from coachline.operators.requests import delivered_requests, requests_of, with_request
from coachline.session import written

# First ids of generated refunds and tickets, unless existing ids run higher.
REFUND_ID_FLOOR = 10555
TICKET_ID_FLOOR = 15761

OUTCOME_COLUMNS = ["seq", "trip_id", "accepted", "reason", "code"]


def _trips_found(t: Mapping[str, DataFrame], *cols: str) -> DataFrame:
    return t["trips"].select("trip_id", *cols).withColumn("_found", F.lit(True))


# ------------------------------------------------------------------ cancellation


def judge_cancellations(t: Mapping[str, DataFrame], raw_requests: DataFrame) -> DataFrame:
    """Outcomes of cancel requests.

    Per trip the status starts as stored; the first request on a trip that is
    neither cancelled nor ended is accepted, and every later one finds the
    trip cancelled.  The first request is found with a per-trip ``min`` and
    matched back on the unique ``seq``, so a hot trip never lands in one task.
    """
    reqs = requests_of(raw_requests, "cancel", ["trip_id"])
    trips = _trips_found(t, "trip_status")
    x = reqs.join(trips, "trip_id", "left")
    status = F.upper(F.col("trip_status"))
    open_trip = F.col("_found") & ~status.isin("CANCELLED", "END")
    first = (
        x.filter(open_trip)
        .groupBy("trip_id")
        .agg(F.min("seq").alias("seq"))
        .select("seq", F.lit(True).alias("_first"))
    )
    x = x.join(first, "seq", "left")
    reason = (
        F.when(F.col("_found").isNull(), F.lit("TRIP_NOT_FOUND"))
        .when(status == "CANCELLED", F.lit("ALREADY_CANCELLED"))
        .when(status == "END", F.lit("ALREADY_ENDED"))
        .when(F.col("_first").isNull(), F.lit("ALREADY_CANCELLED"))
    )
    code = (
        F.when(F.col("_found").isNull(), F.lit(-20001))
        .when(status == "CANCELLED", F.lit(-20002))
        .when(status == "END", F.lit(-20003))
        .when(F.col("_first").isNull(), F.lit(-20002))
    )
    return x.select(
        "seq", "trip_id", reason.isNull().alias("accepted"), reason.alias("reason"),
        code.cast("int").alias("code"),
    )


def cancellation_refunds(
    t: Mapping[str, DataFrame], outcomes: DataFrame, now=RUN_NOW, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One refund per refundable detail of an accepted trip: its full fare, the payment's method.

    Refundable: active, not extended, and its booking and that booking's
    payment exist.  Ids follow (request seq, booking_id, ticket_id).
    """
    accepted = outcomes.filter("accepted").select("seq", "trip_id")
    tickets = t["tickets"].select("ticket_id", "trip_id", "price").join(accepted, "trip_id")
    details = unique_by_ticket(t["booking_details"].filter(is_active_detail() & F.col("extension_id").isNull()))
    pay = t["bookings"].select("booking_id", "payment_id").join(
        t["payments"].select("payment_id", "payment_method"), "payment_id"
    )
    rows = details.join(tickets, "ticket_id").join(pay, "booking_id")
    start = next_id_start(t["refunds"], "refund_id", REFUND_ID_FLOOR)
    numbered = assign_ids(rows, ["seq", "booking_id", "ticket_id"], start, "refund_id")
    return numbered.select(
        "refund_id",
        *keep,
        "booking_id",
        "ticket_id",
        "trip_id",
        ts_literal(now).alias("refund_date_time"),
        F.col("price").cast("decimal(10,2)").alias("refund_amount"),
        F.col("payment_method").alias("refund_method"),
    )


def cancelled_booking_details(t: Mapping[str, DataFrame], refunds: DataFrame) -> DataFrame:
    """Every detail once; refunded ones carry their new refund id and status Refunded."""
    marks = refunds.select("booking_id", "ticket_id", F.col("refund_id").alias("_new_refund"))
    details = t["booking_details"].distinct()
    return details.join(marks, ["booking_id", "ticket_id"], "left").select(
        "booking_id",
        "ticket_id",
        "passenger_name",
        "passenger_ic",
        F.when(F.col("_new_refund").isNotNull(), F.lit("Refunded"))
        .otherwise(F.col("status"))
        .alias("status"),
        "extension_id",
        F.coalesce("_new_refund", "refund_id").alias("refund_id"),
    )


def cancelled_trips(t: Mapping[str, DataFrame], outcomes: DataFrame) -> DataFrame:
    """Every trip; accepted ones become CANCELLED."""
    hit = outcomes.filter("accepted").select("trip_id", F.lit(True).alias("_hit"))
    return (
        t["trips"]
        .join(hit, "trip_id", "left")
        .withColumn(
            "trip_status",
            F.when(F.col("_hit"), F.lit("CANCELLED")).otherwise(F.col("trip_status")),
        )
        .select(*TRIP_COLUMNS)
    )


def cancellation_audit(
    t: Mapping[str, DataFrame], outcomes: DataFrame, now=RUN_NOW, user: str = RUN_USER,
    start: int = AUDIT_ID_START, keep: tuple[str, ...] = (),
) -> DataFrame:
    """One UPDATE audit row per accepted cancellation, ids from ``start`` by seq."""
    acc = outcomes.filter("accepted").select("seq", "trip_id").join(t["trips"], "trip_id")
    acc = acc.select(
        "seq",
        trip_struct().alias("before"),
        trip_struct(trip_status=F.lit("CANCELLED")).alias("after"),
    )
    return stamp_updates(assign_ids(acc, ["seq"], start, "_aid"), now, user, keep=keep)


@dataclass
class CancelResult:
    outcomes: DataFrame
    refunds: DataFrame
    booking_details: DataFrame
    trips: DataFrame
    audit: DataFrame


def cancel_trips(
    t: Mapping[str, DataFrame], raw_requests: DataFrame, now=RUN_NOW, user: str = RUN_USER
) -> CancelResult:
    """Cancel trips in bulk: outcomes, new refunds, detail and trip snapshots, audit rows."""
    outcomes = judge_cancellations(t, raw_requests)
    refunds = cancellation_refunds(t, outcomes, now)
    return CancelResult(
        outcomes,
        refunds,
        cancelled_booking_details(t, refunds),
        cancelled_trips(t, outcomes),
        cancellation_audit(t, outcomes, now, user),
    )


# ------------------------------------------------------------------ ticket issue


def prepare_ticket_requests(t: Mapping[str, DataFrame], reqs: DataFrame) -> DataFrame:
    """Distinct ticket requests with the fixed rules decided and the trip's start state.

    ``_foldable`` marks requests on a Planning trip with a bus: only those
    can depend on earlier requests.  Works on batch and streaming requests.
    """
    trips = _trips_found(t, "trip_status", "available_seats", "bus_id")
    buses = t["buses"].select("bus_id", "bus_capacity").withColumn("_bus", F.lit(True))
    x = reqs.select("seq", "trip_id", "price", "quantity").join(trips, "trip_id", "left").join(
        buses, "bus_id", "left"
    )
    bad_q = F.col("quantity").isNull() | (F.col("quantity") <= 0)
    bad_p = F.col("price").isNull() | (F.col("price") <= 0)
    planning = F.upper(F.col("trip_status")) == F.lit("PLANNING")
    sreason = (
        F.when(bad_q, F.lit("BAD_QUANTITY"))
        .when(bad_p, F.lit("BAD_PRICE"))
        .when(F.col("_found").isNull(), F.lit("TRIP_NOT_FOUND"))
        .when(~planning, F.lit("NOT_PLANNING"))
        .when(F.col("_bus").isNull(), F.lit("BUS_NOT_FOUND"))
    )
    scode = (
        F.when(bad_q, F.lit(-20001))
        .when(bad_p, F.lit(-20002))
        .when(F.col("_found").isNull(), F.lit(-20003))
        .when(~planning, F.lit(-20004))
        .when(F.col("_bus").isNull(), F.lit(-20005))
    )
    foldable = F.coalesce(F.col("_found") & planning & F.col("_bus"), F.lit(False))
    return x.select(
        "seq",
        "trip_id",
        "quantity",
        sreason.alias("_sreason"),
        scode.cast("int").alias("_scode"),
        F.col("available_seats").cast("long").alias("_s0"),
        F.col("bus_capacity").cast("long").alias("_cap"),
        foldable.alias("_foldable"),
    )


def judge_ticket_requests(
    t: Mapping[str, DataFrame], raw_requests: DataFrame, slices: int | None = None
) -> DataFrame:
    """Outcomes of ticket requests with ``seats_before``.

    Fixed rules (quantity, price, trip, Planning, bus) are column tests; only
    requests on a Planning trip with a bus go through the per-trip seat fold.
    """
    reqs = delivered_requests(raw_requests, ["issue"], ["trip_id", "price", "quantity"])
    x = written(prepare_ticket_requests(t, reqs), "ticket-requests")
    fixed = x.filter(~F.col("_foldable")).select(
        "seq",
        "trip_id",
        F.lit(False).alias("accepted"),
        F.col("_sreason").alias("reason"),
        F.col("_scode").alias("code"),
        F.col("_s0").cast("int").alias("seats_before"),
    ).distinct()
    rows = x.filter(F.col("_foldable")).drop("_foldable")
    return fixed.unionByName(fold.fold_requests(rows, fold.IssueMachine(), slices))


def issued_tickets(
    t: Mapping[str, DataFrame], raw_requests: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """``quantity`` new tickets per accepted request: seats S<seats_before + i>, i from 1."""
    acc = with_request(outcomes.filter("accepted").select("seq", "trip_id", "seats_before"), raw_requests, ["price", "quantity"])
    seats = acc.filter(F.col("quantity") >= 1).select(
        "seq", "trip_id", "price", "seats_before", F.explode(F.sequence(F.lit(1), F.col("quantity"))).alias("i")
    )
    start = next_id_start(t["tickets"], "ticket_id", TICKET_ID_FLOOR)
    numbered = assign_ids(seats, ["seq", "i"], start, "ticket_id")
    return numbered.select(
        "ticket_id",
        F.concat(F.lit("S"), (F.col("seats_before") + F.col("i")).cast("string")).alias("seat_no"),
        F.col("price").cast("decimal(7,2)").alias("price"),
        "trip_id",
    )


def _accepted_quantities(raw_requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    return with_request(outcomes.filter("accepted").select("seq", "trip_id", "seats_before"), raw_requests, ["quantity"])


def issued_trip_seats(
    t: Mapping[str, DataFrame], raw_requests: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Every trip; unsold seats grow by the trip's accepted quantities."""
    added = (
        _accepted_quantities(raw_requests, outcomes)
        .groupBy("trip_id")
        .agg(F.sum("quantity").alias("_added"))
    )
    return (
        t["trips"]
        .join(added, "trip_id", "left")
        .withColumn(
            "available_seats",
            (F.col("available_seats") + F.coalesce("_added", F.lit(0))).cast("int"),
        )
        .select(*TRIP_COLUMNS)
    )


def ticket_issue_audit(
    t: Mapping[str, DataFrame],
    raw_requests: DataFrame,
    outcomes: DataFrame,
    now=RUN_NOW,
    user: str = RUN_USER,
    start: int = AUDIT_ID_START,
) -> DataFrame:
    """One UPDATE audit row per accepted ticket request: seats before and after it."""
    acc = _accepted_quantities(raw_requests, outcomes).join(
        t["trips"].drop("available_seats"), "trip_id"
    )
    acc = acc.select(
        "seq",
        trip_struct(available_seats=F.col("seats_before")).alias("before"),
        trip_struct(available_seats=F.col("seats_before") + F.col("quantity")).alias("after"),
    )
    return stamp_updates(assign_ids(acc, ["seq"], start, "_aid"), now, user, keep=("seq",))


@dataclass
class IssueResult:
    outcomes: DataFrame
    tickets: DataFrame
    trips: DataFrame
    audit: DataFrame


def issue_tickets(
    t: Mapping[str, DataFrame],
    raw_requests: DataFrame,
    now=RUN_NOW,
    user: str = RUN_USER,
) -> IssueResult:
    outcomes = judge_ticket_requests(t, raw_requests)
    return IssueResult(
        outcomes,
        issued_tickets(t, raw_requests, outcomes),
        issued_trip_seats(t, raw_requests, outcomes),
        ticket_issue_audit(t, raw_requests, outcomes, now, user),
    )


# ------------------------------------------------------------------ status changes


def trip_pax(t: Mapping[str, DataFrame], trips: DataFrame | None = None) -> DataFrame:
    """Active details per trip (any IC), the passenger count the status rules use."""
    return active_detail_tickets(t, trips).groupBy("trip_id").agg(F.count(F.lit(1)).alias("_pax"))


def prepare_status_requests(
    t: Mapping[str, DataFrame], reqs: DataFrame, pax: DataFrame | None = None
) -> DataFrame:
    """Distinct status requests with fixed rules decided and the trip's start state.

    ``_foldable`` marks requests on an existing trip with a bus; the others
    get their final reason in ``_freason``.  pax is fixed from the input.
    """
    trips = _trips_found(t, "trip_status", "available_seats", "bus_id")
    buses = t["buses"].select("bus_id").withColumn("_bus", F.lit(True))
    x = (
        reqs.select("seq", "trip_id", "new_status")
        .join(trips, "trip_id", "left")
        .join(buses, "bus_id", "left")
        .join(pax if pax is not None else trip_pax(t), "trip_id", "left")
    )
    new_cat = fold.status_class(F.col("new_status"))
    valid = has_text("new_status") & new_cat.isin(fold.SCHEDULED, fold.END, fold.CANCELLED)
    sreason = F.when(F.col("_found").isNull(), F.lit("TRIP_NOT_FOUND")).when(
        ~valid, F.lit("INVALID_STATUS")
    )
    scode = F.when(F.col("_found").isNull(), F.lit(None)).when(~valid, F.lit(-20013))
    foldable = F.coalesce(F.col("_found") & F.col("_bus"), F.lit(False))
    stored_end = F.upper(F.col("trip_status")) == F.lit("END")
    freason = F.coalesce(
        sreason, F.when(stored_end, F.lit("ALREADY_ENDED")).otherwise(F.lit("BUS_NOT_FOUND"))
    )
    fcode = F.when(sreason.isNotNull(), scode).otherwise(
        F.when(stored_end, F.lit(-20008)).otherwise(F.lit(-20001))
    )
    return x.select(
        "seq",
        "trip_id",
        "new_status",
        new_cat.alias("_new_cat"),
        sreason.alias("_sreason"),
        scode.cast("int").alias("_scode"),
        F.coalesce("_pax", F.lit(0)).cast("long").alias("_pax"),
        F.col("available_seats").cast("long").alias("_seats"),
        fold.status_class(F.col("trip_status")).cast("long").alias("_st"),
        F.col("trip_status").alias("_st_text"),
        foldable.alias("_foldable"),
        freason.alias("_freason"),
        fcode.cast("int").alias("_fcode"),
    )


def judge_status_changes(
    t: Mapping[str, DataFrame],
    raw_requests: DataFrame,
    min_passengers: int = 15,
    slices: int | None = None,
) -> DataFrame:
    """Outcomes of status change requests with ``old_status`` and ``settles``."""
    reqs = delivered_requests(raw_requests, ["status"], ["trip_id", "new_status"])
    x = written(prepare_status_requests(t, reqs, trip_pax(t, reqs.select("trip_id").distinct())), "status-requests")
    fixed = x.filter(~F.col("_foldable")).select(
        "seq",
        "trip_id",
        F.lit(False).alias("accepted"),
        F.col("_freason").alias("reason"),
        F.col("_fcode").alias("code"),
        F.col("_st_text").alias("old_status"),
        F.lit(False).alias("settles"),
    ).distinct()
    rows = x.filter(F.col("_foldable")).drop("_foldable", "_freason", "_fcode")
    return fixed.unionByName(fold.fold_requests(rows, fold.StatusMachine(min_passengers), slices))


def status_change_trips(
    t: Mapping[str, DataFrame], raw_requests: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Every trip; its status becomes the last accepted new status, as given."""
    last = (
        with_request(outcomes.filter("accepted").select("seq", "trip_id"), raw_requests, ["new_status"])
        .groupBy("trip_id")
        .agg(F.max_by("new_status", "seq").alias("_last"))
    )
    return (
        t["trips"]
        .join(last, "trip_id", "left")
        .withColumn("trip_status", F.coalesce("_last", "trip_status"))
        .select(*TRIP_COLUMNS)
    )


def _settling(t: Mapping[str, DataFrame], outcomes: DataFrame) -> DataFrame:
    trips = t["trips"].select("trip_id", "distance", "bus_id")
    return outcomes.filter("settles").select("trip_id").distinct().join(trips, "trip_id")


def settled_bus_distances(t: Mapping[str, DataFrame], outcomes: DataFrame) -> DataFrame:
    """Every bus; travelled distance grows by each settling trip's distance."""
    added = _settling(t, outcomes).groupBy("bus_id").agg(F.sum("distance").alias("_added"))
    return (
        t["buses"]
        .join(added, "bus_id", "left")
        .withColumn(
            "travelled_distance",
            (F.col("travelled_distance") + F.coalesce("_added", F.lit(0))).cast("decimal(10,2)"),
        )
        .select(*[f for f in t["buses"].columns])
    )


def settled_company_revenue(t: Mapping[str, DataFrame], outcomes: DataFrame) -> DataFrame:
    """Every company; revenue grows by the net revenue of each settling trip on its buses."""
    settling = _settling(t, outcomes).join(t["buses"].select("bus_id", "company_id"), "bus_id")
    added = (
        settling.join(trip_net_revenue(t, settling), "trip_id", "left")
        .groupBy("company_id")
        .agg(F.sum(F.coalesce("net_revenue", F.lit(0))).alias("_added"))
    )
    return (
        t["companies"]
        .join(added, "company_id", "left")
        .withColumn(
            "company_revenue",
            (F.col("company_revenue") + F.coalesce("_added", F.lit(0))).cast("decimal(12,2)"),
        )
        .select(*t["companies"].columns)
    )


def status_change_audit(
    t: Mapping[str, DataFrame],
    raw_requests: DataFrame,
    outcomes: DataFrame,
    now=RUN_NOW,
    user: str = RUN_USER,
    start: int = AUDIT_ID_START,
) -> DataFrame:
    """One UPDATE audit row per accepted status change: status before and after it."""
    accepted = outcomes.filter("accepted").select("seq", "trip_id", "old_status")
    acc = with_request(accepted, raw_requests, ["new_status"]).join(t["trips"], "trip_id")
    acc = acc.select(
        "seq",
        trip_struct(trip_status=F.col("old_status")).alias("before"),
        trip_struct(trip_status=F.col("new_status")).alias("after"),
    )
    return stamp_updates(assign_ids(acc, ["seq"], start, "_aid"), now, user, keep=("seq",))


@dataclass
class StatusResult:
    outcomes: DataFrame
    trips: DataFrame
    buses: DataFrame
    companies: DataFrame
    audit: DataFrame


def apply_status_changes(
    t: Mapping[str, DataFrame],
    raw_requests: DataFrame,
    now=RUN_NOW,
    user: str = RUN_USER,
    min_passengers: int = 15,
) -> StatusResult:
    outcomes = judge_status_changes(t, raw_requests, min_passengers)
    return StatusResult(
        outcomes,
        status_change_trips(t, raw_requests, outcomes),
        settled_bus_distances(t, outcomes),
        settled_company_revenue(t, outcomes),
        status_change_audit(t, raw_requests, outcomes, now, user),
    )
