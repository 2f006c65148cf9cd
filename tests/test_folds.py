"""Ticket and status judgment against a plain sequential Python model, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coachline.operators import fold, lifecycle
from coachline.plans import queries
from coachline.sources import station
from coachline.sources.schemas import ALL_SCHEMAS


def _model_issue(t) -> dict:
    """Judge issue requests one at a time, in seq order, per trip."""
    reqs = (
        t["trip_requests"].filter("kind = 'issue'")
        .select("seq", "trip_id", "price", "quantity").distinct().toPandas()
        .sort_values("seq")
    )
    trips = {r.trip_id: r for r in t["trips"].toPandas().itertuples()}
    caps = {r.bus_id: r.bus_capacity for r in t["buses"].toPandas().itertuples()}
    seats = {}
    out = {}
    for r in reqs.itertuples():
        q = None if pd.isna(r.quantity) else int(r.quantity)
        p = None if r.price is None or (isinstance(r.price, float) and pd.isna(r.price)) else r.price
        trip = trips.get(None if pd.isna(r.trip_id) else int(r.trip_id))
        before = None
        if trip is not None:
            before = seats.setdefault(trip.trip_id, int(trip.available_seats))
        if q is None or q <= 0:
            res = ("BAD_QUANTITY", -20001)
        elif p is None or p <= 0:
            res = ("BAD_PRICE", -20002)
        elif trip is None:
            res = ("TRIP_NOT_FOUND", -20003)
        elif str(trip.trip_status).upper() != "PLANNING":
            res = ("NOT_PLANNING", -20004)
        elif trip.bus_id not in caps:
            res = ("BUS_NOT_FOUND", -20005)
        elif before + q > caps[trip.bus_id]:
            res = ("OVER_CAPACITY", -20006)
        else:
            res = (None, None)
            seats[trip.trip_id] = before + q
        out[int(r.seq)] = (res[0] is None, res[0], res[1], before)
    return out


def _model_status(t, need: int = 15) -> dict:
    reqs = (
        t["trip_requests"].filter("kind = 'status'")
        .select("seq", "trip_id", "new_status").distinct().toPandas().sort_values("seq")
    )
    trips = {r.trip_id: r for r in t["trips"].toPandas().itertuples()}
    buses = set(t["buses"].toPandas()["bus_id"])
    pax = {r.trip_id: r.passenger_count for r in lifecycle.trip_pax(t).withColumnRenamed("_pax", "passenger_count").toPandas().itertuples()}
    current = {}
    out = {}
    for r in reqs.itertuples():
        trip = trips.get(None if pd.isna(r.trip_id) else int(r.trip_id))
        if trip is None:
            out[int(r.seq)] = (False, "TRIP_NOT_FOUND", None, None, False)
            continue
        old = current.get(trip.trip_id, trip.trip_status)
        new = r.new_status
        new_u = None if new is None else new.upper()
        old_u = old.upper()
        p = pax.get(trip.trip_id, 0)
        if new is None or new == "" or new_u not in ("SCHEDULED", "END", "CANCELLED"):
            res = ("INVALID_STATUS", -20013)
        elif old_u == "END":
            res = ("ALREADY_ENDED", -20008)
        elif trip.bus_id not in buses:
            res = ("BUS_NOT_FOUND", -20001)
        elif new_u == "END" and p < need:
            res = ("TOO_FEW_TO_END", -20009)
        elif new_u == "SCHEDULED" and old_u == "PLANNING" and trip.available_seats < need:
            res = ("TOO_FEW_SEATS", -20009)
        elif new_u == "SCHEDULED" and old_u != "PLANNING" and p < need:
            res = ("TOO_FEW_PASSENGERS", -20010)
        else:
            res = (None, None)
        settles = res[0] is None and old_u == "SCHEDULED" and new_u == "END"
        if res[0] is None:
            current[trip.trip_id] = new
        out[int(r.seq)] = (res[0] is None, res[0], res[1], old, settles)
    return out


SIZES = [("sf0.001", None), ("sf0.001", 1), ("sf0.001", 60), ("odd", None), ("sf0.1", None)]


@pytest.mark.parametrize("folder, slices", SIZES)
def test_ticket_fold_matches_model(spark, data_dir, folder, slices):
    t = station(spark, str(data_dir / folder))
    got = lifecycle.judge_ticket_requests(t, t["trip_requests"], slices=slices)
    got = {r.seq: (r.accepted, r.reason, r.code, r.seats_before) for r in got.collect()}
    assert got == _model_issue(t)


@pytest.mark.parametrize("folder, slices", SIZES)
def test_status_fold_matches_model(spark, data_dir, folder, slices):
    t = station(spark, str(data_dir / folder))
    got = lifecycle.judge_status_changes(t, t["trip_requests"], slices=slices)
    got = {r.seq: (r.accepted, r.reason, r.code, r.old_status, r.settles) for r in got.collect()}
    assert got == _model_status(t)


def _frames(spark, **rows):
    return {name: spark.createDataFrame(data, ALL_SCHEMAS[name]) for name, data in rows.items()}


TS = dt.datetime(2025, 5, 1, 8, 0)


def test_capacity_reject_then_smaller_accept(spark):
    t = _frames(
        spark,
        trips=[(1, TS, "A", "B", Decimal("10.00"), 30, "Planning", 7), (2, TS, "A", "B", Decimal("1.00"), 0, "Planning", 99)],
        buses=[(7, 40, "P1", "Standard", 1, Decimal("0.00"), TS, 1)],
        tickets=[(100, "S1", Decimal("5.00"), 1)],
        trip_requests=[
            (1, TS, "issue", 1, Decimal("9.50"), 5, None, "u"),
            (2, TS, "issue", 1, Decimal("9.50"), 10, None, "u"),
            (2, TS, "issue", 1, Decimal("9.50"), 10, None, "u"),
            (3, TS, "issue", 1, Decimal("9.50"), 5, None, "u"),
            (4, TS, "issue", 2, Decimal("9.50"), 1, None, "u"),
        ],
    )
    res = lifecycle.issue_tickets(t, t["trip_requests"])
    outcomes = {r.seq: (r.accepted, r.reason, r.seats_before) for r in res.outcomes.collect()}
    assert outcomes == {
        1: (True, None, 30),
        2: (False, "OVER_CAPACITY", 35),
        3: (True, None, 35),
        4: (False, "BUS_NOT_FOUND", 0),
    }
    tickets = res.tickets.orderBy("ticket_id").collect()
    assert [r.seat_no for r in tickets] == [f"S{i}" for i in range(31, 41)]
    assert [r.ticket_id for r in tickets] == list(range(15761, 15771))
    assert {r.trip_id: r.available_seats for r in res.trips.collect()} == {1: 40, 2: 0}
    audit = res.audit.orderBy("trips_audit_id").collect()
    assert [(a.trips_audit_id, a.available_seats, a.new_available_seats) for a in audit] == [
        (100000, 30, 35),
        (100001, 35, 40),
    ]


def test_status_rules_and_settlement(spark):
    details = [(10 + i, 1000 + i, "P", f"900101-01-{i:04d}", "Booked", None, None) for i in range(15)]
    tickets = [(1000 + i, f"S{i}", Decimal("10.00"), 1 if i < 14 else 2) for i in range(15)]
    tickets += [(2000 + i, f"S{i}", Decimal("10.00"), 3) for i in range(15)]
    details += [(40 + i, 2000 + i, "P", None, "booked", None, None) for i in range(15)]
    t = _frames(
        spark,
        trips=[
            (1, TS, "A", "B", Decimal("100.00"), 5, "Scheduled", 7),
            (3, TS, "A", "B", Decimal("50.00"), 5, "Scheduled", 7),
            (4, TS, "A", "B", Decimal("50.00"), 5, "Cancelled", 7),
        ],
        buses=[(7, 40, "P1", "Standard", 1, Decimal("1.00"), TS, 1)],
        companies=[(1, "Co", "1", "Addr", Decimal("0.00"))],
        tickets=tickets,
        booking_details=details,
        bookings=[(10 + i, TS, 1, 1) for i in range(15)] + [(40 + i, TS, 1, 1) for i in range(15)],
        extensions=[],
        refunds=[],
        trip_requests=[
            (1, TS, "status", 1, None, None, "End", "u"),
            (2, TS, "status", 3, None, None, "END", "u"),
            (3, TS, "status", 3, None, None, "Scheduled", "u"),
            (4, TS, "status", 4, None, None, "end", "u"),
            (5, TS, "status", 4, None, None, " End", "u"),
        ],
    )
    res = lifecycle.apply_status_changes(t, t["trip_requests"])
    got = {r.seq: (r.accepted, r.reason, r.old_status, r.settles) for r in res.outcomes.collect()}
    assert got == {
        1: (False, "TOO_FEW_TO_END", "Scheduled", False),
        2: (True, None, "Scheduled", True),
        3: (False, "ALREADY_ENDED", "END", False),
        4: (False, "TOO_FEW_TO_END", "Cancelled", False),
        5: (False, "INVALID_STATUS", "Cancelled", False),
    }
    bus = res.buses.collect()[0]
    assert bus.travelled_distance == Decimal("51.00")
    assert res.companies.collect()[0].company_revenue == Decimal("150.00")
    assert {r.trip_id: r.trip_status for r in res.trips.collect()}[3] == "END"


def test_cancellation_refunds_once(spark):
    t = _frames(
        spark,
        trips=[(1, TS, "A", "B", Decimal("10.00"), 5, "Scheduled", 7)],
        tickets=[(100, "S1", Decimal("20.00"), 1), (101, "S2", Decimal("30.00"), 1), (102, "S3", Decimal("40.00"), 1), (103, "S4", Decimal("50.00"), 1)],
        booking_details=[
            (1, 100, "A", "x", "Booked", None, None),
            (1, 101, "B", "x", "Transferred", None, None),
            (1, 102, "C", "x", "Booked", 5, None),
            (1, 103, "D", "x", "Refunded", None, 7),
            (1, 103, "D", "x", "Refunded", None, 7),
        ],
        bookings=[(1, TS, 1, 9)],
        payments=[(9, TS, Decimal("140.00"), "Card")],
        refunds=[(20000, TS, Decimal("1.00"), "Card")],
        trip_requests=[(5, TS, "cancel", 1, None, None, None, "u"), (6, TS, "cancel", 1, None, None, None, "u")],
    )
    res = lifecycle.cancel_trips(t, t["trip_requests"])
    assert {r.seq: r.reason for r in res.outcomes.collect()} == {5: None, 6: "ALREADY_CANCELLED"}
    refunds = res.refunds.orderBy("refund_id").collect()
    assert [(r.refund_id, r.ticket_id, r.refund_amount, r.refund_method) for r in refunds] == [
        (20001, 100, Decimal("20.00"), "Card"),
        (20002, 101, Decimal("30.00"), "Card"),
    ]
    details = {(r.ticket_id): (r.status, r.refund_id) for r in res.booking_details.collect()}
    assert details[100] == ("Refunded", 20001) and details[102] == ("Booked", None)
    assert res.booking_details.count() == 4
    assert res.trips.collect()[0].trip_status == "CANCELLED"
    assert res.audit.count() == 1


def test_fold_plan_has_no_per_row_udf(spark, sf0001):
    t = station(spark, sf0001)
    plan = lifecycle.judge_ticket_requests(t, t["trip_requests"])._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert F is not None


def test_outcome_summary_counts_every_request(spark, data_dir):
    """Totals against the sequential models, each kind judged on its own."""
    root = str(data_dir / "sf0.001")
    t = station(spark, root)
    want = Counter(("issue", v[1] or "ACCEPTED") for v in _model_issue(t).values())
    want += Counter(("status", v[1] or "ACCEPTED") for v in _model_status(t).values())
    want += Counter(("cancel", r.reason or "ACCEPTED") for r in lifecycle.judge_cancellations(t, t["trip_requests"]).collect())
    got = {(r.kind, r.outcome): r.request_count for r in queries.request_outcome_summary(spark, root).collect()}
    assert got == want


class CountingMachine(fold.IssueMachine):
    steps = 0

    def step(self, state, row):
        self.steps += 1
        return super().step(state, row)


def test_repeated_rows_of_a_busy_trip_are_worked_out_once():
    n, machine = 5000, CountingMachine()
    rows = pa.table({
        "trip_id": [1] * n, "_slice": pa.array([0] * n, pa.int32()), "seq": range(n), "quantity": [50] * n,
        "_sreason": pa.nulls(n, pa.string()), "_scode": pa.nulls(n, pa.int32()), "_s0": [0] * n, "_cap": [40] * n,
    })
    known = fold.literal(fold.transitions(machine)(rows)["known"][0].as_py())
    assert known["ends"] == [((s,), (s,)) for s in range(41)]
    assert machine.steps == 41


def test_every_slice_has_a_task_of_its_own_to_go_to(spark):
    rows = spark.range(100).selectExpr(
        "id as seq", "id % 9 as trip_id", "1L as quantity", "string(null) as _sreason", "int(null) as _scode", "0L as _s0", "5L as _cap"
    )
    judged = fold.fold_requests(rows, fold.IssueMachine(), slices=13)
    assert judged.rdd.getNumPartitions() == 13
    assert judged.filter("accepted").count() == 45


def test_cut_trips_are_those_in_several_slices(spark):
    # Trip 3 fills a slice of its own, trip 9 ends in the last one.
    rows = [(0, 1), (0, 2), (0, 3), (1, 3), (1, 3), (2, 3), (2, 5), (2, 7), (3, 8), (3, 9), (4, 9)]
    found = fold.cut_trips(spark.createDataFrame(rows, "_slice int, trip_id long"))
    assert sorted(r.trip_id for r in found.collect()) == [3, 9]


def test_equal_rows_are_judged_once_for_each_state():
    judged = []

    class Counting(fold.IssueMachine):
        def step(self, state, row):
            judged.append((state, row))
            return super().step(state, row)

    calls = {"quantity": [1] * 5000, "_sreason": pa.nulls(5000, pa.string()), "_scode": pa.nulls(5000, pa.int32()), "_s0": [0] * 5000, "_cap": [3] * 5000}
    rows = pa.table({"_slice": [0] * 5000, "trip_id": [7] * 5000, "seq": range(5000), **calls})
    out = fold.judge(Counting(), {})(rows)
    assert out["accepted"].to_pylist() == [True] * 3 + [False] * 4997
    assert out["seats_before"].to_pylist()[:5] == [0, 1, 2, 3, 3] and len(judged) == 4


def test_a_request_delivered_again_is_judged_once(spark):
    """Six calls for two seats each, made up for the test and delivered three times, fill a bus of ten seats at the fifth."""
    rows = [(1, seq, 2, None, None, 0, 10) for seq in range(1, 7)] * 3
    columns = "trip_id long, seq long, quantity int, _sreason string, _scode int, _s0 long, _cap long"
    for slices in (1, 4):
        judged = fold.fold_requests(spark.createDataFrame(rows, columns), fold.IssueMachine(), slices=slices)
        found = sorted((r.seq, r.accepted, r.seats_before) for r in judged.collect())
        assert found == [(1, True, 0), (2, True, 2), (3, True, 4), (4, True, 6), (5, True, 8), (6, False, 10)]
