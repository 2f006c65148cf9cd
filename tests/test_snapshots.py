"""Jobs that write snapshots: empty tables, and the tables that replays and merges leave."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from coachline.plans import snapshots
from coachline.session import fresh_dir
from coachline.sources import station
from coachline.sources.schemas import ALL_SCHEMAS

TS = dt.datetime(2025, 5, 1, 8, 0)


def frames(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in ALL_SCHEMAS.items()}


@pytest.mark.parametrize("empty", ["companies", "trips", "booking_details", "refunds"])
def test_validation_with_an_empty_table(spark, sf0001, empty):
    t = dict(station(spark, sf0001))
    t[empty] = t[empty].limit(0)
    rows = {r.table_name: r for r in snapshots.run_validation(spark, t, fresh_dir(spark, "v")).collect()}
    assert len(rows) == 10
    assert rows[empty].distinct_rows == rows[empty].valid_rows == 0


def test_all_jobs_with_no_rows_at_all(spark, tmp_path):
    t = frames(spark)
    for name, df in t.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert snapshots.load_station_snapshot(spark, str(tmp_path), fresh_dir(spark, "s")).filter("row_count > 0").count() == 0
    assert snapshots.run_request_ingest(spark, t["trip_requests"], fresh_dir(spark, "r")).count() == 0
    for job in (snapshots.run_cancellations, snapshots.run_ticket_issue, snapshots.run_status_changes, snapshots.run_replay):
        assert all(df.count() == 0 for df in job(spark, t, t["trip_requests"], fresh_dir(spark, "j")).values())
    assert all(df.count() == 0 for df in snapshots.run_trip_merge(spark, t, t["trip_changes"], fresh_dir(spark, "m")).values())
    assert snapshots.run_sales_mart(spark, t, fresh_dir(spark, "sales")).count() == 0


def test_replay_writes_every_effect(spark):
    """A trip is cancelled and refunded, reopened and ended; another gets seats before it is cancelled."""
    tickets = [(1000 + k, f"S{k}", Decimal("10.00"), 1) for k in range(20)] + [(2000, "S1", Decimal("7.00"), 2)]
    details = [(k, 1000 + k, "P", "x", "Booked", 1 if k < 16 else None, None) for k in range(20)]
    t = frames(
        spark,
        companies=[(1, "Co", "1", "Addr", Decimal("100.00"))],
        buses=[(7, 40, "P1", "Standard", 1, Decimal("1.00"), TS, 1)],
        trips=[
            (1, TS, "A", "B", Decimal("50.00"), 5, "Scheduled", 7),
            (2, TS, "A", "C", Decimal("50.00"), 30, "Planning", 7),
        ],
        tickets=tickets,
        bookings=[(k, TS, 1, 9) for k in range(20)],
        booking_details=details,
        payments=[(9, TS, Decimal("200.00"), "Card")],
        extensions=[(1, TS, TS, TS, Decimal("5.00"))],
        trip_requests=[
            (1, TS, "cancel", 1, None, None, None, "u"),
            (2, TS, "issue", 2, Decimal("9.00"), 3, None, "u"),
            (3, TS, "status", 1, None, None, "scheduled", "u"),
            (4, TS, "status", 1, None, None, "End", "u"),
            (5, TS, "cancel", 1, None, None, None, "u"),
            (6, TS, "cancel", 2, None, None, None, "u"),
            (7, TS, "issue", 2, Decimal("9.00"), 1, None, "u"),
            (8, TS, "report", 2, None, None, None, "u"),
        ],
    )
    out = snapshots.run_replay(spark, t, t["trip_requests"], fresh_dir(spark, "replay"))
    assert {r.seq: r.reason for r in out["outcomes"].collect()} == {
        1: None, 2: None, 3: None, 4: None, 5: "ALREADY_ENDED", 6: None, 7: "NOT_PLANNING",
    }
    assert {r.trip_id: (r.trip_status, r.available_seats) for r in out["trips"].collect()} == {
        1: ("End", 5), 2: ("CANCELLED", 33),
    }
    assert out["new_refunds"].count() == 4
    assert out["booking_details"].filter("status = 'Refunded'").count() == 4
    assert sorted(r.seat_no for r in out["new_tickets"].collect()) == ["S31", "S32", "S33"]
    assert out["buses"].first().travelled_distance == Decimal("51.00")
    # 20 fares, 16 extension fees and 4 refunds of a full fare, on top of the stored total
    assert out["companies"].first().company_revenue == Decimal("100.00") + 200 + 16 * 5 - 40
    audit = [(r.seq, r.trip_status, r.new_trip_status, r.new_available_seats) for r in out["trips_audit"].orderBy("seq").collect()]
    assert audit == [
        (1, "Scheduled", "CANCELLED", 5), (2, "Planning", "Planning", 33), (3, "CANCELLED", "scheduled", 5),
        (4, "scheduled", "End", 5), (6, "Planning", "CANCELLED", 33),
    ]


def test_merge_applies_accepted_changes_in_order(spark):
    def trip(trip_id, status="Planning", seats=30, bus=7):
        return (trip_id, TS, "A", "B", Decimal("1.00"), seats, status, bus)

    changes = [
        (1, TS, "INSERT", "u", None, trip(5)),
        (2, TS, "UPDATE", "u", trip(5), trip(5, "scheduled")),
        (3, TS, "INSERT", "u", None, trip(5)),
        (4, TS, "DELETE", "u", trip(2), None),
        (5, TS, "DELETE", "u", trip(3), None),
        (6, TS, "UPDATE", "u", trip(3), trip(3, seats=9)),
        (7, TS, "INSERT", "u", None, trip(3, seats=8)),
        (8, TS, "UPDATE", "u", trip(4), trip(4, "Delayed")),
        (9, TS, "UPDATE", "u", trip(4), trip(4, bus=99)),
        (10, TS, "UPDATE", "u", trip(4), trip(4, seats=-1)),
    ]
    schema = ALL_SCHEMAS["trip_changes"]
    order = ["seq", "changed_at", "action", "user_id", "before", "after"]
    rows = [tuple(dict(zip(order, c))[f] for f in schema.fieldNames()) for c in changes]
    t = frames(
        spark, trips=[trip(2), trip(3), trip(4)], buses=[(7, 40, "P1", "Standard", 1, Decimal("1.00"), TS, 1)],
        tickets=[(1, "S1", Decimal("1.00"), 2)], trip_changes=rows,
    )
    out = snapshots.run_trip_merge(spark, t, t["trip_changes"], fresh_dir(spark, "merge"))
    reasons = {r.seq: r.reason for r in out["outcomes"].collect()}
    assert reasons.pop(10).startswith("rule:")
    assert reasons == {
        1: None, 2: None, 3: "DUPLICATE_KEY", 4: "DELETE_BLOCKED", 5: None, 6: "TRIP_NOT_FOUND", 7: None,
        8: "INVALID_STATUS", 9: "orphan:bus_id",
    }
    assert {r.trip_id: (r.trip_status, r.available_seats) for r in out["trips"].collect()} == {
        2: ("Planning", 30), 3: ("Planning", 8), 4: ("Planning", 30), 5: ("scheduled", 30),
    }
    assert out["trips_audit"].count() == 4
