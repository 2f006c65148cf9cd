"""Jobs that carry a table or a state on: streams after a replay, nightly runs, monthly storage, histories and report files."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coachline.operators import history
from coachline.operators.analytics import terminal_reachability
from coachline.plans import nightly, snapshots, ticket_buckets, trip_months
from coachline.plans import queries as q
from coachline.session import fresh_dir
from coachline.sources import station
from coachline.sources.schemas import TRIPS
from coachline.streaming import jobs


def rows_of(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_a_night_keeps_one_history(spark, sf0001):
    t = station(spark, sf0001)
    night, past = fresh_dir(spark, "night"), fresh_dir(spark, "past")
    tables = nightly.run_night(spark, t, t["trip_requests"], night, past)
    audit = sorted(nightly.read_history(spark, past).collect(), key=lambda r: r.trips_audit_id)
    assert [r.trips_audit_id for r in audit] == list(range(100000, 100000 + len(audit)))
    assert [(r.run_no, r.seq) for r in audit] == sorted((r.run_no, r.seq) for r in audit)
    assert {r.run_no for r in audit} == {1, 2, 3}
    fields = [c for c in TRIPS.fieldNames() if c != "trip_id"]
    now = {r.trip_id: tuple(r[c] for c in fields) for r in t["trips"].collect()}
    for r in audit:
        assert now[r.trip_id] == tuple(r[c] for c in fields)
        now[r.trip_id] = tuple(r["new_" + c] for c in fields)
    assert now == {r.trip_id: tuple(r[c] for c in fields) for r in tables["trips"].collect()}
    assert tables["tickets"].count() > t["tickets"].count()

    nightly.run_night(spark, t, t["trip_requests"], night, past)
    assert rows_of(nightly.read_history(spark, past)) == sorted(map(tuple, audit), key=str)
    nightly.run_night(spark, tables, t["request_feed"], fresh_dir(spark, "night"), past, first_run=4)
    ids = [r.trips_audit_id for r in nightly.read_history(spark, past).collect()]
    assert len(ids) > len(audit) and sorted(ids) == list(range(100000, 100000 + len(ids)))


def test_only_changed_months_are_rewritten(spark, sf0001):
    t = station(spark, sf0001)
    store = fresh_dir(spark, "store")
    trip_months.refresh_trips(spark, store, t["trips"])
    before = set(trip_months.read_trips(spark, store).inputFiles())
    changes = {(r.year, r.month): r for r in trip_months.refresh_trips(spark, store, t["trips_next"]).collect()}
    stored = trip_months.read_trips(spark, store)
    assert rows_of(stored) == rows_of(t["trips_next"])

    def month(path):
        return tuple(int(part.split("=")[1]) for part in path.split("/")[-3:-1])

    after = set(stored.inputFiles())
    assert {month(f) for f in before & after} == {m for m, r in changes.items() if not r.rewritten}
    assert {month(f) for f in after - before} == {m for m, r in changes.items() if r.rewritten and r.new_rows}
    assert not any(r.rewritten for r in trip_months.refresh_trips(spark, store, t["trips_next"]).collect())
    assert set(trip_months.read_trips(spark, store).inputFiles()) == after

    part = trip_months.read_trips(spark, store, "2025-03-10", "2025-04-20")
    assert {month(f) for f in part.inputFiles()} <= {(2025, 3), (2025, 4)}
    days = F.col("trip_date_time").between("2025-03-10", "2025-04-20")
    assert rows_of(part) == rows_of(t["trips_next"].filter(days))
    trip_months.refresh_trips(spark, store, t["trips"].limit(0))
    assert trip_months.read_trips(spark, store).count() == 0


def test_a_period_reads_only_its_folders(spark, sf0001):
    out = fresh_dir(spark, "snapshot")
    snapshots.load_station_snapshot(spark, sf0001, out)
    trips = snapshots.read_loaded_trips(spark, out, "2025-03-01", "2025-05-31")
    plan = trips._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull" in plan or "PartitionFilters: [((" in plan
    days = F.col("trip_date_time").between("2025-03-01", "2025-05-31")
    assert rows_of(trips) == rows_of(station(spark, sf0001)["trips"].filter(days))


def test_trips_as_of_any_moment(spark, sf0001):
    t = station(spark, sf0001)
    versions = q.trip_history(spark, sf0001)
    changes = sorted(snapshots.ingest_trip_changes(t["trip_changes"])[0].collect(), key=lambda r: r.seq)
    for moment in (dt.datetime(2024, 2, 1), dt.datetime(2025, 6, 1, 12), dt.datetime(2030, 1, 1)):
        trips, effect = {r.trip_id: tuple(r) for r in t["trips"].collect()}, defaultdict(lambda: dt.datetime.min)
        for c in changes:
            old, new = c.before and c.before.trip_id, c.after and c.after.trip_id
            if (c.before and old is None) or (c.after and new is None):
                continue
            for trip in {old, new} - {None}:
                effect[trip] = max(effect[trip], c.changed_at)
                if effect[trip] <= moment:
                    trips.pop(trip, None)
                    if trip == new:
                        trips[trip] = tuple(c.after)
        assert rows_of(history.trips_as_of(versions, moment)) == sorted(trips.values(), key=str)


def test_negative_circles_are_an_error(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [(k, day, a, b, Decimal(d), 1, "End", 1) for k, (a, b, d) in enumerate([("A", "B", 5), ("B", "C", -9), ("C", "A", 1), ("X", "A", 2)])]
    with pytest.raises(ValueError):
        terminal_reachability(spark.createDataFrame(rows, TRIPS))


def test_bucketed_tables_meet_without_a_shuffle(spark, sf0001, monkeypatch):
    t, folder = station(spark, sf0001), fresh_dir(spark, "ticket-buckets")
    ticket_buckets.store_buckets(t, folder, 5)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = ticket_buckets.open_buckets(spark, folder, 5)
        found = ticket_buckets.resold_tickets(stored["tickets"], stored["booking_details"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = found.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert rows > 0
    assert stored["booking_details"].count() == t["booking_details"].select("booking_id", "ticket_id").distinct().count()


def test_running_totals_are_gathered(spark, monkeypatch):
    """With totals gathered every second batch, each group still shows its newest row, now and as of an older batch."""
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    feed, sink, checkpoint = (fresh_dir(spark, name) for name in ("feed", "totals", "checkpoint"))
    want, past = defaultdict(int), []
    for batch in range(5):
        rows = [(k, batch + k) for k in range(batch, batch + 3)]
        for k, n in rows:
            want[k] += n
        spark.createDataFrame(rows, "k long, n long").coalesce(1).write.mode("append").parquet(feed)
        sums = spark.readStream.schema("k long, n long").parquet(feed).groupBy("k").agg(F.sum("n").alias("n"))
        jobs._run(jobs.upsert_sink(sums, sink, checkpoint, ["k"]))
        assert {r.k: r.n for r in jobs.latest_rows(spark, sink, ["k"]).collect()} == want
        past.append(dict(want))
    assert jobs.compacted_upto(spark, sink, 1 << 62) == 3
    assert {r.k: r.n for r in jobs.latest_rows(spark, sink, ["k"], 3).collect()} == past[3]
