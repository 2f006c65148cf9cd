"""Stream jobs equal their batch forms over several micro-batches and across a restart."""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from coachline.operators import audit, kpis, lifecycle
from coachline.operators.fold import IssueMachine
from coachline.sources import station
from coachline.streaming import jobs, state

PARTS = 3


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    """The request log cut into seq ranges, one file per range, with a redelivered repeat."""
    t = station(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="coachline-feed-")
    raw = t["trip_requests"]
    lo, hi = raw.agg(F.min("seq"), F.max("seq")).collect()[0]
    width = (hi - lo) // PARTS + 1
    for i in range(PARTS):
        part = raw.filter((F.col("seq") >= lo + i * width) & (F.col("seq") < lo + (i + 1) * width))
        if i == PARTS - 1:
            part = part.unionByName(raw.filter(F.col("seq") == lo))
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    return t, folder


def _stage(spark, folder, upto, target):
    for i in range(upto):
        spark.read.parquet(f"{folder}/part{i}").coalesce(1).write.mode("overwrite").parquet(
            f"{target}/p{i}"
        )


def _run_in_two_steps(spark, feed, build):
    """Run the stream over the first two files, stop, add the third, resume from the checkpoint."""
    t, folder = feed
    work = tempfile.mkdtemp(prefix="coachline-stream-")
    src, sink, ck = f"{work}/src", f"{work}/sink", f"{work}/ck"
    _stage(spark, folder, 2, src)
    reqs = jobs.read_feed(spark, f"{src}/*", "trip_requests", files_per_batch=1)
    jobs._run(jobs.append_sink(build(t, reqs), sink, ck))
    _stage(spark, folder, PARTS, src)
    reqs = jobs.read_feed(spark, f"{src}/*", "trip_requests", files_per_batch=1)
    jobs._run(jobs.append_sink(build(t, reqs), sink, ck))
    return spark.read.parquet(sink)


def _same(a, b, cols):
    left = sorted(tuple(r) for r in a.select(*cols).collect())
    right = sorted(tuple(r) for r in b.select(*cols).collect())
    assert left == right


def test_stream_cancellations_equal_batch(spark, feed):
    t, _ = feed
    got = _run_in_two_steps(spark, feed, jobs.cancellation_stream)
    want = lifecycle.judge_cancellations(t, t["trip_requests"])
    _same(got, want, ["seq", "trip_id", "accepted", "reason", "code"])


def test_stream_ticket_issues_equal_batch(spark, feed):
    t, _ = feed
    got = _run_in_two_steps(spark, feed, jobs.ticket_issue_stream)
    want = lifecycle.judge_ticket_requests(t, t["trip_requests"])
    _same(got, want, ["seq", "trip_id", "accepted", "reason", "code", "seats_before"])


def test_stream_status_changes_equal_batch(spark, feed):
    t, _ = feed
    got = _run_in_two_steps(spark, feed, jobs.status_change_stream)
    want = lifecycle.judge_status_changes(t, t["trip_requests"])
    _same(got, want, ["seq", "trip_id", "accepted", "reason", "code", "old_status", "settles"])


def test_stream_trip_audit_matches_batch_rows(spark, sf0001):
    got = jobs.stream_trip_audit(spark, sf0001)
    want = audit.audit_trip_changes(station(spark, sf0001)["trip_changes"])
    cols = [c for c in want.columns if c != "trips_audit_id"]
    _same(got, want, cols)
    assert got.filter(F.col("trips_audit_id") != F.col("seq") + 100000).count() == 0


def test_stream_settlement_matches_batch(spark, sf0001):
    t = station(spark, sf0001)
    got = jobs.stream_settled_bus_distance(spark, sf0001)
    outcomes = lifecycle.judge_status_changes(t, t["trip_requests"])
    want = (
        outcomes.filter("settles")
        .join(t["trips"].select("trip_id", "bus_id", "distance"), "trip_id")
        .groupBy("bus_id")
        .agg(F.count(F.lit(1)).alias("settled_trips"), F.sum("distance").cast("decimal(38,2)").alias("settled_distance"))
    )
    _same(got, want, ["bus_id", "settled_trips", "settled_distance"])


def test_stream_company_revenue_matches_batch(spark, sf0001):
    t = station(spark, sf0001)
    got = jobs.stream_settled_company_revenue(spark, sf0001)
    settled = lifecycle.judge_status_changes(t, t["trip_requests"]).filter("settles").select("trip_id")
    want = (
        settled.join(t["trips"].select("trip_id", "bus_id"), "trip_id").join(t["buses"].select("bus_id", "company_id"), "bus_id")
        .join(kpis.trip_net_revenue(t), "trip_id", "left")
        .groupBy("company_id")
        .agg(F.count("*").alias("settled_trips"), F.sum(F.coalesce("net_revenue", F.lit(0))).cast("decimal(38,2)").alias("settled_revenue"))
    )
    _same(got, want, ["company_id", "settled_trips", "settled_revenue"])


def test_stream_passenger_counts_equal_batch(spark, sf0001):
    got = jobs.stream_trip_passenger_counts(spark, sf0001)
    want = kpis.trip_passenger_counts(station(spark, sf0001)).filter("passenger_count > 0")
    _same(got, want, ["trip_id", "passenger_count"])


def test_ingest_splits_requests_once_across_a_restart(spark, data_dir):
    feed = spark.read.parquet(str(data_dir / "sf0.001" / "request_feed.parquet"))
    work = tempfile.mkdtemp(prefix="coachline-ingest-")
    half = feed.agg(F.percentile_approx("seq", 0.5)).first()[0]
    parts = [feed.filter(F.col("seq") <= half), feed.filter(F.col("seq") > half).unionByName(feed.filter(F.col("seq") <= half).limit(20))]
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{work}/src/p{k}")
        source = jobs.read_feed(spark, f"{work}/src/*", "trip_requests", files_per_batch=1)
        jobs._run(jobs.split_sink(source, f"{work}/sink", f"{work}/ck"))
    for target in jobs.TARGETS:
        known = F.col("kind").isin("cancel", "issue", "status")
        mine = F.coalesce(~known, F.lit(True)) if target == "quarantine" else F.col("kind") == target
        got = jobs.read_target(spark, f"{work}/sink", target)
        _same(got.fillna("-"), feed.filter(mine).distinct().fillna("-"), ["seq", "requested_at", "kind", "new_status", "user_id"])


def test_static_inputs_are_computed_once(spark, feed):
    t, folder = feed
    plan = jobs.status_change_stream(t, jobs.read_feed(spark, f"{folder}/*", "trip_requests"))._jdf.queryExecution().analyzed().toString()
    assert "booking_id" not in plan


class KeptState:
    """Holds a group's state between calls, as a stream does."""

    exists, get = False, None

    def update(self, new):
        self.exists, self.get = True, new


def test_one_call_judges_many_trips_and_remembers_each():
    judge = state.bucket_judge(IssueMachine(), ["_no", "_sreason", "_scode", "_s0"])
    kept = KeptState()

    def outcomes(*calls):
        rows = pd.DataFrame(calls, columns=["seq", "trip_id", "quantity"]).assign(
            _sreason=None, _scode=float("nan"), _s0=0, _cap=10, _fixed=False, _no=False
        )
        chunks = [rows.iloc[:2], rows.iloc[2:]]
        return [(r.seq, r.trip_id, r.accepted, r.seats_before) for out in judge((0,), iter(chunks), kept) for r in out.itertuples()]

    assert outcomes((3, 1, 6), (1, 1, 6), (2, 2, 9), (1, 1, 6)) == [(1, 1, True, 0), (3, 1, False, 6), (2, 2, True, 0)]
    assert outcomes((2, 2, 9), (5, 2, 1), (4, 1, 4)) == [(4, 1, True, 6), (5, 2, True, 9)]
    assert outcomes((4, 1, 4), (5, 2, 1)) == []


def test_outcomes_of_a_busy_trip_come_in_frames_of_bounded_size(monkeypatch):
    monkeypatch.setattr(state, "OUT_ROWS", 4)
    judge = state.bucket_judge(IssueMachine(), ["_no", "_sreason", "_scode", "_s0"])
    calls = pd.DataFrame({"seq": range(10), "trip_id": 1, "quantity": 1, "_sreason": None, "_scode": float("nan"), "_s0": 0, "_cap": 7})
    frames = list(judge((0,), iter([calls.assign(_fixed=False, _no=False)]), KeptState()))
    assert [len(f) for f in frames] == [4, 4, 2]
    assert [x for f in frames for x in f["accepted"]] == [True] * 7 + [False] * 3
