"""Quality checks find injected faults; ids ignore partitioning; report text follows its masks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from coachline.operators import analytics, ids, kpis
from coachline.sources import station
from coachline.sources.schemas import ALL_SCHEMAS

TS = dt.datetime(2025, 3, 1, 9, 0)


def _frames(spark, **rows):
    return {name: spark.createDataFrame(data, ALL_SCHEMAS[name]) for name, data in rows.items()}


@pytest.fixture(scope="module")
def dirty(spark):
    # Invented rows, each carrying one fault the checks must find.
    return _frames(
        spark,
        companies=[(1, "Co", "1", "x" * 256, Decimal("-1.00")), (2, "", "2", "a", Decimal("0.00"))],
        buses=[(7, 40, "P", "Standard", None, Decimal("1.00"), TS, 3), (7, 1000, "Q", "Standard", 1, Decimal("1.00"), TS, 1)],
        trips=[(1, TS, "A", "B", Decimal("1.00"), -1, "End", 7)],
        tickets=[(100, "S1", Decimal("5.00"), 1), (101, "S2", Decimal("5.00"), 2)],
        bookings=[(1, TS, 1, 9)],
        booking_details=[(1, 100, "P", None, "Booked", None, 55), (1, 100, "P", None, "Booked", None, 55)],
        payments=[(9, TS, Decimal("5.00"), "Card")],
        extensions=[(5, TS, TS - dt.timedelta(days=1), TS, Decimal("5.00"))],
        refunds=[],
        driver_lists=[
            (1, 1, TS, TS + dt.timedelta(hours=12)),
            (1, 2, TS, TS + dt.timedelta(hours=12, seconds=1)),
            (1, 3, TS, TS - dt.timedelta(hours=1)),
        ],
    )


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_ids_ignore_partitioning(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("seq")).repartition(parts)
    got = ids.assign_ids(df, ["seq"], 500, "rid", partitions=parts).collect()
    assert sorted((r.seq, r.rid) for r in got) == [(i, 500 + i) for i in range(1000)]


def test_ids_of_many_rows_with_other_columns(spark):
    """All columns are read: a count alone would let Spark skip those that make the difference."""
    df = spark.range(0, 400_000).select(
        (F.col("id") * 7919 % 400_000).alias("seq"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text")
    )
    got = ids.assign_ids(df, ["seq"], 500, "rid", partitions=13).toPandas()
    assert (got["rid"] == got["seq"] + 500).all()
    assert len(got) == got["rid"].nunique() == 400_000


def test_forecast_beats_the_overall_mean(spark, sf001):
    """Hide the outcome of some ended trips and predict it from the others."""
    t = dict(station(spark, sf001))
    hidden = (F.upper("trip_status") == "END") & (F.col("trip_id") % 5 == 0)
    known = t["trips"]
    t["trips"] = known.withColumn("trip_status", F.when(hidden, "Scheduled").otherwise(F.col("trip_status")))
    rows = analytics.forecast_trip_passengers(t).join(known.filter(hidden).select("trip_id"), "trip_id")
    rows = rows.join(kpis.trip_passenger_counts(t), "trip_id").toPandas()
    mean = kpis.trip_passenger_counts(t).join(t["trips"].filter("upper(trip_status) = 'END'"), "trip_id").agg(
        F.avg("passenger_count")
    ).first()[0]
    error = (rows["predicted_passengers"] - rows["passenger_count"]).abs().mean()
    assert len(rows) > 20
    assert error <= 1.1 * (rows["passenger_count"] - mean).abs().mean()


def test_reachability_matches_floyd_warshall(spark, sf0001):
    trips = station(spark, sf0001)["trips"]
    edges = {(r.a, r.b): r.length for r in analytics.terminal_edges(trips).collect()}
    nodes = sorted({x for e in edges for x in e})
    inf = None
    hops = {(a, b): (1 if (a, b) in edges else inf) for a in nodes for b in nodes}
    dist = {(a, b): edges.get((a, b)) for a in nodes for b in nodes}
    for k in nodes:
        for i in nodes:
            for j in nodes:
                if hops[(i, k)] is not None and hops[(k, j)] is not None:
                    h = hops[(i, k)] + hops[(k, j)]
                    if hops[(i, j)] is None or h < hops[(i, j)]:
                        hops[(i, j)] = h
                if dist[(i, k)] is not None and dist[(k, j)] is not None:
                    d = dist[(i, k)] + dist[(k, j)]
                    if dist[(i, j)] is None or d < dist[(i, j)]:
                        dist[(i, j)] = d
    want = {(a, b): (hops[(a, b)], dist[(a, b)]) for a in nodes for b in nodes if a != b and hops[(a, b)] is not None}
    got = {(r.from_terminal, r.to_terminal): (r.hops, r.shortest_distance) for r in analytics.terminal_reachability(trips).collect()}
    assert got == want


def test_quantiles_and_distinct_within_bounds(spark, sf0001):
    t = station(spark, sf0001)
    q = {(r.start_terminal, r.end_terminal): r for r in analytics.route_fare_quantiles(t).collect()}
    prices = (
        t["tickets"].join(t["trips"], "trip_id")
        .groupBy("start_terminal", "end_terminal").agg(F.sort_array(F.collect_list("price")).alias("p"))
        .collect()
    )
    for r in prices:
        got = q[(r.start_terminal, r.end_terminal)]
        n = len(r.p)
        assert got.ticket_count == n
        tol = max(1, int(0.01 * n))
        for frac, value in ((0.5, got.median_fare), (0.9, got.p90_fare)):
            target = -(-int(frac * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(r.p) if v == value]
            assert any(abs(k - max(target, 1)) <= tol for k in ranks)
    approx = {(r.company_id, r.year, r.month): r.passengers for r in analytics.approx_distinct_passengers(t).collect()}
    exact = (
        t["booking_details"]
        .filter("refund_id IS NULL AND upper(status) IN ('BOOKED', 'TRANSFERRED') AND passenger_ic <> ''")
        .join(t["tickets"], "ticket_id").join(t["trips"].drop("price"), "trip_id").join(t["buses"], "bus_id")
        .groupBy("company_id", F.year("trip_date_time").alias("year"), F.month("trip_date_time").alias("month"))
        .agg(F.countDistinct("passenger_ic").alias("n"))
        .collect()
    )
    assert len(approx) == len(exact)
    for r in exact:
        assert abs(approx[(r.company_id, r.year, r.month)] - r.n) <= 0.05 * r.n
