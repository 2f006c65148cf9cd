"""Network and demand analytics: fare quantiles, distinct passengers, reachability, forecasts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.functions.columns import has_text, is_active_detail, is_ended
from coachline.operators.kpis import trip_passenger_counts
from coachline.session import shared_dir

# Relative rank error of the fare quantiles: 1 / accuracy of the sketch.
QUANTILE_ACCURACY = 10000


def route_fare_quantiles(t: Mapping[str, DataFrame], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact ticket count and approximate median and 90th percentile fare per route.

    ``percentile_approx`` keeps a mergeable sketch per group, so the route
    aggregate is partial on the map side; a returned fare's rank is within
    ticket_count / ``accuracy`` of the exact rank.
    """
    trips = t["trips"].select("trip_id", "start_terminal", "end_terminal")
    return (
        t["tickets"]
        .select("trip_id", "price")
        .join(trips, "trip_id")
        .groupBy("start_terminal", "end_terminal")
        .agg(
            F.count(F.lit(1)).alias("ticket_count"),
            F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "start_terminal",
            "end_terminal",
            "ticket_count",
            F.col("_q")[0].cast("decimal(7,2)").alias("median_fare"),
            F.col("_q")[1].cast("decimal(7,2)").alias("p90_fare"),
        )
    )


def approx_distinct_passengers(t: Mapping[str, DataFrame], rsd: float | None = None) -> DataFrame:
    """Distinct passenger ICs per operator and trip month, within 5% of the exact count.

    By default the count is exact: distinct (group, IC) pairs are aggregated
    on the map side and counted per group, so the shuffle carries each pair
    once per partition.  Passing ``rsd`` uses a HyperLogLog++ sketch instead,
    which shuffles less but cannot promise the 5% bound on small groups
    (at ``rsd=0.01`` a 26-passenger month came out as 24).
    """
    details = t["booking_details"].filter(is_active_detail() & has_text("passenger_ic"))
    trips = t["trips"].select("trip_id", "trip_date_time", "bus_id")
    buses = t["buses"].select("bus_id", "company_id")
    rows = (
        details.select("ticket_id", "passenger_ic")
        .join(t["tickets"].select("ticket_id", "trip_id"), "ticket_id")
        .join(trips, "trip_id")
        .join(buses, "bus_id")
        .select(
            "company_id",
            F.year("trip_date_time").alias("year"),
            F.month("trip_date_time").alias("month"),
            "passenger_ic",
        )
    )
    key = ["company_id", "year", "month"]
    if rsd is not None:
        return rows.groupBy(*key).agg(F.approx_count_distinct("passenger_ic", rsd).alias("passengers"))
    return (
        rows.select(*key, "passenger_ic")
        .distinct()
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("passengers"))
    )


def terminal_edges(trips: DataFrame) -> DataFrame:
    """One edge per ordered terminal pair with a trip, start different from end; least distance."""
    return (
        trips.filter(
            F.col("start_terminal").isNotNull()
            & F.col("end_terminal").isNotNull()
            & (F.col("start_terminal") != F.col("end_terminal"))
        )
        .groupBy(F.col("start_terminal").alias("a"), F.col("end_terminal").alias("b"))
        .agg(F.min("distance").cast("decimal(38,2)").alias("length"))
    )


def terminal_reachability(trips: DataFrame) -> DataFrame:
    """Reachable terminal pairs with the least hop count and the least total distance.

    Semi-naive iteration: each round extends only the pairs that improved in
    the previous round by one edge, and keeps the per-pair minima of hops
    and distance.  It stops when no pair improves, which takes at most as
    many rounds as there are terminals.  If pairs still improve then, negative
    distances form a circle that gets shorter each time, and an error says so.
    Every round is checkpointed to the shared folder to cut lineage.
    """
    spark = trips.sparkSession
    shared_dir(spark)
    edges = terminal_edges(trips).checkpoint()
    paths = edges.select(
        F.col("a").alias("from_terminal"),
        F.col("b").alias("to_terminal"),
        F.lit(1).alias("hops"),
        F.col("length").alias("shortest_distance"),
    ).checkpoint()
    frontier = paths
    key = ["from_terminal", "to_terminal"]
    terminals = edges.select("a").union(edges.select("b")).distinct().count()
    for _ in range(terminals + 1):
        step = (
            frontier.join(edges, frontier["to_terminal"] == edges["a"])
            .select(
                "from_terminal",
                F.col("b").alias("to_terminal"),
                (F.col("hops") + 1).alias("hops"),
                (F.col("shortest_distance") + F.col("length"))
                .cast("decimal(38,2)")
                .alias("shortest_distance"),
            )
            .filter(F.col("from_terminal") != F.col("to_terminal"))
            .groupBy(*key)
            .agg(F.min("hops").alias("c_hops"), F.min("shortest_distance").alias("c_dist"))
        )
        merged = paths.join(step, key, "full_outer").select(
            *key,
            F.least("hops", "c_hops").alias("hops"),
            F.least("shortest_distance", "c_dist").alias("shortest_distance"),
            (
                F.col("hops").isNull()
                | (F.col("c_hops") < F.col("hops"))
                | (F.col("c_dist") < F.col("shortest_distance"))
            ).alias("_improved"),
        ).checkpoint()
        frontier = merged.filter("_improved").drop("_improved")
        paths = merged.drop("_improved")
        if frontier.isEmpty():
            break
    else:
        raise ValueError("no shortest distances: trips with negative distances form a circle")
    return paths.select(*key, F.col("hops").cast("int").alias("hops"), "shortest_distance")


# Forecast levels, most specific first: the columns a trip is matched on.
FORECAST_LEVELS = [
    ("route_month_hour_company", ["start_terminal", "end_terminal", "month", "hour", "company_id"]),
    ("route_month", ["start_terminal", "end_terminal", "month"]),
    ("route", ["start_terminal", "end_terminal"]),
    ("company", ["company_id"]),
]


def _features(t: Mapping[str, DataFrame]) -> DataFrame:
    buses = t["buses"].select("bus_id", "company_id")
    return (
        t["trips"]
        .join(buses, "bus_id", "left")
        .select(
            "trip_id",
            "trip_status",
            "start_terminal",
            "end_terminal",
            "company_id",
            F.month("trip_date_time").alias("month"),
            F.hour("trip_date_time").alias("hour"),
        )
    )


def forecast_trip_passengers(t: Mapping[str, DataFrame], min_support: int = 3) -> DataFrame:
    """Predicted final active passengers of Planning and Scheduled trips.

    The prediction is the mean final passenger count of ended trips that
    share the most specific level with at least ``min_support`` ended trips:
    route, month, hour and operator; then route and month; route; operator;
    finally all ended trips.  Each level is one aggregate joined to the
    open trips on its columns.
    """
    feats = _features(t)
    pax = trip_passenger_counts(t)
    history = feats.filter(is_ended()).join(pax, "trip_id")
    open_trips = feats.filter(F.upper("trip_status").isin("PLANNING", "SCHEDULED"))
    out = open_trips
    for name, cols in FORECAST_LEVELS:
        agg = (
            history.groupBy(*cols)
            .agg(F.avg("passenger_count").alias(f"_m_{name}"), F.count(F.lit(1)).alias(f"_n_{name}"))
            .filter(F.col(f"_n_{name}") >= min_support)
        )
        out = out.join(agg, cols, "left")
    overall = history.agg(F.avg("passenger_count").alias("m"), F.count(F.lit(1)).alias("n"))
    pred = F.coalesce(*[F.col(f"_m_{n}") for n, _ in FORECAST_LEVELS], overall.select("m").scalar())
    basis = F.coalesce(
        *[F.when(F.col(f"_m_{n}").isNotNull(), F.lit(n)) for n, _ in FORECAST_LEVELS],
        F.lit("all_ended_trips"),
    )
    support = F.coalesce(*[F.col(f"_n_{n}") for n, _ in FORECAST_LEVELS], overall.select("n").scalar())
    return out.select(
        "trip_id",
        "trip_status",
        pred.cast("double").alias("predicted_passengers"),
        basis.alias("basis"),
        support.cast("bigint").alias("support"),
    )
