"""Structured Streaming forms of the audit trigger, the request rules and the live KPIs.

Every job reads its feed with ``readStream`` and writes a checkpointed sink,
so a restart resumes where it stopped without lost or repeated output:

* row outputs (audit rows, request outcomes) go to an append-only Parquet
  file sink, whose commit log makes each micro-batch visible exactly once;
* running aggregates go through ``foreachBatch`` in update mode: each batch
  writes the groups it changed into its own ``epoch=<id>`` folder, replayed
  batches overwrite their folder, and a reader takes each group's row from
  the latest epoch. Older epochs are gathered from time to time.

Requests of one trip are judged in ``seq`` order with per-trip state that
never expires.  The request log grows in that order, so a ``seq`` that is not
above the trip's last one is a repeat, and one number per trip tells them all.
Static inputs (trips, buses, tickets) are the snapshot at start, joined
stream-static; what has to be computed from them is written once at start.

Each ``(spark, root)`` function runs its stream over everything available
(``availableNow``) into a fresh folder under the session's shared folder and
returns the sink read back as a table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from coachline.functions.columns import is_active_detail, money
from coachline.operators import audit, lifecycle, replay, reports
from coachline.operators.fold import IssueMachine, StatusMachine
from coachline.operators.kpis import active_detail_tickets, trip_net_revenue
from coachline.operators.requests import KINDS
from coachline.plans.snapshots import fits_action
from coachline.session import fresh_dir, tune, written
from coachline.sources.schemas import ALL_SCHEMAS, READABLE
from coachline.sources.tables import station
from coachline.streaming import state as st

TARGETS = [*KINDS, "quarantine"]
#: Batches of a running aggregate after which its latest rows are gathered.
COMPACT_EVERY = 50
#: Groups of trips in a stream that judges requests; a checkpoint can only be resumed with the same number.
BUCKETS = 512
LIVE_COLUMNS = ["seq", "kind", "trip_id", "accepted", "reason", "code"]
STATUS_SCHEMA = f"seq long, trip_id long, {StatusMachine.result}"


def stream_glob(root: str, name: str) -> str:
    """A glob that matches a table stored as one file or as a folder of files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_feed(
    spark: SparkSession, path: str, name: str, bytes_per_batch: int = 1 << 30, files_per_batch: int | None = None
) -> DataFrame:
    """A table's files as a stream, in batches of bounded size."""
    limit = ("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(READABLE[name]).option(*limit).parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def append_sink(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    writer = df.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def upsert_sink(df: DataFrame, sink: str, checkpoint: str, key: list[str], available_now: bool = True):
    """Update-mode aggregate: each batch's changed groups land in ``sink/rows/epoch=<id>``.

    Every ``COMPACT_EVERY`` batches the latest rows of all groups are also
    written together, so that readers need not open older epochs.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/rows/epoch={epoch_id}")
        if (epoch_id + 1) % COMPACT_EVERY == 0:
            spark = batch.sparkSession
            latest_rows(spark, sink, key, epoch_id).write.mode("overwrite").parquet(f"{sink}/totals/epoch={epoch_id}")
            done = spark.range(1).select(F.lit(epoch_id).cast("long").alias("upto"))
            done.write.mode("overwrite").parquet(f"{sink}/done/at={epoch_id}")

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(write).start()


def compacted_upto(spark: SparkSession, sink: str, before: int) -> int | None:
    """The newest epoch under ``before`` whose totals are complete."""
    try:
        done = spark.read.schema("upto long").parquet(f"{sink}/done")
    except AnalysisException:
        return None
    return done.filter(F.col("upto") < before).agg(F.max("upto")).first()[0]


def latest_rows(spark: SparkSession, sink: str, key: list[str], last: int = 1 << 62) -> DataFrame:
    """Each group's newest row up to epoch ``last``, from the newest totals before it and the epochs since."""
    rows = spark.read.parquet(f"{sink}/rows").filter(F.col("epoch") <= last)
    upto = compacted_upto(spark, sink, last)
    if upto is not None:
        totals = spark.read.parquet(f"{sink}/totals").filter(F.col("epoch") == upto)
        rows = rows.filter(F.col("epoch") > upto).unionByName(totals)
    values = [c for c in rows.columns if c not in key and c != "epoch"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*key, *[F.col("_v")[c].alias(c) for c in values])


# ---------------------------------------------------------------- audit


def trip_audit_stream(changes: DataFrame) -> DataFrame:
    """Audit rows of a change stream; id = 100000 + seq, a repeated seq logged once."""
    kept = changes.dropDuplicates(["seq"]).filter(audit.has_needed_image())
    return kept.select(
        "seq",
        *audit.audit_columns(
            F.col("action"),
            F.col("user_id"),
            F.col("changed_at"),
            F.lit(audit.AUDIT_ID_START) + F.col("seq"),
        ),
    )


# ---------------------------------------------------------------- request rules


def judged_stream(reqs: DataFrame, machine, fixed: list[str] | None = None) -> DataFrame:
    """Requests judged in ``seq`` order per trip: ``seq``, ``trip_id`` and the machine's result.

    See :func:`coachline.streaming.state.bucket_judge`.  Requests that name no trip are dealt by ``seq``.
    """
    by_trip, by_seq = (F.pmod(F.xxhash64(c), F.lit(BUCKETS)) for c in ("trip_id", "seq"))
    bucket = F.when(F.col("trip_id").isNotNull(), by_trip).otherwise(-1 - by_seq)
    return reqs.filter("seq is not null").withColumn("_bucket", bucket).groupBy("_bucket").applyInPandasWithState(
        st.bucket_judge(machine, fixed), f"seq long, trip_id long, {machine.result}", st.STATE, "append", GroupStateTimeout.NoTimeout
    )


def cancellation_stream(t: Mapping[str, DataFrame], reqs: DataFrame) -> DataFrame:
    trips = t["trips"].select("trip_id", F.col("trip_status").alias("_status")).withColumn(
        "_found", F.lit(True)
    )
    x = (
        reqs.filter(F.col("kind") == "cancel")
        .select("seq", "trip_id")
        .join(trips, "trip_id", "left")
        .withColumn("_found", F.coalesce("_found", F.lit(False)))
    )
    return judged_stream(x, st.CancelMachine())


def ticket_issue_stream(t: Mapping[str, DataFrame], reqs: DataFrame) -> DataFrame:
    x = lifecycle.prepare_ticket_requests(
        t, reqs.filter(F.col("kind") == "issue")
    )
    x = x.withColumns({"_fixed": ~F.col("_foldable"), "_no": F.lit(False)})
    return judged_stream(x, IssueMachine(), ["_no", "_sreason", "_scode", "_s0"])


def status_change_stream(
    t: Mapping[str, DataFrame], reqs: DataFrame, min_passengers: int = 15
) -> DataFrame:
    pax = written(lifecycle.trip_pax(t), "passengers")
    x = lifecycle.prepare_status_requests(t, reqs.filter(F.col("kind") == "status"), pax)
    x = x.withColumns({"_fixed": ~F.col("_foldable"), "_no": F.lit(False)})
    return judged_stream(x, StatusMachine(min_passengers), ["_no", "_freason", "_fcode", "_st_text", "_no"])


def settled_distance_stream(t: Mapping[str, DataFrame], outcomes: DataFrame) -> DataFrame:
    trips = t["trips"].select("trip_id", "bus_id", "distance")
    return (
        outcomes.filter("settles")
        .select("trip_id")
        .join(trips, "trip_id")
        .groupBy("bus_id")
        .agg(
            F.count(F.lit(1)).alias("settled_trips"),
            F.sum("distance").cast("decimal(38,2)").alias("settled_distance"),
        )
    )


def settled_revenue_stream(
    t: Mapping[str, DataFrame], outcomes: DataFrame, net: DataFrame
) -> DataFrame:
    trips = t["trips"].select("trip_id", "bus_id").join(
        t["buses"].select("bus_id", "company_id"), "bus_id"
    )
    return (
        outcomes.filter("settles")
        .select("trip_id")
        .join(trips, "trip_id")
        .join(net, "trip_id", "left")
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("settled_trips"),
            F.sum(F.coalesce("net_revenue", F.lit(0))).cast("decimal(38,2)").alias(
                "settled_revenue"
            ),
        )
    )


# ---------------------------------------------------------------- request ingest


def split_sink(reqs: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Each new request under ``sink/<target>``: its kind, or ``quarantine`` for unknown kinds.

    Requests may be redelivered at any time, so every ``seq`` is remembered.
    A batch has a folder of its own in each output; replayed, it is rewritten.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        for target in TARGETS:
            mine = batch.filter(F.col("target") == target).drop("target")
            mine.write.mode("overwrite").parquet(f"{sink}/{target}/epoch={epoch_id}")
        batch.unpersist()

    target = F.when(F.col("kind").isin(KINDS), F.col("kind")).otherwise("quarantine")
    new = reqs.filter("seq is not null").dropDuplicates(["seq"]).withColumn("target", target)
    writer = new.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(write).start()


def read_target(spark: SparkSession, sink: str, target: str) -> DataFrame:
    """Requests that :func:`split_sink` sent to ``target``, with the columns of the request log."""
    return spark.read.schema(ALL_SCHEMAS["trip_requests"]).parquet(f"{sink}/{target}/*")


# ---------------------------------------------------------------- requests of all kinds, after a replay


def live_request_stream(t: Mapping[str, DataFrame], reqs: DataFrame, min_passengers: int = 15) -> DataFrame:
    """Outcomes of new calls of all kinds, judged together in ``seq`` order per trip.

    ``t`` has the tables as the replay of all earlier calls left them; they give each
    trip's first state, so the stream goes on as if the replay had never ended.
    """
    states = written(replay.trip_states(t), "trip-states")
    calls = replay.prepare_requests(states, reqs.filter("seq is not null").filter(F.col("kind").isin(KINDS)))
    calls = calls.withColumns({"_fixed": F.col("reason").isNotNull(), "_no": F.lit(False)})
    fixed = ["kind", "_no", "reason", "code", "trip_status", "_seats", "_no"]
    return judged_stream(calls, replay.ReplayMachine(min_passengers), fixed).select(*LIVE_COLUMNS)


# ---------------------------------------------------------------- live KPIs


def trip_sales_stream(changes: DataFrame, tickets: DataFrame) -> DataFrame:
    """How the passengers and fares of trips change: a change takes its old row out and puts its new row in.

    Changes may be redelivered at any time, so every ``seq`` is remembered.
    Sums don't depend on the order of changes, nor on how batches cut them.
    """
    fitting = changes.filter("seq is not null").dropDuplicates(["seq"]).filter(F.coalesce(fits_action(), F.lit(False)))
    images = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("row")))
    rows = fitting.select(F.explode(images).alias("x")).select("x.sign", "x.row.*").filter(is_active_detail())
    return (
        rows.join(tickets.select("ticket_id", "trip_id", "price"), "ticket_id")
        .groupBy("trip_id")
        .agg(F.sum("sign").alias("passengers"), F.sum(F.col("sign") * F.col("price")).alias("fares"))
    )


def current_trip_sales(t: Mapping[str, DataFrame], changed: DataFrame) -> DataFrame:
    """Passengers and fares of every trip with tickets: as stored at the start, and what changed since."""
    held = active_detail_tickets(t).groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("sum"))
    trips = t["tickets"].select("trip_id").distinct()
    none = F.lit(0)
    return trips.join(held, "trip_id", "left").join(changed, "trip_id", "left").select(
        "trip_id", (F.coalesce("n", none) + F.coalesce("passengers", none)).alias("passenger_count"),
        money(F.coalesce("sum", none) + F.coalesce("fares", none)).alias("revenue"),
    )


def passenger_count_stream(details: DataFrame, tickets: DataFrame) -> DataFrame:
    kept = details.dropDuplicates(["booking_id", "ticket_id"]).filter(is_active_detail())
    return (
        kept.select("ticket_id")
        .join(tickets.select("ticket_id", "trip_id"), "ticket_id")
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("passenger_count"))
    )


def route_fare_stream(tickets: DataFrame, trips: DataFrame, start, end) -> DataFrame:
    return reports.monthly_fare_sums(tickets, trips, start, end)


# ---------------------------------------------------------------- (spark, root) runners


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = fresh_dir(spark, label)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_trip_audit(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    sink, ck = _dirs(spark, "stream-audit")
    _run(append_sink(trip_audit_stream(read_feed(spark, stream_glob(root, "trip_changes"), "trip_changes")), sink, ck))
    return spark.read.parquet(sink)


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, stream_glob(root, "trip_requests"), "trip_requests")


def stream_ingest_trip_requests(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the request feed into one output per kind and a quarantine; returns all with their ``target``."""
    tune(spark)
    sink, ck = _dirs(spark, "stream-ingest")
    _run(split_sink(read_feed(spark, stream_glob(root, "request_feed"), "trip_requests"), sink, ck))
    parts = [read_target(spark, sink, name).withColumn("target", F.lit(name)) for name in TARGETS]
    return reduce(DataFrame.unionByName, parts)


def stream_cancellations(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    sink, ck = _dirs(spark, "stream-cancel")
    _run(append_sink(cancellation_stream(station(spark, root), _requests(spark, root)), sink, ck))
    return spark.read.parquet(sink)


def stream_ticket_issues(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    sink, ck = _dirs(spark, "stream-issue")
    _run(append_sink(ticket_issue_stream(station(spark, root), _requests(spark, root)), sink, ck))
    return spark.read.parquet(sink)


def _status_outcomes(spark: SparkSession, root: str) -> str:
    sink, ck = _dirs(spark, "stream-status")
    _run(append_sink(status_change_stream(station(spark, root), _requests(spark, root)), sink, ck))
    return sink


def stream_status_changes(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    return spark.read.parquet(_status_outcomes(spark, root))


def _outcome_feed(spark: SparkSession, sink: str) -> DataFrame:
    return spark.readStream.schema(STATUS_SCHEMA).parquet(sink)


def stream_settled_bus_distance(spark: SparkSession, root: str) -> DataFrame:
    """Runs the status stream, then the settlement stream over its outcome sink."""
    tune(spark)
    outcomes = _status_outcomes(spark, root)
    sink, ck = _dirs(spark, "stream-distance")
    t = station(spark, root)
    _run(upsert_sink(settled_distance_stream(t, _outcome_feed(spark, outcomes)), sink, ck, ["bus_id"]))
    return latest_rows(spark, sink, ["bus_id"])


def stream_settled_company_revenue(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    outcomes = _status_outcomes(spark, root)
    sink, ck = _dirs(spark, "stream-revenue")
    t = station(spark, root)
    net = written(trip_net_revenue(t), "net-revenue")
    _run(upsert_sink(settled_revenue_stream(t, _outcome_feed(spark, outcomes), net), sink, ck, ["company_id"]))
    return latest_rows(spark, sink, ["company_id"])


def stream_trip_passenger_counts(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    sink, ck = _dirs(spark, "stream-pax")
    t = station(spark, root)
    details = read_feed(spark, stream_glob(root, "booking_details"), "booking_details")
    _run(upsert_sink(passenger_count_stream(details, t["tickets"]), sink, ck, ["trip_id"]))
    return latest_rows(spark, sink, ["trip_id"])


def stream_route_monthly_fares(
    spark: SparkSession, root: str, start=reports.REPORT_START, end=reports.REPORT_END
) -> DataFrame:
    tune(spark)
    sink, ck = _dirs(spark, "stream-fares")
    t = station(spark, root)
    tickets = read_feed(spark, stream_glob(root, "tickets"), "tickets")
    key = ["start_terminal", "end_terminal", "year", "month"]
    _run(upsert_sink(route_fare_stream(tickets, t["trips"], start, end), sink, ck, key))
    sums = latest_rows(spark, sink, key)
    return sums.select(
        *key,
        F.col("ticket_count").cast("bigint").alias("ticket_count"),
        (F.col("fare_sum").cast("double") / F.col("ticket_count").cast("double")).alias(
            "average_fare"
        ),
    )


def stream_trip_sales(spark: SparkSession, root: str) -> DataFrame:
    """Runs the changes of booking details as a stream and returns every trip's current sales."""
    tune(spark)
    sink, ck = _dirs(spark, "stream-sales")
    t = station(spark, root)
    changes = read_feed(spark, stream_glob(root, "detail_changes"), "detail_changes")
    _run(upsert_sink(trip_sales_stream(changes, t["tickets"]), sink, ck, ["trip_id"]))
    return current_trip_sales(t, latest_rows(spark, sink, ["trip_id"]))


def stream_live_requests(spark: SparkSession, root: str) -> DataFrame:
    """Replays the request log, then judges the request feed as a stream that starts where the log ends."""
    tune(spark)
    sink, ck = _dirs(spark, "stream-live")
    t = station(spark, root)
    outcomes = written(replay.replay_outcomes(t, t["trip_requests"]), "outcomes")
    left = replay.after_refunds(t, written(replay.replay_refunds(t, outcomes), "new-refunds"))
    left["trips"] = replay.replayed_trips(t, t["trip_requests"], outcomes)
    feed = read_feed(spark, stream_glob(root, "request_feed"), "request_feed")
    _run(append_sink(live_request_stream(left, feed), sink, ck))
    return spark.read.parquet(sink)
