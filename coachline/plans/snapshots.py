"""Jobs that write a new station snapshot.

A snapshot is a folder with one Parquet dataset per table and a ``_manifest``
dataset written last; a snapshot without its manifest is incomplete and must
not be read.  Every job writes into a fresh folder and never over a path it
reads.  Outputs are deterministic (ids follow a stated order), so a rerun
after a stop rewrites the same snapshot: each table is written in overwrite
mode, so nothing is appended twice.

Results that several outputs derive from, such as request outcomes, are
written first and read back, which cuts their lineage: a lost executor
recomputes from the written table, not from the whole plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.functions.columns import RUN_NOW, RUN_USER, in_months_of, in_period
from coachline.operators import bookings, lifecycle, loading, quality, replay
from coachline.operators.requests import KINDS, distinct_requests, quarantined_requests
from coachline.sources.schemas import ALL_SCHEMAS, TRIP_CHANGES
from coachline.sources.tables import read_table

MANIFEST = "_manifest"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (overwrite) and return the written table, which may be empty, read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    items: Mapping[str, tuple[DataFrame, list[str] | None]], parallel: int = 4
) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs; path -> (df, partition columns).

    Small outputs leave most executors idle when written one after another;
    submitting them together lets the scheduler overlap them.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {path: pool.submit(write_table, df, path, parts) for path, (df, parts) in items.items()}
        return {path: f.result() for path, f in futures.items()}


def mark_complete(spark: SparkSession, out_dir: str, tables: list[str]) -> None:
    """Write the manifest; only now is the snapshot usable."""
    rows = [(name,) for name in tables]
    spark.createDataFrame(rows, "table_name string").coalesce(1).write.mode("overwrite").json(
        f"{out_dir}/{MANIFEST}"
    )


def is_complete(spark: SparkSession, out_dir: str) -> bool:
    try:
        spark.read.json(f"{out_dir}/{MANIFEST}").limit(1).collect()
        return True
    except Exception:
        return False


def read_snapshot_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    if not is_complete(spark, out_dir):
        raise RuntimeError(f"snapshot {out_dir} is incomplete")
    return spark.read.parquet(f"{out_dir}/{name}")


def run_cancellations(
    spark: SparkSession, t: Mapping[str, DataFrame], raw_requests: DataFrame, out_dir: str,
    now=RUN_NOW, user: str = RUN_USER,
) -> dict[str, DataFrame]:
    """Cancel trips in bulk and write the resulting snapshot."""
    outcomes = write_table(lifecycle.judge_cancellations(t, raw_requests), f"{out_dir}/outcomes")
    new_refunds = write_table(
        lifecycle.cancellation_refunds(t, outcomes, now), f"{out_dir}/new_refunds"
    )
    refund_cols = [f.name for f in ALL_SCHEMAS["refunds"].fields]
    rest = {
        "refunds": t["refunds"].unionByName(new_refunds.select(*refund_cols)),
        "booking_details": lifecycle.cancelled_booking_details(t, new_refunds),
        "trips": lifecycle.cancelled_trips(t, outcomes),
        "trips_audit": lifecycle.cancellation_audit(t, outcomes, now, user),
    }
    written = _write_rest(out_dir, rest)
    written.update(outcomes=outcomes, new_refunds=new_refunds)
    mark_complete(spark, out_dir, list(written))
    return written


def _write_rest(out_dir: str, frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    done = write_tables({f"{out_dir}/{name}": (df, None) for name, df in frames.items()})
    return {name: done[f"{out_dir}/{name}"] for name in frames}


def run_ticket_issue(
    spark: SparkSession, t: Mapping[str, DataFrame], raw_requests: DataFrame, out_dir: str,
    now=RUN_NOW, user: str = RUN_USER,
) -> dict[str, DataFrame]:
    """Issue tickets in bulk and write the resulting snapshot."""
    outcomes = write_table(lifecycle.judge_ticket_requests(t, raw_requests), f"{out_dir}/outcomes")
    new_tickets = write_table(
        lifecycle.issued_tickets(t, raw_requests, outcomes), f"{out_dir}/new_tickets"
    )
    written = _write_rest(
        out_dir,
        {
            "tickets": t["tickets"].unionByName(new_tickets),
            "trips": lifecycle.issued_trip_seats(t, raw_requests, outcomes),
            "trips_audit": lifecycle.ticket_issue_audit(t, raw_requests, outcomes, now, user),
        },
    )
    written.update(outcomes=outcomes, new_tickets=new_tickets)
    mark_complete(spark, out_dir, list(written))
    return written


def run_status_changes(
    spark: SparkSession, t: Mapping[str, DataFrame], raw_requests: DataFrame, out_dir: str,
    now=RUN_NOW, user: str = RUN_USER,
) -> dict[str, DataFrame]:
    """Apply status changes in bulk, settle ended trips, and write the resulting snapshot.

    Settlement adds to the stored totals of the input snapshot, which is
    never modified, so a rerun settles no trip twice.
    """
    outcomes = write_table(lifecycle.judge_status_changes(t, raw_requests), f"{out_dir}/outcomes")
    written = _write_rest(
        out_dir,
        {
            "trips": lifecycle.status_change_trips(t, raw_requests, outcomes),
            "buses": lifecycle.settled_bus_distances(t, outcomes),
            "companies": lifecycle.settled_company_revenue(t, outcomes),
            "trips_audit": lifecycle.status_change_audit(t, raw_requests, outcomes, now, user),
        },
    )
    written["outcomes"] = outcomes
    mark_complete(spark, out_dir, list(written))
    return written


def run_replay(
    spark: SparkSession, t: Mapping[str, DataFrame], raw_requests: DataFrame, out_dir: str,
    now=RUN_NOW, user: str = RUN_USER,
) -> dict[str, DataFrame]:
    """Replay all requests in one order and write every table that they change."""
    outcomes = write_table(replay.replay_outcomes(t, raw_requests), f"{out_dir}/outcomes")
    written = _write_rest(out_dir, replay.replay_effects(t, raw_requests, outcomes, now, user))
    written["outcomes"] = outcomes
    mark_complete(spark, out_dir, list(written))
    return written


def run_trip_merge(spark: SparkSession, t: Mapping[str, DataFrame], changes: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Merge the trip change feed and write outcomes, merged trips and audit rows."""
    kept, _ = ingest_trip_changes(changes)
    written = _write_rest(out_dir, replay.upsert_trips(t, kept))
    mark_complete(spark, out_dir, list(written))
    return written


def run_sales_mart(spark: SparkSession, t: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write all sales partitioned by year and month of departure; sales without a trip date have their own folder."""
    sales = bookings.sales(t)
    dated = sales.withColumn("year", F.year("trip_date_time")).withColumn("month", F.month("trip_date_time"))
    mart = write_table(dated, f"{out_dir}/sales", ["year", "month"])
    mark_complete(spark, out_dir, ["sales"])
    return mart.select(*sales.columns)


def run_sales_load(spark: SparkSession, t: Mapping[str, DataFrame], landed: DataFrame, out_dir: str) -> DataFrame:
    """Write the booking details with the landed sales that fit, and the others with their outcome to quarantine.

    Sales that the booking details already hold are recognised, so a file that lands again adds nothing.
    """
    judged = write_table(bookings.judge_new_sales(t, landed), f"{out_dir}/landed")
    new = judged.filter("outcome = 'LOADED'").drop("outcome")
    written = _write_rest(
        out_dir, {"booking_details": t["booking_details"].unionByName(new), "quarantine": judged.filter("outcome <> 'LOADED'")}
    )
    mark_complete(spark, out_dir, [*written, "landed"])
    return judged


def run_trip_load(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the lines that fit as trips, and every value that does not with its line and column to quarantine."""
    found = write_table(loading.convert_trips(lines), f"{out_dir}/converted")
    good = found.filter(F.size("bad_columns") == 0).select(*ALL_SCHEMAS["trips"].fieldNames())
    written = _write_rest(out_dir, {"trips": good, "quarantine": loading.bad_values(lines, found)})
    mark_complete(spark, out_dir, [*written, "converted"])
    return found


def publish_report(lines: DataFrame, path: str) -> DataFrame:
    """Write a report (``line_no``, ``line``) as text files that, read in the order of their names, give its lines in order."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = lines.repartitionByRange(parts, "line_no").sortWithinPartitions("line_no")
    ordered.select("line").write.mode("overwrite").text(path)
    files = lines.sparkSession.read.text(path).groupBy(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"))
    return files.agg(F.count(F.lit(1)).alias("line_count"), F.sum(F.length("value")).alias("char_count"))


def load_station_snapshot(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Read the twelve raw tables strictly with their schemas and write them as one snapshot.

    Trips are partitioned by year and month of departure, see :func:`read_loaded_trips`.  Returns the row count of every written table.
    """
    items = {}
    for name in ALL_SCHEMAS:
        df = read_table(spark, root, name, strict=True)
        if name == "trips":
            df = df.withColumn("year", F.year("trip_date_time")).withColumn(
                "month", F.month("trip_date_time")
            )
            items[f"{out_dir}/{name}"] = (df, ["year", "month"])
        else:
            items[f"{out_dir}/{name}"] = (df, None)
    done = write_tables(items)
    counts = []
    for name in ALL_SCHEMAS:
        written = done[f"{out_dir}/{name}"]
        counts.append(
            written.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    mark_complete(spark, out_dir, list(ALL_SCHEMAS))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_loaded_trips(spark: SparkSession, out_dir: str, start=None, end=None) -> DataFrame:
    """Trips from a loaded snapshot, without the partition columns; of a period, only its months' folders are read."""
    trips = read_snapshot_table(spark, out_dir, "trips")
    if start is not None:
        trips = trips.filter(in_months_of(start, end) & in_period(start, end))
    return trips.select(*ALL_SCHEMAS["trips"].fieldNames())


def run_validation(
    spark: SparkSession, t: Mapping[str, DataFrame], out_dir: str, tables=None
) -> DataFrame:
    """Check the station tables; write valid and quarantined rows, counts and a summary.

    Each table's checked rows are written once, partitioned by
    ``quarantined``; the valid rows are the ``quarantined=false`` folder and
    the quarantined ones keep the names of their failed checks.
    """
    items = {
        f"{out_dir}/rows/{table}": (
            rows.withColumn("quarantined", F.size("failed_checks") > 0),
            ["quarantined"],
        )
        for table, rows in quality.validate_tables(t, tables).items()
    }
    done = write_tables(items)
    checked = {path.rsplit("/", 1)[1]: df for path, df in done.items()}
    write_table(quality.violation_counts(checked), f"{out_dir}/violation_counts")
    summary = write_table(quality.validation_summary(t, checked), f"{out_dir}/summary")
    mark_complete(spark, out_dir, ["rows", "violation_counts", "summary"])
    return summary


def valid_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    rows = read_snapshot_table(spark, out_dir, f"rows/{table}")
    return rows.filter(~F.col("quarantined")).drop("failed_checks", "quarantined")


def run_request_ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Distinct requests, written split by kind, with unknown kinds quarantined."""
    known = distinct_requests(raw.filter(F.col("kind").isin(KINDS)))
    write_table(known, f"{out_dir}/requests", ["kind"])
    write_table(quarantined_requests(raw), f"{out_dir}/quarantine")
    mark_complete(spark, out_dir, ["requests", "quarantine"])
    return distinct_requests(raw)


def fits_action() -> object:
    a = F.col("action")
    before, after = F.col("before").isNotNull(), F.col("after").isNotNull()
    return (
        ((a == "INSERT") & after & ~before)
        | ((a == "DELETE") & before & ~after)
        | ((a == "UPDATE") & before & after)
    )


def ingest_trip_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per ``seq``; changes whose images fit their action, and the rest."""
    distinct = changes.filter(F.col("seq").isNotNull()).dropDuplicates(["seq"]).select(
        *TRIP_CHANGES.fieldNames()
    )
    ok = F.coalesce(fits_action(), F.lit(False))
    return distinct.filter(ok), distinct.filter(~ok)


def run_change_ingest(spark: SparkSession, changes: DataFrame, out_dir: str) -> DataFrame:
    kept, quarantined = ingest_trip_changes(changes)
    written = write_table(kept, f"{out_dir}/changes")
    write_table(quarantined, f"{out_dir}/quarantine")
    mark_complete(spark, out_dir, ["changes", "quarantine"])
    return written
