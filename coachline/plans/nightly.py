"""The night's changes: three jobs one after the other, and one audit history that outlives them.

Each job works on the tables that the one before left and writes its own
folder, closed by a manifest.  Its audit rows become one part of the history,
under the number of the run, with ids that go on from the highest id of earlier runs.
A job whose folder is complete is not run again, and a part that is written twice is
written with the same rows, so a repeated night adds nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.functions.columns import RUN_NOW, RUN_USER
from coachline.operators import lifecycle
from coachline.operators.audit import AUDIT_ID_START
from coachline.plans import snapshots
from coachline.session import written
from coachline.sources.schemas import TRIPS_AUDIT

HISTORY_COLUMNS = ["run_no", "seq", *TRIPS_AUDIT.fieldNames()]


def read_history(spark: SparkSession, history: str, before: int | None = None) -> DataFrame:
    """The audit rows of all runs, or of those before a run."""
    ddl = "run_no int, seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIPS_AUDIT.fields)
    rows = spark.read.schema(ddl).parquet(history).select(*HISTORY_COLUMNS)
    return rows if before is None else rows.filter(F.col("run_no") < before)


def next_audit_id(spark: SparkSession, history: str, run_no: int) -> int:
    if run_no == 1:
        return AUDIT_ID_START
    highest = read_history(spark, history, run_no).agg(F.max("trips_audit_id")).first()[0]
    return AUDIT_ID_START if highest is None else highest + 1


def issue(t: Mapping[str, DataFrame], raw: DataFrame, now, user: str) -> tuple[dict, object]:
    outcomes = written(lifecycle.judge_ticket_requests(t, raw), "outcomes")
    new = lifecycle.issued_tickets(t, raw, outcomes)
    tables = {"tickets": t["tickets"].unionByName(new), "trips": lifecycle.issued_trip_seats(t, raw, outcomes)}
    return tables, lambda start: lifecycle.ticket_issue_audit(t, raw, outcomes, now, user, start)


def cancel(t: Mapping[str, DataFrame], raw: DataFrame, now, user: str) -> tuple[dict, object]:
    outcomes = written(lifecycle.judge_cancellations(t, raw), "outcomes")
    new = written(lifecycle.cancellation_refunds(t, outcomes, now), "new-refunds")
    tables = {
        "refunds": t["refunds"].unionByName(new.select(*t["refunds"].columns)),
        "booking_details": lifecycle.cancelled_booking_details(t, new),
        "trips": lifecycle.cancelled_trips(t, outcomes),
    }
    return tables, lambda start: lifecycle.cancellation_audit(t, outcomes, now, user, start, keep=("seq",))


def change_status(t: Mapping[str, DataFrame], raw: DataFrame, now, user: str) -> tuple[dict, object]:
    outcomes = written(lifecycle.judge_status_changes(t, raw), "outcomes")
    tables = {
        "trips": lifecycle.status_change_trips(t, raw, outcomes),
        "buses": lifecycle.settled_bus_distances(t, outcomes),
        "companies": lifecycle.settled_company_revenue(t, outcomes),
    }
    return tables, lambda start: lifecycle.status_change_audit(t, raw, outcomes, now, user, start)


JOBS = {"issue": issue, "cancel": cancel, "status": change_status}
#: What each job changes.
CHANGED = {"issue": ["tickets", "trips"], "cancel": ["refunds", "booking_details", "trips"], "status": ["trips", "buses", "companies"]}


def run_night(
    spark: SparkSession, t: Mapping[str, DataFrame], raw_requests: DataFrame, out_dir: str, history: str,
    first_run: int = 1, now=RUN_NOW, user: str = RUN_USER,
) -> dict[str, DataFrame]:
    """Issue tickets, cancel trips and change statuses; returns the tables as the last job leaves them.

    ``out_dir`` belongs to this night, ``history`` to all nights; ``first_run`` follows the last run in it.
    """
    tables = dict(t)
    for run_no, (name, job) in enumerate(JOBS.items(), first_run):
        folder = f"{out_dir}/{name}"
        if not snapshots.is_complete(spark, folder):
            changed, audit = job(tables, raw_requests, now, user)
            items = {f"{folder}/{table}": (df, None) for table, df in changed.items()}
            items[f"{history}/run_no={run_no}"] = (audit(next_audit_id(spark, history, run_no)), None)
            snapshots.write_tables(items)
            snapshots.mark_complete(spark, folder, list(changed))
        tables |= {table: spark.read.schema(t[table].schema).parquet(f"{folder}/{table}") for table in CHANGED[name]}
    return tables
