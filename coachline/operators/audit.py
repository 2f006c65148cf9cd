"""Trip audit trail: one 20-column audit row per inserted, updated or deleted trip.

Input is a change table with ``action`` and two nullable ``trips`` structs,
``before`` and ``after``.  An insert logs the new row in the base columns, an
update logs the old row in the base columns and the new row, changed or not,
in the ``new_`` columns, and a delete logs the old row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachline.sources.schemas import AUDIT_FIELDS, TRIPS, TRIPS_AUDIT

AUDIT_ID_START = 100000
AUDIT_COLUMNS = [f.name for f in TRIPS_AUDIT.fields]
TRIP_COLUMNS = [f.name for f in TRIPS.fields]


def has_needed_image(action: str = "action") -> Column:
    a = F.col(action)
    return (
        ((a == "INSERT") & F.col("after").isNotNull())
        | ((a == "UPDATE") & F.col("before").isNotNull() & F.col("after").isNotNull())
        | ((a == "DELETE") & F.col("before").isNotNull())
    )


def audit_columns(
    action: Column, user: Column, when: Column, audit_id: Column
) -> list[Column]:
    """The audit row as a column list, from ``before`` and ``after`` structs in scope."""
    is_insert = action == F.lit("INSERT")
    base = F.when(is_insert, F.col("after")).otherwise(F.col("before"))
    new = F.when(action == F.lit("UPDATE"), F.col("after"))
    cols = [audit_id.cast("bigint").alias("trips_audit_id"), base["trip_id"].alias("trip_id")]
    for name, typ in AUDIT_FIELDS:
        cols.append(base[name].cast(typ).alias(name))
        cols.append(new[name].cast(typ).alias("new_" + name))
    cols += [
        user.cast("string").alias("user_id"),
        when.cast("timestamp_ntz").alias("trans_date"),
        F.date_format(when, "HH:mm:ss").alias("trans_time"),
        action.alias("trans_action"),
    ]
    return cols


def trip_struct(prefix: str = "", **overrides: Column) -> Column:
    """A ``trips`` row struct from flat columns, with some fields replaced."""
    fields = []
    for f in TRIPS.fields:
        c = overrides.get(f.name, F.col(prefix + f.name))
        fields.append(c.cast(f.dataType).alias(f.name))
    return F.struct(*fields)


def audit_trip_changes(changes: DataFrame, start: int = AUDIT_ID_START) -> DataFrame:
    """Audit rows for a change feed: ``seq, action, user_id, changed_at, before, after``.

    Repeated ``seq`` rows are one change; changes missing the image their
    action needs give no row.  Ids run from ``start`` in ``seq`` order.
    """
    from coachline.operators.ids import assign_ids

    kept = changes.dropDuplicates(["seq"]).filter(has_needed_image())
    numbered = assign_ids(kept, ["seq"], start, "_aid")
    return numbered.select(
        "seq",
        *audit_columns(F.col("action"), F.col("user_id"), F.col("changed_at"), F.col("_aid")),
    )


def stamp_updates(
    df: DataFrame, now, user: str, id_col: str = "_aid", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Audit rows for updates made by a bulk job: ``before``/``after`` structs and an id."""
    from coachline.functions.columns import ts_literal

    return df.select(
        *keep,
        *audit_columns(F.lit("UPDATE"), F.lit(user), ts_literal(now), F.col(id_col)),
    )
