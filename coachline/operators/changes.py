"""Trip change feeds: derive one from two snapshots.

:func:`diff_trip_snapshots` compares two trips snapshots by ``trip_id`` and
emits the inserts, updates and deletes between them, in the shape of the
row-change feed (``action, before, after``).  It cannot see updates that
change nothing or intermediate states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.operators.audit import trip_struct


def diff_trip_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """``trip_id, action, before, after`` for every trip added, removed or changed."""
    o = old.select("trip_id", trip_struct().alias("before"))
    n = new.select("trip_id", trip_struct().alias("after"))
    joined = o.join(n, "trip_id", "full_outer")
    action = (
        F.when(F.col("before").isNull(), F.lit("INSERT"))
        .when(F.col("after").isNull(), F.lit("DELETE"))
        .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("UPDATE"))
    )
    return joined.select("trip_id", action.alias("action"), "before", "after").filter(
        F.col("action").isNotNull()
    )
