"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Status text is free-form: tests upper-case it without
trimming, so ``' Booked'`` is not booked and ``'End '`` has not ended.
"""

from __future__ import annotations

import datetime as _dt
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detail statuses that hold a seat, compared after upper-casing.
ACTIVE_DETAIL_STATUSES = ["BOOKED", "TRANSFERRED"]
# Trip statuses the reports count, compared exactly as stored.
REPORTED_TRIP_STATUSES = ["End", "Scheduled"]
# Default report period, the one the station reports are run for.
REPORT_START = "2024-01-01"
REPORT_END = "2025-12-31"
# Default period of the KPI detail queries.
KPI_START = "2025-01-01"
KPI_END = "2025-12-31"
# Default run time and user of the bulk jobs.
RUN_NOW = "2026-01-15 10:30:00"
RUN_USER = "etl"


def is_active_detail(status: str = "status", refund_id: str = "refund_id") -> Column:
    """A booking detail holds its seat: no refund, status Booked or Transferred."""
    return F.col(refund_id).isNull() & F.upper(F.col(status)).isin(ACTIVE_DETAIL_STATUSES)


def is_ended(status: str = "trip_status") -> Column:
    return F.upper(F.col(status)) == F.lit("END")


def has_text(c: str) -> Column:
    """Neither null nor the empty string; blanks count as text."""
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def route_label(start: str = "start_terminal", end: str = "end_terminal") -> Column:
    return F.concat_ws("", F.col(start), F.lit(" -> "), F.col(end))


def month_name(ts: str = "trip_date_time") -> Column:
    """Full English month name, e.g. ``April``."""
    return F.date_format(F.col(ts), "MMMM")


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a date, datetime or ISO text."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value).strip()
        if len(text) == 10:
            text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def in_period(start, end, ts: str = "trip_date_time") -> Column:
    """Inclusive period from midnight of ``start`` to midnight of ``end``.

    A period given as two dates therefore ends at the start of its last day;
    pass a datetime as ``end`` to include that day.
    """
    return F.col(ts).between(ts_literal(start), ts_literal(end))


def in_months_of(start, end, year: str = "year", month: str = "month") -> Column:
    """Whether a year and month lie in a period; on partition columns, folders outside are never read."""
    from_, to = (str(x)[:7].split("-") for x in (start, end))
    months = F.col(year) * 12 + F.col(month)
    return months.between(int(from_[0]) * 12 + int(from_[1]), int(to[0]) * 12 + int(to[1]))


def below_ratio(num: Column, den: Column, threshold) -> Column:
    """Exact test ``num / den < threshold`` on integers, null when ``den`` is 0."""
    frac = Fraction(str(threshold))
    p, q = frac.numerator, frac.denominator
    lhs = num.cast("decimal(38,0)") * F.lit(q)
    rhs = den.cast("decimal(38,0)") * F.lit(p)
    return F.when(den > 0, lhs < rhs).when(den < 0, lhs > rhs)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def money(c: Column) -> Column:
    return c.cast("decimal(38,2)")
