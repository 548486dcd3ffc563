"""Calendar expressions on UTC instants; all are built-in Spark functions, so they stay in codegen.

They assume the session time zone is UTC (see ``reelstar.session.use_utc``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper end of an open validity range.
OPEN_END = dt.date(9999, 12, 31)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def utc_wall_time(ts: Column | str) -> Column:
    """An instant as UTC wall-clock time without zone (``timestamp_ntz``)."""
    return (F.col(ts) if isinstance(ts, str) else ts).cast("timestamp_ntz")


def month_name(d: Column) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name, such as ``Monday``."""
    return F.date_format(d, "EEEE")


def iso_week(d: Column) -> Column:
    """ISO 8601 week number; 2022-01-01 falls in week 52 of the previous ISO year."""
    return F.weekofyear(d)


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(d).isin(1, 7)


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")
