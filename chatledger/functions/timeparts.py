"""Calendar weeks and elapsed time as native Spark column expressions.

Dashboard weeks are ``%Y-%W`` weeks: weeks start on Monday and are counted
within the calendar year, with the days before the year's first Monday in
week 00.  They run 00..53 and are *not* ISO weeks (``weekofyear``), which
disagree around New Year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatledger.functions.util import ColumnLike, as_col


def monday_week_number(ts: ColumnLike) -> Column:
    """Week of the year, Monday-started, 0..53 (strftime ``%W``)."""
    day = F.to_date(as_col(ts))
    # weekday(): Monday = 0 ... Sunday = 6
    return F.floor((F.dayofyear(day) + F.lit(6) - F.weekday(day)) / F.lit(7)).cast("int")


def week_label(ts: ColumnLike) -> Column:
    """``'YYYY-WW'`` label of a timestamp's calendar date, e.g. ``'2025-00'``."""
    day = F.to_date(as_col(ts))
    return F.format_string("%04d-%02d", F.year(day), monday_week_number(day))


def week_key(ts: ColumnLike) -> Column:
    """``YYYY * 100 + WW`` as a long, e.g. ``202453`` for 2024-12-30."""
    day = F.to_date(as_col(ts))
    return (F.year(day).cast("long") * F.lit(100) + monday_week_number(day)).cast("long")


def whole_units_between(unit: str, start: ColumnLike, end: ColumnLike) -> Column:
    """Whole ``unit``s elapsed from ``start`` to ``end``, truncated toward zero.

    ``unit`` is ``SECOND``, ``MINUTE`` or ``HOUR``.  For ``timestamp_ntz``
    inputs the result does not depend on the session time zone.
    """
    micros = micros_between(start, end)
    length = F.lit({"SECOND": 1, "MINUTE": 60, "HOUR": 3600}[unit] * 1_000_000)
    return ((micros - micros % length) / length).cast("long")


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Microseconds from ``start`` to ``end``; subtracting, unlike ``timestamp_diff``, ignores the session's clock changes."""
    interval = (as_col(end) - as_col(start)).cast("interval second")
    return (interval.cast("decimal(24,6)") * 1_000_000).cast("long")


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double, fractions kept."""
    interval = (as_col(end) - as_col(start)).cast("interval second")
    return interval.cast("decimal(24,6)").cast("double")
