"""Column expressions for date filters, truncation and differences."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("week", "month", "quarter", "year")
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def in_date_range(date_col: str, start: date | str, end: date | str) -> Column:
    """Return whether ``date_col`` is between ``start`` and ``end``, inclusive."""
    return F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def in_year(date_col: str, year: int | None) -> Column:
    """Return whether ``date_col`` falls in ``year``; always true if ``year`` is ``None``.

    Uses a range predicate because a filter on ``year(date_col)`` cannot be pushed down to Parquet.
    """
    return (
        F.lit(True)
        if year is None
        else in_date_range(date_col, f"{year:04}-01-01", f"{year:04}-12-31")
    )


def year_of(date_col: str) -> Column:
    return F.year(date_col).cast("long")


def period_start(date_col: str, grain: str, week_start: str = "sunday") -> Column:
    """Truncate ``date_col`` to the first day of its week, month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    if week_start not in WEEKDAYS:
        raise ValueError(f"week_start must be one of {WEEKDAYS}, not {week_start!r}")
    if grain == "week":
        return F.date_sub(F.next_day(date_col, week_start), 7)
    return F.trunc(date_col, grain)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of days from ``start`` to ``end``, or null if either is null."""
    return F.datediff(end, start).cast("long")


def month_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count month boundaries from ``start`` to ``end``; 31 January to 1 February gives 1."""
    return (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast(
        "long"
    )
