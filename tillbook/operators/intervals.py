"""Daily counts of open date intervals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_open_intervals_per_day(
    rows: DataFrame, calendar: str, intervals: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Count open intervals for each ``report_date`` from the minimum to maximum of ``calendar``.

    ``intervals`` maps each output column to a start date (inclusive) and an end date (exclusive).
    Intervals with a null start are ignored; those with a null end stay open indefinitely.

    Instead of being exploded to every day it covers, each interval emits +1 at its start and -1 at
    its end. Only the summed deltas, one row per day, go to a single task for the running total.
    """
    events = [_build_delta_event(F.col(calendar), "_calendar", 1)]
    for name, (start, end) in intervals.items():
        is_valid = start.isNotNull() & (end.isNull() | (start < end))
        events += [
            _build_delta_event(F.when(is_valid, start), name, 1),
            _build_delta_event(F.when(is_valid, end), name, -1),
        ]
    daily_deltas = (
        rows.select(F.inline(F.array(*events)))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            *(
                F.sum(
                    F.when(F.col("series") == name, F.col("step")).otherwise(0)
                ).alias(name)
                for name in ("_calendar", *intervals)
            )
        )
    )
    by_day = Window.orderBy("day")
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    calendar_day = F.when(F.col("_calendar") > 0, F.col("day"))
    day_before_next_event = F.date_sub(F.lead("day").over(by_day), 1)
    running_totals = daily_deltas.select(
        F.greatest("day", F.min(calendar_day).over(all_days)).alias("first"),
        F.least(day_before_next_event, F.max(calendar_day).over(all_days)).alias(
            "last"
        ),
        *(F.sum(name).over(by_day).alias(name) for name in intervals),
    )
    return running_totals.filter(F.col("first") <= F.col("last")).select(
        F.explode(F.sequence("first", "last")).alias("report_date"), *intervals
    )


def _build_delta_event(day: Column, series: str, delta: int) -> Column:
    return F.struct(
        day.alias("day"), F.lit(series).alias("series"), F.lit(delta).alias("step")
    )
