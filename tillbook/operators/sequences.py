"""Skew-aware running totals, lag/lead and row numbering within a key."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.session import shuffle_partitions
from tillbook.storage.publish import materialize

_SPLIT_COLUMN = "_piece"


@dataclass(frozen=True)
class SkewAwareWindow:
    """An ordered window per key that splits hot keys across multiple tasks.

    ``key`` must be non-null and ``order`` unique within each key. Each mapping goes from output
    column to source column: ``totals`` computes a running sum including the current row,
    ``previous`` a lag and ``following`` a lead.
    """

    key: str
    order: Sequence[str]
    totals: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)

    def apply(self, rows: DataFrame, hot: Collection) -> DataFrame:
        """Add the window columns to ``rows``. The ``hot`` keys affect partitioning, not results."""
        columns = self._within(Window.partitionBy(self.key).orderBy(*self.order))
        if not hot:
            return rows.withColumns(columns)
        is_hot = F.col(self.key).isin([value for value in hot if value is not None])
        non_hot = rows.filter(~is_hot).withColumns(columns)
        return non_hot.unionByName(
            self._in_pieces(rows.filter(is_hot)).select(non_hot.columns)
        )

    def _within(self, window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            **{
                name: F.sum(source).over(running_window)
                for name, source in self.totals.items()
            },
            **{
                name: F.lag(source).over(window)
                for name, source in self.previous.items()
            },
            **{
                name: F.lead(source).over(window)
                for name, source in self.following.items()
            },
        }

    def _in_pieces(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows, window each split and carry values across split boundaries."""
        partitioned = rows.repartitionByRange(
            shuffle_partitions(rows.sparkSession), self.key, *self.order
        )
        # Range boundaries are sampled, so materialize to give both reads the same splits.
        splits = materialize(
            partitioned.withColumn(_SPLIT_COLUMN, F.spark_partition_id())
        )
        window = Window.partitionBy(self.key, _SPLIT_COLUMN).orderBy(*self.order)
        is_first = F.lag(_SPLIT_COLUMN).over(window).isNull()
        is_last = F.lead(_SPLIT_COLUMN).over(window).isNull()
        columns = self._within(window)
        carry = F.col("_carried")
        for name in self.totals:
            columns[name] = F.coalesce(
                columns[name] + carry[name], columns[name], carry[name]
            )
        for name in self.previous:
            columns[name] = F.when(is_first, carry[name]).otherwise(columns[name])
        for name in self.following:
            columns[name] = F.when(is_last, carry[name]).otherwise(columns[name])
        boundary_values = F.broadcast(self._carries(splits))
        return splits.join(boundary_values, [self.key, _SPLIT_COLUMN]).withColumns(
            columns
        )

    def _carries(self, splits: DataFrame) -> DataFrame:
        """Compute each split's running-total offsets and boundary lag/lead values.

        The result has at most one row per range partition plus one per hot key.
        """
        sort_key = F.struct(*self.order)
        split_summaries = splits.groupBy(self.key, _SPLIT_COLUMN).agg(
            *(F.sum(source).alias(name) for name, source in self.totals.items()),
            *(
                F.max_by(source, sort_key).alias(name)
                for name, source in self.previous.items()
            ),
            *(
                F.min_by(source, sort_key).alias(name)
                for name, source in self.following.items()
            ),
        )
        window = Window.partitionBy(self.key).orderBy(_SPLIT_COLUMN)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        carry = F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in self.totals),
            *(F.lag(name).over(window).alias(name) for name in self.previous),
            *(F.lead(name).over(window).alias(name) for name in self.following),
        )
        return split_summaries.select(self.key, _SPLIT_COLUMN, carry.alias("_carried"))


def explode_count(rows: DataFrame, count_col: str, block: int = 10_000) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing the count with a 1-based index.

    Large counts are split into blocks and repartitioned first, so they explode in parallel.
    """
    blocks = (
        rows.filter(F.col(count_col) > 0)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), count_col, F.lit(block))))
        .repartition(shuffle_partitions(rows.sparkSession), *rows.columns, "_first")
    )
    block_end = F.least(F.col("_first") + (block - 1), F.col(count_col))
    return blocks.withColumn(
        count_col, F.explode(F.sequence("_first", block_end))
    ).drop("_first")
