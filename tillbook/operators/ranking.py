"""Top-k and ranking operators that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.names import unique_column_name
from tillbook.operators.skew import join_aggregated, lookup
from tillbook.storage.publish import materialize

SortOrder = Sequence[Column | str]

# Scores are ranked in buckets of this width, so each holds at most 100,000 distinct money amounts.
_SCORE_BUCKET_WIDTH = 1_000


def sort_with_salt(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort ``rows`` with a salt so that large numbers of ties do not end up in a single task.

    The salt is the input partition ID, so even exact duplicates can be split across tasks.
    """
    salt_col = unique_column_name(rows, "tie")
    return (
        rows.withColumn(salt_col, F.spark_partition_id())
        .orderBy(*order_by, salt_col)
        .drop(salt_col)
    )


def top_k(rows: DataFrame, order_by: SortOrder, k: int, rank_col: str) -> DataFrame:
    """Return the first ``k`` rows in ``order_by`` order, numbered from 1 in ``rank_col``."""
    top_rows = rows.orderBy(*order_by).limit(k)
    return top_rows.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def top_k_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``k`` rows in ``order_by`` order, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows of a hot
    group. This pushdown requires a filter on the uncast row number, so the cast comes last.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("long"))


def dense_top_k_per_group(
    rows: DataFrame, group_col: str, score_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return all rows with one of their group's ``k`` highest distinct scores, nulls last.

    Only distinct scores are ranked, so tied rows are never shuffled to a single task.
    """
    rows = materialize(rows)
    top_scores = top_k_per_group(
        rows.select(group_col, score_col).distinct(),
        [group_col],
        [F.desc(score_col)],
        k,
        rank_col,
    )
    # A struct key makes the join null-safe for both the group and the score.
    join_key = F.struct(group_col, score_col).alias("_place")
    ranks = materialize(top_scores.select(join_key, rank_col))
    return join_aggregated(rows.select("*", join_key), ranks, "_place", "inner").drop(
        "_place"
    )


def with_global_rank(rows: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a higher score, so ties share a rank.

    ``score_col`` must be a non-null count or money amount. Rows are counted per score, and the
    counts are accumulated within score buckets; only one total per bucket goes to a single task.
    ``rows`` is read twice, so it should be materialized.
    """
    counts = materialize(rows.groupBy(score_col).count())
    scores = counts.withColumn("band", F.floor(F.col(score_col) / _SCORE_BUCKET_WIDTH))
    bucket_offsets = (
        scores.groupBy("band")
        .agg(F.sum("count").alias("count"))
        .select(
            "band",
            _preceding_row_count(Window.orderBy(F.desc("band"))).alias(
                "in_higher_bands"
            ),
        )
    )
    offset_in_bucket = _preceding_row_count(
        Window.partitionBy("band").orderBy(F.desc(score_col))
    )
    ranks = scores.join(bucket_offsets, "band").select(
        score_col, (F.col("in_higher_bands") + offset_in_bucket + 1).alias(rank_col)
    )
    return lookup(rows, ranks, score_col, counts=counts).select(*rows.columns, rank_col)


def max_row_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key, by ``order_cols`` and then the other columns, nulls lowest.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    value_cols = [
        *order_cols,
        *(name for name in rows.columns if name not in (*key_cols, *order_cols)),
    ]
    max_rows = rows.groupBy(*key_cols).agg(F.max(F.struct(*value_cols)).alias("_row"))
    return max_rows.select(*key_cols, "_row.*").select(rows.columns)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest ``count_col``, breaking ties by smallest value."""
    return F.min(F.struct((-F.col(count_col)).alias("rarity"), value_col))[value_col]


def _preceding_row_count(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - F.col("count")
