"""Skew-aware joins for tables dominated by a hot key, such as the guest checkout account."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.names import unique_column_name
from tillbook.session import shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.tillbook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000
TASK_BYTES_SETTING = "spark.tillbook.taskBytes"
# About 250,000 orders, which take 30 times their on-disk size in a hash table or a sort.
DEFAULT_TASK_BYTES = 3 << 20

_SAMPLE_ROWS_PER_HOT_KEY = 250
# Splits are hash-partitioned, so they must be smaller than a task's share to balance the load.
_SPLITS_PER_TASK = 4
_MAX_TASKS = 20_000
# The size Spark reports for data that is not backed by files.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_hot_keys(rows: DataFrame, key: str) -> dict[Any, int]:
    """Map each value of ``key`` that is too frequent for one task to its salt bucket count.

    The estimate is sampled once and cached for all DataFrames that resolve to the same stored
    column. It only affects partitioning, never results.
    """
    keys = rows.select(F.col(key).alias("key"))
    spark = rows.sparkSession
    plan = keys._jdf.queryExecution().optimizedPlan()
    settings = (_get_hot_key_threshold(spark), shuffle_partitions(spark))
    cache_key = (
        spark,
        settings,
        plan.semanticHash(),
        _estimate_input_bytes(keys),
        keys.dtypes[0],
    )
    return _sample_hot_keys(_KeyColumn(cache_key, keys))


def hot_keys_from_counts(
    counts: DataFrame, key: str, fraction: float = 1.0
) -> dict[Any, int]:
    """Like ``estimate_hot_keys``, from ``key`` and ``count`` rows covering ``fraction`` of a table.

    A hot key fills more than one split, so the total number of splits bounds the result size.
    """
    spark = counts.sparkSession
    num_splits = _SPLITS_PER_TASK * shuffle_partitions(spark)
    top_counts = (
        counts.rollup(key)
        .agg(F.sum("count").alias("rows"), F.grouping(key).alias("is_total"))
        .filter(F.col("rows") >= _get_hot_key_threshold(spark) * fraction)
        .orderBy(F.desc("is_total"), F.desc("rows"))
        .take(num_splits + 1)
    )
    if not top_counts:
        return {}
    total, *frequent = top_counts
    split_size = total.rows / num_splits
    return {
        row[key]: math.ceil(row.rows / split_size)
        for row in frequent
        if row.rows > split_size
    }


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the total input size of ``table`` is within the broadcast join threshold."""
    limit = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_input_bytes(table) <= limit


def join_aggregated(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join two DataFrames already aggregated to a few rows per ``key``, so neither is skewed."""
    return rows.join(F.broadcast(table) if is_broadcastable(table) else table, key, how)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with a few rows per ``key``.

    The join key must be a number, string or date. A small table is broadcast; otherwise hot keys
    are detected and salted. Pass ``sample_from`` to sample another DataFrame when ``rows`` is
    streaming or expensive to recompute, or per-key row ``counts`` to skip sampling.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), key, how)
    if counts is None:
        hot_keys = estimate_hot_keys(rows if sample_from is None else sample_from, key)
    else:
        hot_keys = hot_keys_from_counts(counts, key)
    return salted_join(rows, table, key, how, hot_keys)


def spread_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Like ``lookup``, with partitions sized as in ``repartition_by_key`` so sorts do not spill."""
    if is_broadcastable(table) or is_broadcastable(rows):
        return lookup(rows, table, key, how, sample_from)
    hot_keys = estimate_hot_keys(rows if sample_from is None else sample_from, key)
    return salted_join(rows, table, key, how, hot_keys, _estimate_task_count(rows))


def repartition_by_key(
    rows: DataFrame, key: str, sample_from: DataFrame | None = None
) -> DataFrame:
    """Deal ``rows`` out by ``key``, to a task per ``spark.tillbook.taskBytes`` of their files.

    Spark sizes tasks by compressed bytes, so one that groups by a nearly unique key holds millions
    of groups. After this a task holds a bounded number, and grouping by ``key`` needs no further
    shuffle unless a key is hot and had to be cut. A small table is left as it is.
    """
    if is_broadcastable(rows):
        return rows
    hot_keys = estimate_hot_keys(rows if sample_from is None else sample_from, key)
    return rows.repartition(
        _estimate_task_count(rows), key, *([_salt(key, hot_keys)] if hot_keys else [])
    )


def repartition_with_salt(
    rows: DataFrame, key: str, hot_keys: dict[Any, int], salt_col: str
) -> DataFrame:
    """Repartition by ``key`` and a new column ``salt_col`` that splits the ``hot_keys``."""
    if not hot_keys:
        return repartition_by_key(rows, key).withColumn(salt_col, F.lit(0))
    return rows.withColumn(salt_col, _salt(key, hot_keys)).repartition(
        _estimate_task_count(rows), key, salt_col
    )


def aggregate_per_key(
    rows: DataFrame,
    group_cols: Sequence[str],
    sample_from: DataFrame | None = None,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Aggregate by ``group_cols`` in bounded-size partitions keyed on the first grouping column.

    ``agg_funcs`` maps each column to an aggregate that can merge its own partial results, such as
    sum or max, because hot keys are pre-aggregated per salt bucket.
    """
    key = group_cols[0]
    salt_col = unique_column_name(rows, "piece")
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def aggregate(df: DataFrame, *cols: str) -> DataFrame:
        return (
            df.groupBy(*cols).agg(*agg_exprs)
            if agg_exprs
            else df.select(*cols).distinct()
        )

    if is_broadcastable(rows):
        return aggregate(rows, *group_cols)
    if hot_keys := estimate_hot_keys(rows if sample_from is None else sample_from, key):
        rows = aggregate(
            repartition_with_salt(rows, key, hot_keys, salt_col), *group_cols, salt_col
        )
    return aggregate(rows.repartition(_estimate_task_count(rows), key), *group_cols)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    hot_keys: dict[Any, int],
    num_partitions: int | None = None,
) -> DataFrame:
    """Join on ``key``, salting hot keys in ``rows`` and replicating their matches in ``table``."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of unmatched rows")
    join_keys = [key]
    salt_col = unique_column_name(rows, "salt")
    if hot_keys:
        join_keys = [key, salt_col]
        rows = rows.withColumn(salt_col, _salt(key, hot_keys))
        salt_values = F.sequence(F.lit(0), _salt_bucket_count(F.col(key), hot_keys) - 1)
        table = table.withColumn(salt_col, F.explode(salt_values))
    if num_partitions:
        rows = rows.repartition(num_partitions, *join_keys)
        table = table.repartition(num_partitions, *join_keys)
    return rows.join(table, join_keys, how).drop(*join_keys[1:])


@dataclass(frozen=True)
class _KeyColumn:
    identity: tuple
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _sample_hot_keys(column: _KeyColumn) -> dict[Any, int]:
    fraction = min(
        1.0, _SAMPLE_ROWS_PER_HOT_KEY / _get_hot_key_threshold(column.rows.sparkSession)
    )
    sample = column.rows.sample(fraction, seed=0)
    return hot_keys_from_counts(sample.withColumn("count", F.lit(1)), "key", fraction)


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _estimate_input_bytes(rows: DataFrame) -> int:
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(inputs.apply(i).stats().sizeInBytes() for i in range(inputs.size()))


def _estimate_task_count(rows: DataFrame) -> int:
    spark = rows.sparkSession
    input_bytes = _estimate_input_bytes(rows)
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    num_tasks = (
        math.ceil(input_bytes / bytes_per_task) if input_bytes < _UNKNOWN_BYTES else 1
    )
    return max(shuffle_partitions(spark), min(num_tasks, _MAX_TASKS))


def _salt(key: str, hot_keys: dict[Any, int]) -> Column:
    # Salt by input partition ID: unlike a row hash it can separate exact duplicates, and unlike a
    # random number it is stable across task retries.
    return F.spark_partition_id() % _salt_bucket_count(F.col(key), hot_keys)


def _salt_bucket_count(key: Column, hot_keys: dict[Any, int]) -> Column:
    non_null_keys = {
        value: count for value, count in hot_keys.items() if value is not None
    }
    num_buckets = F.when(key.isNull(), hot_keys.get(None, 1))
    if non_null_keys:
        counts = F.map_from_arrays(
            F.lit(list(non_null_keys)), F.lit(list(non_null_keys.values()))
        )
        num_buckets = num_buckets.when(key.isin(list(non_null_keys)), counts[key])
    return num_buckets.otherwise(1)
