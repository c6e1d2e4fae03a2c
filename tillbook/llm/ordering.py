"""Global running totals computed without moving the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.names import unique_column_name
from tillbook.session import shuffle_partitions
from tillbook.storage.publish import materialize


def with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], size: Column
) -> DataFrame:
    """Add ``offset``, the sum of ``size`` over all preceding rows when sorted by ``order_by``.

    ``df`` is evaluated twice, so it should be cheap to compute. The range partitions are
    materialized before summing, because Spark would sample different boundaries on recomputation.
    """
    partition_col = unique_column_name(df, "part")
    start_col = unique_column_name(df, "start")
    ranged_df = materialize(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    # Small enough to broadcast: one row per shuffle partition.
    offsets_df = F.broadcast(
        _partition_offsets(ranged_df, partition_col, [partition_col], size, start_col)
    )
    partitioned_df = ranged_df.repartitionById(
        shuffle_partitions(df.sparkSession), F.col(partition_col)
    )
    local_offset = _exclusive_running_sum(
        size, Window.partitionBy(partition_col).orderBy(*order_by)
    )
    return (
        partitioned_df.join(offsets_df, partition_col)
        .withColumn("offset", F.col(start_col) + local_offset)
        .drop(partition_col, start_col)
    )


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``sequence``, each row's position in the Parquet table that ``df`` reads in full.

    Spark numbers the files of a sorted table sequentially, but may read them in any order.
    The sequence is null if ``df`` is not read directly from files.
    """
    file_col, row_index_col, start_col = (
        unique_column_name(df, prefix) for prefix in ("file", "row", "start")
    )
    try:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.withColumns(
            {file_col: metadata["file_path"], row_index_col: metadata["row_index"]}
        )
    except AnalysisException:
        return df.withColumn("sequence", F.lit(None).cast("long"))
    # Small enough to broadcast: one row per file, and Spark already holds the file listing.
    offsets_df = F.broadcast(
        _partition_offsets(
            indexed_df, file_col, _file_sort_keys(file_col), F.lit(1), start_col
        )
    )
    numbered_df = indexed_df.join(offsets_df, file_col).withColumn(
        "sequence", F.col(start_col) + F.col(row_index_col)
    )
    return numbered_df.drop(file_col, row_index_col, start_col)


def _file_sort_keys(path_col: str) -> list[Column]:
    """Return sort keys that order part files even if their numbers exceed Spark's zero padding."""
    part_number = F.regexp_extract(path_col, r"/part-(\d+)[^/]*$", 1).try_cast("long")
    return [
        F.regexp_extract(path_col, "^.*/", 0),
        part_number,
        F.length(path_col),
        F.col(path_col),
    ]


def _partition_offsets(
    df: DataFrame,
    partition_col: str,
    order_by: Sequence[Column | str],
    size: Column,
    output_col: str,
) -> DataFrame:
    totals_df = df.groupBy(partition_col).agg(F.sum(size).alias(output_col))
    return totals_df.withColumn(
        output_col, _exclusive_running_sum(F.col(output_col), Window.orderBy(*order_by))
    )


def _exclusive_running_sum(size: Column, window: WindowSpec) -> Column:
    return F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - size
