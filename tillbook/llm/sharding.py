"""Cluster documents along a Hilbert curve to enable data skipping on multiple columns.

Each column is bucketed into equal-frequency cells. Rows are sorted by their cell's Hilbert index
and split into range partitions of equal byte size. Each partition is one file, and consecutive
partitions form a shard. Exact boundaries are computed from narrow summary tables, so the text
itself is shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.names import unique_column_name
from tillbook.functions.search import bucket_index
from tillbook.llm.columns import text_bytes
from tillbook.llm.hilbert import hilbert_index
from tillbook.llm.ordering import with_offsets
from tillbook.session import run_in_parallel, max_partition_bytes
from tillbook.storage.folders import Folder
from tillbook.storage.publish import materialize, staged

# The sort key is the curve index followed by a hash, so a skewed cell can span partitions.
_KEY_BITS = 63
_MAX_CURVE_BITS = 36


def text_size() -> Column:
    """Return the text length in bytes plus one, so that empty documents have a non-zero size."""
    return F.length(text_bytes()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    bits: int = 8,
    file_bytes: int | None = None,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Each numeric, string or date column in ``dimensions`` is bucketed into ``2 ** bits`` cells. Each
    shard's byte size is within one document of the mean. The result is range-partitioned in curve
    order, with at most roughly ``file_bytes`` per partition, so no task holds an entire large
    shard. ``file_bytes`` defaults to ``spark.sql.files.maxPartitionBytes``, the input split size.

    Nulls sort first in every dimension, and null text counts as empty. Rows within a cell are
    ordered by a hash of id and text, with ties broken by file position, so a skewed cell can be
    split even if it contains only duplicates. Some shards are left empty if a text exceeds the
    target shard size or the table has few or no rows.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) <= _MAX_CURVE_BITS:
        raise ValueError(
            f"needs a shard, and from 1 to {_MAX_CURVE_BITS} bits over all dimensions"
        )
    key_col, tiebreak_col, partition_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "origin", "run")
    )
    docs = _with_row_position_hash(docs, tiebreak_col)
    cells = run_in_parallel(
        docs.sparkSession,
        lambda dimension: _cell_index(docs, dimension, bits),
        dimensions,
    )
    hash_bits = _KEY_BITS - bits * len(dimensions)

    @F.arrow_udf("long")
    def compute_sort_key(hashes: pa.Array, *axes: pa.Array) -> pa.Array:
        index = hilbert_index([axis.to_numpy() for axis in axes], bits)
        return pa.array(index << hash_bits | hashes.to_numpy() & ((1 << hash_bits) - 1))

    keyed_df = docs.withColumn(
        key_col, compute_sort_key(F.xxhash64("doc_id", "text"), *cells)
    )
    composite_key = F.struct(key_col, tiebreak_col)
    sizes_df = materialize(
        keyed_df.select(composite_key.alias("value"), text_size().alias("size"))
    )
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 1
    partitions_per_shard = math.ceil(
        total_bytes
        / (num_shards * (file_bytes or max_partition_bytes(docs.sparkSession)))
    )
    partitions = _compute_range_boundaries(
        sizes_df, total_bytes, num_shards * partitions_per_shard
    )

    lower_bounds = _to_numpy_records(partitions["first"])
    shard_ids = partitions["part"].to_numpy() // partitions_per_shard
    row_offsets = partitions["rows"].to_numpy().cumsum() - partitions["rows"].to_numpy()
    slot_offsets = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    @F.arrow_udf("number int, shard int, first_slot long")
    def find_partition(keys: pa.Array) -> pa.Array:
        partition_ids = (
            np.searchsorted(lower_bounds, _to_numpy_records(keys), side="right").astype(
                np.int32
            )
            - 1
        )
        fields = [partition_ids, shard_ids[partition_ids], slot_offsets[partition_ids]]
        return pa.StructArray.from_arrays(fields, ["number", "shard", "first_slot"])

    assigned_df = keyed_df.withColumn(
        partition_col, find_partition(composite_key)
    ).withColumns(
        {
            "curve_index": F.shiftright(key_col, hash_bits),
            "shard": F.col(partition_col)["shard"],
            "slot": F.col(partition_col)["first_slot"],
            partition_col: F.col(partition_col)["number"],
        }
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("shard", partition_col).orderBy(key_col, tiebreak_col)
        )
        - 1
    )
    return (
        assigned_df.repartitionById(max(len(partitions), 1), F.col(partition_col))
        .withColumn("slot", F.col("slot") + row_index)
        .drop(key_col, tiebreak_col, partition_col)
    )


def write_shards(sharded_df: DataFrame, target: Folder) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by ``shard`` and read it back.

    Parquet stores min/max statistics in each file, which Spark uses to skip files when filtering.
    """
    with staged(target) as staging_path:
        sharded_df.write.partitionBy("shard").parquet(staging_path)
    return target.spark.read.schema(sharded_df.schema).parquet(target.path)


def build_file_manifest(stored_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build a manifest for other readers with each file's row count and per-dimension min/max."""
    min_max_cols = (
        F.struct(F.min(dimension).alias("min"), F.max(dimension).alias("max")).alias(
            dimension
        )
        for dimension in dimensions
    )
    file_path = stored_df.metadataColumn("_metadata")["file_path"].alias("file")
    return stored_df.groupBy("shard", file_path).agg(
        F.count("*").alias("rows"), *min_max_cols
    )


def _with_row_position_hash(docs: DataFrame, output_col: str) -> DataFrame:
    """Add a hash of each row's file path and row index that is stable across scans and retries.

    Input not read directly from Parquet is materialized first, because a non-deterministic step
    such as deduplication may keep a different row on each evaluation.
    """

    def add_position_hash(df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            output_col, F.xxhash64(metadata["file_path"], metadata["row_index"])
        )

    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    if plan.children().isEmpty():
        with suppress(AnalysisException):
            return add_position_hash(docs)
    return add_position_hash(materialize(docs))


def _to_numpy_records(structs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow structs to NumPy records, which compare field by field like Spark structs."""
    return np.rec.fromarrays([field.to_numpy() for field in structs.flatten()])


def _cell_index(docs: DataFrame, dimension: str, bits: int) -> Column:
    """Return each value's cell index by binary search over the lower bounds of non-empty cells."""
    counts_df = materialize(
        docs.groupBy(F.col(dimension).alias("value")).agg(F.count("*").alias("size"))
    )
    total_rows = counts_df.agg(F.sum("size")).first()[0] or 1
    boundaries = _compute_range_boundaries(counts_df, total_rows, 1 << bits).drop_null()
    if not len(boundaries):
        return F.lit(0)
    lower_bounds = F.lit(boundaries["first"].to_pylist())
    cell_ids = F.lit([0, *boundaries["part"].to_pylist()])
    return cell_ids[bucket_index(F.col(dimension), lower_bounds, len(boundaries))]


def _compute_range_boundaries(
    sizes_df: DataFrame, total_size: int, num_ranges: int
) -> pa.Table:
    """Split rows sorted by ``value`` into ranges of equal ``size``, assigning each by its midpoint.

    Returns the non-empty ranges in order, each with its index (``part``), lower bound (``first``)
    and row count (``rows``).
    """
    midpoint = F.col("offset") + F.col("size") / 2
    return (
        with_offsets(sizes_df, ["value"], F.col("size"))
        .withColumn("part", F.floor(midpoint * num_ranges / total_size).cast("int"))
        # A boundary cannot separate equal values, so assign them all to their earliest range.
        .groupBy("value")
        .agg(F.min("part").alias("part"), F.count("*").alias("rows"))
        .groupBy("part")
        .agg(F.min("value").alias("first"), F.sum("rows").alias("rows"))
        .toArrow()
        .sort_by("part")
    )
