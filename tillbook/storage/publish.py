"""Helpers for writing whole tables as plain Parquet folders."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.storage.folders import Folder, create_scratch_folder, generate_unique_name


@contextmanager
def staged(target: Folder) -> Iterator[str]:
    """Yield a staging path, and rename it to ``target`` once the write completes.

    A failed job therefore never leaves partial output at ``target``. Existing data is backed up
    to a sibling ``_previous`` folder, so a bad run can be rolled back. If the final rename fails,
    the backup is restored.
    """
    run_id = generate_unique_name()
    staging = target.parent / "_staging" / f"{target.name}-{run_id}"
    yield staging.path
    backup = target.parent / "_previous" / target.name / run_id
    if target.exists():
        target.rename(backup)
    try:
        staging.rename(target)
    finally:
        if not target.exists() and backup.exists():
            backup.rename(target)


def publish(
    df: DataFrame, target: Folder, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to ``target``, replacing any existing table, and read it back."""
    if partition_by:
        # Unlike a repartition, a rebalance splits a large partition across several tasks.
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = df.write
    with staged(target) as staging_path:
        writer.parquet(staging_path)
    return target.spark.read.schema(df.schema).parquet(target.path)


def publish_json(value: Any, target: Folder) -> None:
    """Write a small ``value``, such as a report, to the JSON file ``target``."""
    with staged(target) as staging_path:
        file = Folder(target.spark, staging_path)
        file.parent.write_json(file.name, value)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a shared scratch folder and read it back, using ``spark`` if given.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = (create_scratch_folder(spark) / "rows").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_parts(folder: Folder, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read the Parquet ``paths`` under ``folder``. Return an empty DataFrame if there are none."""
    if not paths:
        return folder.spark.range(0).drop("id").to(schema).limit(0)
    return folder.spark.read.schema(schema).parquet(
        *((folder / path).path for path in paths)
    )
