"""Helpers for reading corpus tables and splitting them into folds."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.shop import table_location

CorpusPath = str | os.PathLike


def read_table(spark: SparkSession, corpus: CorpusPath, name: str) -> DataFrame:
    """Read ``<corpus>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_location(spark, corpus, name).path)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate that selects the rows in ``fold``.

    A row's fold is the CRC-32 of its ``doc_id`` string modulo ``num_folds``, so the split can be
    reproduced outside Spark.
    """
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold
