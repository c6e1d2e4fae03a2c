"""Helpers for reading a stored table as a stream and processing all available data."""

from __future__ import annotations

import math
import os
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillbook.session import temporary_settings
from tillbook.sources.schemas import conform_to_schema, to_ddl
from tillbook.sources.shop import Shop, read_parquet, table_location
from tillbook.storage.folders import Folder, scratch_scope
from tillbook.storage.keyed_table import KeyedTable
from tillbook.storage.publish import materialize, staged

FeedFolder = str | os.PathLike
DEFAULT_BATCHES = 3
BATCH_BYTES_SETTING = "spark.tillbook.batchBytes"
DEFAULT_BATCH_BYTES = 8 << 30

_STREAM_ID_FILE = "stream_id.json"
# By default, Spark ignores new files that are more than a week older than the latest file.
_MAX_FILE_AGE = "36500d"
# Arbitrarily late rows are accepted, so state cannot expire; RocksDB keeps it off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Stream setup mutates shared session state, so only one thread may run it at a time.
_STREAM_START_LOCK = threading.Lock()


def read_feed(
    source: FeedFolder, table: str, job_folder: Folder, batches: int
) -> DataFrame:
    """Stream ``table`` from ``source`` in at least ``batches`` micro-batches, given enough files.

    Regardless of table size, a batch holds at most ``spark.tillbook.batchBytes``, or one file.

    A folder is read in place, and later runs ingest only newly added files. Spark cannot stream a
    single-file table, so each version of such a table is copied into the job folder and split into
    ``batches`` files. Every job ignores rows that it has already seen, so a table can switch
    between the two layouts.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    spark = job_folder.spark
    # Load it as a batch table first, to get a descriptive error if anything is missing.
    Shop.from_folder(spark, source).table(table)
    location = table_location(spark, source, table)
    landing_folder = job_folder / "landing" / table
    source_df = read_parquet(location)
    if location.is_file():
        total_bytes = _split_into_files(
            source_df, landing_folder / location.fingerprint(), batches
        ).size()
        location = landing_folder
    else:
        total_bytes = location.size()
    max_batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
    reader = spark.readStream.schema(source_df.schema).options(
        maxBytesPerTrigger=min(max_batch_bytes, total_bytes // batches + 1),
        maxFileAge=_MAX_FILE_AGE,
        # Stays enabled after the file becomes a folder: the checkpoint still references its copies.
        recursiveFileLookup=landing_folder.exists(),
    )
    return conform_to_schema(reader.parquet(location.path), table)


def get_or_create_lookup_table(
    df: DataFrame, folder: Folder, source: FeedFolder, *tables: str
) -> KeyedTable:
    """Store ``df`` keyed by its first column, so that batches can look up only the keys they need.

    ``df`` is derived from ``tables`` in ``source``, and is written once per version of those tables.
    """
    fingerprint = "-".join(
        table_location(folder.spark, source, table).fingerprint() for table in tables
    )
    schema = to_ddl({field.name: field.dataType for field in df.schema})
    lookup_table = KeyedTable(folder / fingerprint, schema, df.columns[0])
    if not lookup_table.exists():
        with scratch_scope():
            lookup_table.seed(materialize(df))
    return lookup_table


def run_batches(
    stream: DataFrame,
    job_folder: Folder,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
    reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Call ``process_batch(df, batch_id)`` for each micro-batch that the job has not completed.

    Each batch is transformed by ``reduce`` and materialized first. It can then be read repeatedly,
    and with adaptive query execution, which Spark disables in stateful streams. The materialized
    rows and any other scratch data are deleted when the batch finishes.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(materialize(reduce(batch_df), job_folder.spark), batch_id)

    with _STREAM_START_LOCK:
        writer = stream.writeStream.outputMode(mode).foreachBatch(
            materialize_and_process
        )
    _run_available_now(job_folder, writer)


def _run_available_now(job_folder: Folder, writer: DataStreamWriter) -> None:
    """Run a streaming query from the job's checkpoint until all available data is processed."""
    checkpoint = job_folder / "checkpoint"
    if (job_folder / _STREAM_ID_FILE).exists() and not checkpoint.exists():
        # Batch IDs would restart from 0, and the job's tables would skip those batches as replays.
        raise FileNotFoundError(
            f"{checkpoint.path} is gone; restore it or use a new output folder"
        )
    writer = writer.option("checkpointLocation", checkpoint.path).trigger(
        availableNow=True
    )
    settings = {
        name: job_folder.spark.conf.get(name, value)
        for name, value in _STATE_STORE_SETTINGS.items()
    }
    with _STREAM_START_LOCK, temporary_settings(job_folder.spark, settings):
        query = writer.start()
    try:
        job_folder.settle(_STREAM_ID_FILE, lambda: query.id)
        query.awaitTermination()
    finally:
        query.stop()


def _split_into_files(df: DataFrame, target: Folder, num_files: int) -> Folder:
    if not target.exists():
        with staged(target) as staging_path:
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_files)
            ).parquet(staging_path)
    return target
