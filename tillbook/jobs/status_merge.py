"""Incrementally update the order status table from its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.predicates import is_delete
from tillbook.operators.ranking import max_row_per_key
from tillbook.sources.schemas import TABLES, to_ddl
from tillbook.sources.shop import Shop
from tillbook.storage.folders import Folder, Output, get_job_folder
from tillbook.storage.keyed_table import KeyedTable
from tillbook.streaming.feeds import DEFAULT_BATCHES, FeedFolder, read_feed, run_batches


def merge_status_updates(
    spark: SparkSession,
    source: FeedFolder,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the feed of shipping, delivery and refund changes into the ``order_status`` table.

    An order's latest update, by ``changed_at`` and then ``update_id``, replaces or deletes all its
    rows. Stored rows retain their update metadata and deletes are kept as tombstones, so a
    late-arriving older update cannot overwrite a newer one or restore a deleted order.
    """
    job_folder = get_job_folder(spark, output, "merge_status_updates")
    status = Shop.from_folder(spark, source).status
    updates = read_feed(source, "status_updates", job_folder, batches)
    table = status_table(job_folder)
    table.seed(status)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        batch = table.begin(updates_df, batch_id)
        candidates = table.old_rows(batch).unionByName(updates_df)
        table.commit(
            batch,
            max_row_per_key(candidates, ["order_id"], ["changed_at", "update_id"]),
        )

    run_batches(updates, job_folder, process_batch)
    return table.read().filter(~is_delete()).select(status.columns)


def status_table(job_folder: Folder) -> KeyedTable:
    """Return the status table, which uses the feed schema. Rows never updated have a null ``op``."""
    return KeyedTable(
        job_folder / "order_status", to_ddl(TABLES["status_updates"]), "order_id"
    )
