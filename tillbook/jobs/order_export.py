"""Load raw export files into a typed order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.ranking import max_row_per_key
from tillbook.sources.export_lines import (
    accepted_orders,
    parse_export_lines,
    rejected_lines,
)
from tillbook.sources.schemas import TABLES, to_ddl
from tillbook.storage.folders import Folder, Output, get_job_folder
from tillbook.storage.keyed_table import KeyedTable
from tillbook.streaming.feeds import DEFAULT_BATCHES, FeedFolder, read_feed, run_batches


def load_order_export(
    spark: SparkSession,
    source: FeedFolder,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert export lines into the ``orders`` table, one row per id, and return it.

    Each order uses its valid line with the highest ``line_id``, so loads are idempotent and
    order-independent. Lines that do not match the order schema are written to ``quarantine``
    with their file, line number and rejection reason.
    """
    job_folder = get_job_folder(spark, output, "load_order_export")
    orders = orders_table(job_folder)
    quarantine = quarantine_table(job_folder)

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        valid_df = accepted_orders(parsed_df)
        rejected_df = rejected_lines(parsed_df)
        batch = orders.begin(valid_df, batch_id)
        candidates = orders.old_rows(batch).unionByName(valid_df)
        orders.commit(batch, max_row_per_key(candidates, ["id"], ["line_id"]))
        quarantine.commit(
            quarantine.begin(rejected_df, batch_id), rejected_df.distinct()
        )

    lines = read_feed(source, "order_export_lines", job_folder, batches)
    run_batches(parse_export_lines(lines), job_folder, process_batch)
    return orders.read()


def orders_table(job_folder: Folder) -> KeyedTable:
    """Return the table of loaded orders, each with its source ``line_id``."""
    return KeyedTable(
        job_folder / "orders", f"{to_ddl(TABLES['store_orders'])}, line_id bigint", "id"
    )


def quarantine_table(job_folder: Folder) -> KeyedTable:
    """Return the table of rejected lines, each with its rejection reason."""
    schema = f"{to_ddl(TABLES['order_export_lines'])}, reason string"
    return KeyedTable(job_folder / "quarantine", schema, "line_id")
