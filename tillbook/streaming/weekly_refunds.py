"""Weekly refund counts from the status feed, with support for retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import period_start
from tillbook.functions.predicates import all_not_null, is_delete
from tillbook.storage.folders import Folder, Output, get_job_folder
from tillbook.storage.keyed_table import KeyedTable
from tillbook.storage.totals_table import TotalsTable, build_signed_changes
from tillbook.streaming.feeds import DEFAULT_BATCHES, FeedFolder, read_feed, run_batches


def stream_refunds_by_week(
    spark: SparkSession,
    source: FeedFolder,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update weekly refunded order counts from the status feed.

    Only an order's latest update counts, so a withdrawn, redated or deleted refund is subtracted
    from its previous week. Weeks start on Sunday. The result is stored as ``refunds_by_week``.
    """
    job_folder = get_job_folder(spark, output, "stream_refunds_by_week")
    refunds_table = KeyedTable(
        job_folder / "refunded_orders", "order_id bigint, week date", "order_id"
    )
    weekly_totals = weekly_refunds_table(job_folder)

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        batch = refunds_table.begin(orders, batch_id)
        new_refunds = orders.filter(all_not_null("week"))
        refunds_table.commit(batch, new_refunds)
        weekly_totals.add(
            build_signed_changes(refunds_table.old_rows(batch), new_refunds, "refunds"),
            batch_id,
        )

    updates = read_feed(source, "status_updates", job_folder, batches)
    run_batches(_latest_refund_week(updates), job_folder, process_batch, mode="update")
    return weekly_totals.read()


def weekly_refunds_table(job_folder: Folder) -> TotalsTable:
    """Return the table of refunded order counts per week."""
    return TotalsTable(
        job_folder / "refunds_by_week", "week date, refunds bigint", ["week"], "refunds"
    )


def _latest_refund_week(updates: DataFrame) -> DataFrame:
    """Return each order's refund week as of its latest update, or null if it is not refunded."""
    week = F.when(~is_delete(), period_start("refund_ts", "week")).alias("week")
    latest_update = F.max(F.struct("changed_at", "update_id", week))
    return updates.groupBy("order_id").agg(latest_update["week"].alias("week"))
