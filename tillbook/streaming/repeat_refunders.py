"""Alerts for customers with repeated refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import year_of
from tillbook.functions.predicates import all_not_null
from tillbook.operators.ranking import top_k_per_group
from tillbook.operators.skew import lookup
from tillbook.sources.shop import Shop
from tillbook.storage.folders import Folder, Output, get_job_folder
from tillbook.storage.keyed_table import KeyedTable
from tillbook.storage.publish import materialize, publish
from tillbook.streaming.feeds import (
    DEFAULT_BATCHES,
    FeedFolder,
    read_feed,
    run_batches,
    get_or_create_lookup_table,
)
from tillbook.streaming.repeats import deduplicate_stream

_CUSTOMER_YEAR_KEY = ["customer_id", "refund_year"]
_REFUND_COUNTS_SCHEMA = (
    "customer_id bigint, refund_year bigint, refunded_orders bigint, "
    "place bigint, order_id bigint, refund_ts date"
)


def stream_repeat_refunders(
    spark: SparkSession,
    source: FeedFolder,
    output: Output = None,
    *,
    n: int = 2,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Flag customers as they reach ``n`` refunded orders in a year, from a stream of status rows.

    Returns their current refunded order count and the date of the ``n``-th refund, which late data
    can still change. ``alerts`` gets one row per customer and year, in the batch that reaches ``n``.

    The state table holds a count and the ``n`` earliest refunds per customer and year, so a shared
    account's refund history is never rescanned. ``n`` is fixed by the first run for each output.
    """
    job_folder = get_job_folder(spark, output, "stream_repeat_refunders")
    if job_folder.settle("n.json", lambda: n) != n:
        raise ValueError(
            f"{job_folder.path} was started with another n; use a new output folder"
        )
    orders = Shop.from_folder(spark, source).orders.filter(
        all_not_null("id", "customer_id")
    )
    order_customers = orders.select(
        F.col("id").alias("order_id"), "customer_id"
    ).distinct()
    customer_lookup = get_or_create_lookup_table(
        order_customers, job_folder / "owners", source, "store_orders"
    )
    counts_table = refund_counts_table(job_folder)

    def process_batch(refunds: DataFrame, batch_id: int) -> None:
        new_refunds = materialize(
            lookup(customer_lookup.rows_of(refunds), refunds, "order_id", "inner")
        )
        batch = counts_table.begin(new_refunds, batch_id)
        old_counts = counts_table.old_rows(batch)
        new_counts = materialize(_merge_refund_counts(old_counts, new_refunds, n))
        counts_table.commit(batch, new_counts)
        alerts = _get_flagged_customers(new_counts, n).join(
            _get_flagged_customers(old_counts, n), _CUSTOMER_YEAR_KEY, "left_anti"
        )
        publish(alerts, job_folder / "alerts" / f"batch={batch_id}")

    status = read_feed(source, "order_status", job_folder, batches)
    run_batches(
        deduplicate_stream(_build_dedup_entries(status)),
        job_folder,
        process_batch,
        "update",
    )
    return _get_flagged_customers(counts_table.read(), n)


def refund_counts_table(job_folder: Folder) -> KeyedTable:
    """Return the table of counts and earliest refunds per customer and year, ranked by ``place``."""
    return KeyedTable(job_folder / "tally", _REFUND_COUNTS_SCHEMA, "customer_id")


def _build_dedup_entries(status: DataFrame) -> DataFrame:
    """Emit each refund twice: once with its date and once with a null date.

    After deduplication, the null-dated entry appears once per order and year.
    """
    return status.filter(all_not_null("order_id", "refund_ts")).select(
        "order_id",
        year_of("refund_ts").alias("refund_year"),
        F.explode(F.array("refund_ts", F.lit(None))).alias("refund_ts"),
    )


def _merge_refund_counts(
    old_counts: DataFrame, new_refunds: DataFrame, n: int
) -> DataFrame:
    """Merge new refund entries into the stored counts.

    Refund dates can only move earlier, so keeping the ``n`` earliest refunds is sufficient.
    """
    combined_df = old_counts.unionByName(new_refunds, allowMissingColumns=True)
    partial_count = F.when(F.col("place") == 1, F.col("refunded_orders")).when(
        F.isnull("refund_ts"), 1
    )
    counts = combined_df.groupBy(_CUSTOMER_YEAR_KEY).agg(
        F.sum(partial_count).alias("refunded_orders")
    )
    refund_dates = combined_df.groupBy(*_CUSTOMER_YEAR_KEY, "order_id").agg(
        F.min("refund_ts").alias("refund_ts")
    )
    earliest_refunds = top_k_per_group(
        refund_dates, _CUSTOMER_YEAR_KEY, ["refund_ts", "order_id"], n, "place"
    )
    return earliest_refunds.join(counts, _CUSTOMER_YEAR_KEY)


def _get_flagged_customers(refund_counts: DataFrame, n: int) -> DataFrame:
    return refund_counts.filter(F.col("place") == n).select(
        *_CUSTOMER_YEAR_KEY, "refunded_orders", F.col("refund_ts").alias("reached_on")
    )
