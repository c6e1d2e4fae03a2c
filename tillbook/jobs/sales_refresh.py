"""Incrementally refresh a monthly sales table from exports of new and corrected orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import period_start
from tillbook.functions.measures import order_count, priced_rows, revenue
from tillbook.functions.ratios import ratio
from tillbook.operators.ranking import max_row_per_key
from tillbook.sources.export_lines import accepted_orders, parse_export_lines
from tillbook.sources.shop import Shop
from tillbook.storage.folders import Folder, Output, get_job_folder
from tillbook.storage.keyed_table import KeyedTable
from tillbook.storage.publish import materialize
from tillbook.storage.totals_table import TotalsTable, build_signed_changes
from tillbook.streaming.feeds import DEFAULT_BATCHES, FeedFolder, read_feed, run_batches

_LEDGER_SCHEMA = "id bigint, purchase_ts date, usd_price decimal(12,2), line_id bigint"
_MONTHLY_SALES_SCHEMA = "period date, order_rows bigint, order_count bigint, priced bigint, sales decimal(38,2)"
_METRIC_COLUMNS = ("order_rows", "order_count", "priced", "sales")


def refresh_sales_trend(
    spark: SparkSession,
    source: FeedFolder,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update ``monthly_sales`` from export lines and return the sales trend.

    An exported order replaces all stored rows with its id. ``ledger`` tracks each order's current
    contribution to the totals, so a batch subtracts the old rows and adds the new ones without
    recomputing any month. Only the affected months are rewritten.
    """
    job_folder = get_job_folder(spark, output, "refresh_sales_trend")
    orders = Shop.from_folder(spark, source).orders
    lines = read_feed(source, "order_export_lines", job_folder, batches)
    ledger = KeyedTable(job_folder / "ledger", _LEDGER_SCHEMA, "id")
    monthly_sales = monthly_sales_table(job_folder)
    ledger.seed(orders)
    monthly_sales.seed(_figures(ledger.read()))

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        batch = ledger.begin(updates_df, batch_id)
        old_df = materialize(ledger.old_rows(batch))
        new_df = max_row_per_key(old_df.unionByName(updates_df), ["id"], ["line_id"])
        ledger.commit(batch, new_df)
        monthly_sales.add(_compute_deltas(old_df, new_df), batch_id)

    exported_orders = accepted_orders(parse_export_lines(lines)).select(ledger.columns)
    run_batches(exported_orders, job_folder, process_batch)
    return monthly_sales.read().select(
        "period",
        "order_count",
        F.when(F.col("priced") > 0, F.col("sales")).cast("double").alias("total_sales"),
        ratio(F.col("sales"), F.col("priced"), 2).alias("aov"),
    )


def monthly_sales_table(job_folder: Folder) -> TotalsTable:
    """Return the table of monthly row counts, order counts, priced row counts and revenue."""
    return TotalsTable(
        job_folder / "monthly_sales",
        _MONTHLY_SALES_SCHEMA,
        ["period"],
        count="order_rows",
    )


def _figures(orders: DataFrame, *group_columns: str) -> DataFrame:
    return orders.groupBy(
        period_start("purchase_ts", "month").alias("period"), *group_columns
    ).agg(
        F.count("*").alias("order_rows"),
        order_count().alias("order_count"),
        priced_rows().alias("priced"),
        revenue().alias("sales"),
    )


def _compute_deltas(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return signed deltas for the monthly metrics.

    The distinct order count is safe to subtract because all rows for an id are replaced together.
    """
    return _figures(build_signed_changes(old_df, new_df, "sign"), "sign").select(
        "period",
        *((F.col(name) * F.col("sign")).alias(name) for name in _METRIC_COLUMNS),
    )
