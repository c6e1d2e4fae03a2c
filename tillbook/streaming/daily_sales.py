"""Daily orders and revenue per region, from a stream of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.predicates import all_not_null
from tillbook.operators.skew import lookup
from tillbook.plans import joins
from tillbook.sources.shop import Shop
from tillbook.storage.folders import Folder, Output, get_job_folder
from tillbook.storage.keyed_table import KeyedTable
from tillbook.storage.publish import materialize
from tillbook.storage.totals_table import TotalsTable
from tillbook.streaming.feeds import (
    DEFAULT_BATCHES,
    FeedFolder,
    read_feed,
    run_batches,
    get_or_create_lookup_table,
)
from tillbook.streaming.repeats import deduplicate_stream

_SCHEMA = (
    "purchase_ts date, region string, "
    "order_rows bigint, order_count bigint, total_sales decimal(38,2)"
)


def stream_daily_sales(
    spark: SparkSession,
    source: FeedFolder,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update daily order counts and revenue per region from a stream of orders.

    Redelivered rows are deduplicated, however late they arrive. Accounts are assumed to be static,
    and a customer who maps to several regions is assigned to the last one alphabetically. The
    result is stored as ``daily_sales``, and ``counted`` tracks the days and regions in which each
    order has been counted. A batch reads only the accounts and counted orders that it references.
    """
    job_folder = get_job_folder(spark, output, "stream_daily_sales")
    accounts = joins.accounts(Shop.from_folder(spark, source), "region").filter(
        all_not_null("region")
    )
    customer_regions = accounts.groupBy("customer_id").agg(
        F.max("region").alias("region")
    )
    region_lookup = get_or_create_lookup_table(
        customer_regions,
        job_folder / "regions",
        source,
        "store_customers",
        "geo_lookup",
    )
    counted_orders = KeyedTable(
        job_folder / "counted", "id bigint, purchase_ts date, region string", "id"
    )
    sales_table = daily_sales_table(job_folder)

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        customers = region_lookup.rows_of(orders.filter(all_not_null("customer_id")))
        enriched_orders = materialize(lookup(orders, customers, "customer_id"))
        order_keys = enriched_orders.filter(all_not_null("id")).select(
            counted_orders.columns
        )
        batch = counted_orders.begin(order_keys, batch_id)
        new_orders = materialize(order_keys.subtract(counted_orders.old_rows(batch)))
        counted_orders.append(batch, new_orders)
        sales_table.add(_compute_deltas(enriched_orders, new_orders), batch_id)

    orders_stream = read_feed(source, "store_orders", job_folder, batches)
    run_batches(
        deduplicate_stream(_build_dedup_entries(orders_stream)).drop("digest"),
        job_folder,
        process_batch,
        "update",
    )
    totals_df = sales_table.read().drop("order_rows")
    return totals_df.withColumn("total_sales", F.col("total_sales").cast("double"))


def daily_sales_table(job_folder: Folder) -> TotalsTable:
    """Return the table of distinct row counts, order counts and revenue per day and region."""
    return TotalsTable(
        job_folder / "daily_sales",
        _SCHEMA,
        ["purchase_ts", "region"],
        count="order_rows",
    )


def _build_dedup_entries(orders: DataFrame) -> DataFrame:
    """Hash the columns needed only for deduplication, to keep free text out of the state store."""
    required_cols = ("id", "customer_id", "purchase_ts", "usd_price")
    other_cols = F.struct(
        *(name for name in orders.columns if name not in required_cols)
    )
    return orders.select(
        *required_cols, F.unhex(F.sha2(F.to_json(other_cols), 256)).alias("digest")
    )


def _compute_deltas(new_rows: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Compute deltas: each new row adds its price; each order new to a day and region adds 1."""
    one, zero = F.lit(1), F.lit(0)
    sales_deltas = new_rows.withColumns({"order_rows": one, "order_count": zero})
    count_deltas = new_orders.withColumns({"order_rows": zero, "order_count": one})
    deltas = sales_deltas.unionByName(count_deltas, allowMissingColumns=True)
    return deltas.withColumnRenamed("usd_price", "total_sales").drop(
        "id", "customer_id"
    )
