"""Sketch-based estimates of metrics whose exact computation would shuffle every buyer or price."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import period_start, year_of
from tillbook.functions.predicates import all_not_null
from tillbook.plans import joins
from tillbook.session import temporary_settings
from tillbook.sources.shop import Source, open_shop
from tillbook.storage.folders import Output, get_job_folder
from tillbook.storage.publish import publish

# 2**14 registers: a standard error of 0.8% in 16 KB or less per month and region.
_SKETCH_LOG_SIZE = 14
# By default a task falls back to sort-based aggregation at 128 sketches; 4,096 take 64 MB.
_SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Together these bound a quantile's rank error to 0.1% of the row count.
_PRICE_POINTS = 1_000
_PRICE_ACCURACY = 2_500
# Each input task emits a sketch. Merge them in this many shards to avoid a single-task bottleneck.
_NUM_SHARDS = 128


def approx_buyers_by_period(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return approximate distinct buyers and exact order row counts per region and period.

    One HyperLogLog sketch per month and region is stored as ``buyer_sketches``. The month, quarter
    and year grains are all rolled up from that table.
    """
    shop = open_shop(spark, source)
    orders = shop.orders.filter(all_not_null("customer_id", "purchase_ts"))
    sketches = (
        joins.with_region(shop, orders)
        .groupBy(period_start("purchase_ts", "month").alias("month"), "region")
        .agg(
            F.sum(joins.matches()).alias("order_rows"),
            F.hll_sketch_agg("customer_id", _SKETCH_LOG_SIZE).alias("buyers"),
        )
    )
    folder = get_job_folder(spark, output, "approx_buyers_by_period")
    with temporary_settings(spark, _SKETCH_SETTINGS):
        stored_sketches = publish(sketches, folder / "buyer_sketches")
    return merge_buyer_sketches(stored_sketches)


def merge_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored monthly sketches into distinct buyer estimates per month, quarter and year."""
    periods = F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                period_start("month", grain).alias("period"),
            )
            for grain in ("month", "quarter", "year")
        )
    )
    return (
        sketches.select("*", F.inline(periods))
        .groupBy("grain", "period", "region")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per year and region.

    Spark's quantile sketch does not support weights, so rows of equal weight are summarised as
    prices at evenly spaced ranks. The quantiles are then computed from those weighted points.
    """
    shop = open_shop(spark, source)
    ranks = ", ".join(f"{(i + 0.5) / _PRICE_POINTS}D" for i in range(_PRICE_POINTS))
    prices = F.percentile_approx(
        "usd_price", F.expr(f"array({ranks})"), _PRICE_ACCURACY
    )
    window = Window.partitionBy("year", "region")
    weighted_points = (
        joins.with_region(shop, shop.orders.filter(all_not_null("usd_price")))
        .withColumns(
            {
                "year": year_of("purchase_ts"),
                "weight": joins.matches(),
                "shard": _shard_id(),
            }
        )
        .groupBy("year", "region", "weight", "shard")
        .agg(F.count("*").alias("rows"), prices.alias("prices"))
        .withColumn("pairs", F.col("rows") * F.col("weight"))
        .withColumn("priced_rows", F.sum("pairs").over(window))
        .withColumn("price", F.explode("prices"))
        .withColumn(
            "reached", F.sum("pairs").over(window.orderBy("price")) / _PRICE_POINTS
        )
    )
    cumulative_share = F.col("reached") / F.col("priced_rows")
    return weighted_points.groupBy("year", "region", "priced_rows").agg(
        *(
            F.min(F.when(cumulative_share >= q, F.col("price"))).alias(name)
            for name, q in _QUANTILES.items()
        )
    )


def approx_frequent_customers(
    spark: SparkSession, source: Source, *, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find heavy hitters (shared and reseller accounts) with at least ``share`` of all order rows.

    Uses a single-pass frequent-items sketch. Counts are off by at most ``error`` as a fraction of
    all rows, and no account more than ``error`` below ``share`` is reported.
    """
    if not 0 < error < share <= 1:
        raise ValueError("error must be positive and below share, and share at most 1")
    # Allocate half of the error tolerance to the sketch, whose error bound is 3.5 / max_items.
    threshold = share - error / 2
    max_items = F.lit(math.ceil(8 / error))
    orders = open_shop(spark, source).orders.filter(all_not_null("customer_id"))
    shard_sketches = orders.groupBy(_shard_id()).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("customer_id"), max_items
        ).alias("sketch"),
        F.count("*").alias("rows"),
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), max_items)
    frequent_items = F.call_function("approx_top_k_estimate", merged_sketch, max_items)
    return (
        # Group by a constant so that empty input yields no rows, not a sketch of unknown type.
        shard_sketches.groupBy(F.lit(True))
        .agg(frequent_items.alias("leaders"), F.sum("rows").alias("total_rows"))
        .select(F.inline("leaders").alias("customer_id", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * threshold)
    )


def _shard_id() -> Column:
    return F.spark_partition_id() % _NUM_SHARDS
