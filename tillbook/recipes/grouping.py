"""Aggregation recipes. Spark partially aggregates before the shuffle, so hot keys are cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import days_between, year_of
from tillbook.functions.measures import order_count, priced_rows, revenue
from tillbook.functions.predicates import all_not_null
from tillbook.functions.ratios import percent, ratio
from tillbook.sources.shop import Source, open_shop


def group_by(spark: SparkSession, source: Source) -> DataFrame:
    """``GROUP BY`` a column and an expression: count order rows per year and currency."""
    orders = open_shop(spark, source).orders
    by_year_and_currency = orders.groupBy(
        year_of("purchase_ts").alias("year"), "currency"
    )
    return by_year_and_currency.agg(F.count("*").alias("order_rows"))


def agg_min_max(spark: SparkSession, source: Source) -> DataFrame:
    """``MIN`` and ``MAX``: return the first and last sale date of each product variant."""
    by_product = open_shop(spark, source).orders.groupBy("product_id")
    return by_product.agg(
        F.min("purchase_ts").alias("first_sold"),
        F.max("purchase_ts").alias("last_sold"),
    )


def agg_sum(spark: SparkSession, source: Source) -> DataFrame:
    """``SUM``, kept as a decimal until the final cast: return USD revenue per payment currency."""
    by_currency = open_shop(spark, source).orders.groupBy("currency")
    return by_currency.agg(revenue().cast("double").alias("total_sales"))


def agg_avg(spark: SparkSession, source: Source) -> DataFrame:
    """``AVG`` without Spark's rounding to six decimal places: return mean price per platform."""
    by_platform = open_shop(spark, source).orders.groupBy("purchase_platform")
    return by_platform.agg(ratio(revenue(), priced_rows()).alias("mean_price"))


def agg_count(spark: SparkSession, source: Source) -> DataFrame:
    """``COUNT``, which skips nulls: count the status rows that reached each fulfillment stage."""
    return open_shop(spark, source).status.agg(
        F.count("*").alias("status_rows"),
        F.count("ship_ts").alias("shipped"),
        F.count("delivery_ts").alias("delivered"),
        F.count("refund_ts").alias("refunded"),
    )


def agg_count_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Multiple ``COUNT(DISTINCT)`` aggregates: count buyers and orders per platform."""
    by_platform = open_shop(spark, source).orders.groupBy("purchase_platform")
    return by_platform.agg(
        F.count_distinct("customer_id").alias("buyers"), order_count().alias("orders")
    )


def agg_conditional(
    spark: SparkSession, source: Source, *, days: int = 10
) -> DataFrame:
    """Conditional aggregation: return the yearly count and rate of deliveries over ``days`` days."""
    late_count = F.count_if(days_between("purchase_ts", "delivery_ts") > days)
    by_year = open_shop(spark, source).status.groupBy(
        year_of("purchase_ts").alias("year")
    )
    return by_year.agg(
        late_count.alias("late"), ratio(late_count, F.count("*")).alias("late_rate")
    )


def agg_having(
    spark: SparkSession, source: Source, *, min_orders: int = 10
) -> DataFrame:
    """``HAVING``: return buyers with at least ``min_orders`` orders."""
    by_customer = (
        open_shop(spark, source)
        .orders.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
    )
    return by_customer.agg(order_count().alias("orders")).filter(
        F.col("orders") >= min_orders
    )


def agg_two_level(spark: SparkSession, source: Source) -> DataFrame:
    """Two-level aggregation: return the distribution of buyers by order count."""
    by_customer = (
        open_shop(spark, source)
        .orders.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
    )
    order_counts = by_customer.agg(order_count().alias("orders"))
    return order_counts.groupBy("orders").agg(F.count("*").alias("buyers"))


def round_scaled(spark: SparkSession, source: Source) -> DataFrame:
    """``ROUND`` an exact rate: return the percentage of refunded status rows per purchase year."""
    by_year = open_shop(spark, source).status.groupBy(
        year_of("purchase_ts").alias("year")
    )
    return by_year.agg(
        percent(F.count("refund_ts"), F.count("*"), 4).alias("refund_percent")
    )
