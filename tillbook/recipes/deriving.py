"""Recipes for deriving columns from strings and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    GRAINS,
    days_between,
    month_boundaries_between,
    period_start,
    year_of,
)
from tillbook.functions.products import (
    BRANDS_ANY_CASE,
    BRANDS_BY_PREFIX,
    brand,
    clean_product_name,
)
from tillbook.sources.shop import Source, open_shop


def case_when(spark: SparkSession, source: Source) -> DataFrame:
    """``CASE``: derive each status row's fulfillment stage from the first matching branch."""
    stage = (
        F.when(F.isnotnull("refund_ts"), "refunded")
        .when(F.isnotnull("delivery_ts"), "delivered")
        .when(F.isnotnull("ship_ts"), "shipped")
        .otherwise("placed")
    )
    return open_shop(spark, source).status.select("order_id", stage.alias("stage"))


def coalesce_default(spark: SparkSession, source: Source) -> DataFrame:
    """``COALESCE``: return each account's marketing channel, replacing nulls with a default."""
    channel = F.coalesce("marketing_channel", F.lit("unknown")).alias("channel")
    return open_shop(spark, source).customers.select("id", channel)


def string_lower(spark: SparkSession, source: Source) -> DataFrame:
    """``LOWER``: count the case variants of each product name."""
    by_name = open_shop(spark, source).orders.groupBy(
        F.lower("product_name").alias("name")
    )
    return by_name.agg(F.count_distinct("product_name").alias("spellings"))


def classify_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Ordered pattern matching: map each product name to its brand under both rule sets."""
    product_names = open_shop(spark, source).orders.select("product_name").distinct()
    return product_names.withColumns(
        {
            "brand_any_case": brand(BRANDS_ANY_CASE),
            "brand_by_prefix": brand(BRANDS_BY_PREFIX),
        }
    )


def clean_product(spark: SparkSession, source: Source) -> DataFrame:
    """Replacement rules: return each product name with its cleaned form."""
    product_names = open_shop(spark, source).orders.select("product_name").distinct()
    return product_names.select("product_name", clean_product_name())


def date_extract(spark: SparkSession, source: Source) -> DataFrame:
    """``EXTRACT``: return each account's sign-up year and quarter."""
    return open_shop(spark, source).customers.select(
        "id",
        year_of("created_on").alias("year"),
        F.quarter("created_on").cast("long").alias("quarter"),
    )


def date_bucket(spark: SparkSession, source: Source) -> DataFrame:
    """``DATE_TRUNC``: truncate each distinct purchase date to its week, month, quarter and year."""
    purchase_dates = open_shop(spark, source).orders.select("purchase_ts").distinct()
    return purchase_dates.withColumns(
        {grain: period_start("purchase_ts", grain) for grain in GRAINS}
    )


def date_diff_days(spark: SparkSession, source: Source) -> DataFrame:
    """``DATE_DIFF`` in days: count the days from delivery to refund for each status row."""
    days_to_refund = days_between("delivery_ts", "refund_ts").alias("days_kept")
    return open_shop(spark, source).status.select("order_id", days_to_refund)


def date_diff_months(spark: SparkSession, source: Source) -> DataFrame:
    """``DATE_DIFF`` in months: count the month boundaries between a purchase and its refund."""
    months_to_refund = month_boundaries_between("purchase_ts", "refund_ts").alias(
        "months_to_refund"
    )
    return open_shop(spark, source).status.select("order_id", months_to_refund)
