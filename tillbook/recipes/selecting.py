"""Filter and projection recipes. Every filter here is pushed down to the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import days_between, in_year, in_date_range
from tillbook.functions.predicates import all_not_null, like_any, is_in, price_between
from tillbook.sources.shop import Source, open_shop


def table_scan(
    spark: SparkSession, source: Source, *, table: str = "store_orders"
) -> DataFrame:
    """``FROM``: read a full table and validate its schema, keeping any extra columns."""
    return open_shop(spark, source).whole(table)


def project_alias(spark: SparkSession, source: Source) -> DataFrame:
    """``AS``: select each account's ID, sign-up date and marketing channel with aliases."""
    return open_shop(spark, source).customers.select(
        F.col("id").alias("customer_id"),
        F.col("created_on").alias("signed_up_on"),
        F.col("marketing_channel").alias("won_through"),
    )


def project_star(spark: SparkSession, source: Source) -> DataFrame:
    """``*`` plus a derived column: select all status columns and add days in transit."""
    status = open_shop(spark, source).whole("order_status")
    return status.withColumn("days_in_transit", days_between("ship_ts", "delivery_ts"))


def filter_compare(
    spark: SparkSession, source: Source, *, above: float = 1000
) -> DataFrame:
    """``>``: return orders above a price threshold."""
    return open_shop(spark, source).orders.filter(price_between(above, None))


def filter_boolean(
    spark: SparkSession, source: Source, *, year: int = 2022
) -> DataFrame:
    """``AND`` and ``OR``: return a year's orders that were paid in euros or placed in the app."""
    is_eur_or_mobile = (F.col("currency") == "EUR") | (
        F.col("purchase_platform") == "mobile app"
    )
    return open_shop(spark, source).orders.filter(
        in_year("purchase_ts", year) & is_eur_or_mobile
    )


def filter_in(spark: SparkSession, source: Source) -> DataFrame:
    """``IN``: return accounts acquired through paid channels."""
    customers = open_shop(spark, source).customers
    return customers.filter(is_in("marketing_channel", ["affiliate", "paid search"]))


def filter_between(spark: SparkSession, source: Source) -> DataFrame:
    """``BETWEEN``: return status rows with a delivery date in the 2022 holiday season."""
    return open_shop(spark, source).status.filter(
        in_date_range("delivery_ts", "2022-11-24", "2022-12-24")
    )


def filter_like(
    spark: SparkSession, source: Source, *, pattern: str = "%Laptop"
) -> DataFrame:
    """``LIKE``: return orders whose product name matches a pattern."""
    return open_shop(spark, source).orders.filter(F.col("product_name").like(pattern))


def filter_not_like(
    spark: SparkSession, source: Source, *, pattern: str = "web%"
) -> DataFrame:
    """``NOT LIKE``: exclude orders whose platform matches a pattern. Nulls are also excluded."""
    return open_shop(spark, source).orders.filter(
        ~F.col("purchase_platform").like(pattern)
    )


def filter_like_any(spark: SparkSession, source: Source) -> DataFrame:
    """``LIKE ANY``: return orders for phones and tablets."""
    orders = open_shop(spark, source).orders
    return orders.filter(like_any(F.col("product_name"), ["%Phone", "%Tablet%"]))


def filter_null(spark: SparkSession, source: Source) -> DataFrame:
    """``IS NULL`` and ``IS NOT NULL``: return status rows that are shipped but not delivered."""
    return open_shop(spark, source).status.filter(
        all_not_null("ship_ts") & F.isnull("delivery_ts")
    )


def select_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """``DISTINCT``: return the unique platform and currency pairs."""
    return (
        open_shop(spark, source)
        .orders.select("purchase_platform", "currency")
        .distinct()
    )
