"""Join recipes. Pre-aggregate the lookup side, then join with ``lookup`` or ``join_aggregated``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import order_count
from tillbook.functions.predicates import all_not_null
from tillbook.operators.skew import join_aggregated, lookup
from tillbook.plans import joins
from tillbook.sources.shop import Source, open_shop


def join_left(spark: SparkSession, source: Source) -> DataFrame:
    """``LEFT JOIN``: return each account row once per matching geo row, or once if unmatched."""
    shop = open_shop(spark, source)
    countries = shop.geo.withColumnRenamed("country", "country_code")
    return lookup(shop.customers, countries, "country_code").select(
        "id", "country_code", "region"
    )


def join_left_chain(spark: SparkSession, source: Source) -> DataFrame:
    """``LEFT JOIN`` across all four tables: count orders and refunded orders per region."""
    shop = open_shop(spark, source)
    orders_with_region = joins.with_region(shop, shop.orders)
    orders = lookup(
        orders_with_region, joins.first_refunds(shop), "id", sample_from=shop.orders
    )
    refunded_count = F.count_distinct(F.when(all_not_null("refund_ts"), F.col("id")))
    return orders.groupBy("region").agg(
        order_count().alias("orders"), refunded_count.alias("refunded")
    )


def join_inner(spark: SparkSession, source: Source) -> DataFrame:
    """``INNER JOIN``: return orders placed by loyalty members."""
    shop = open_shop(spark, source)
    members = joins.accounts(shop, "loyalty_program").filter(
        F.col("loyalty_program") == 1
    )
    return lookup(shop.orders, members, "customer_id", "inner").select(
        shop.orders.columns
    )


def join_using(spark: SparkSession, source: Source) -> DataFrame:
    """``USING`` a composite key: count orders per platform that match a status on ID and date."""
    shop = open_shop(spark, source)
    orders = shop.orders.select("id", "purchase_ts", "purchase_platform").distinct()
    status = shop.status.select(F.col("order_id").alias("id"), "purchase_ts").distinct()
    matched_orders = orders.join(status, ["id", "purchase_ts"])
    return matched_orders.groupBy("purchase_platform").agg(
        order_count().alias("confirmed_orders")
    )


def join_match_flag(spark: SparkSession, source: Source) -> DataFrame:
    """``LEFT JOIN`` as an existence check: flag whether each account has any orders."""
    shop = open_shop(spark, source)
    buyers = shop.orders.groupBy("customer_id").count()
    accounts = join_aggregated(joins.accounts(shop), buyers, "customer_id")
    return accounts.select("customer_id", F.isnotnull("count").alias("has_bought"))


def cte_chain(spark: SparkSession, source: Source) -> DataFrame:
    """``WITH``, using variables as CTEs: count buyers per region who spent over 1,000 USD."""
    shop = open_shop(spark, source)
    customer_spend = joins.spend_per_customer(shop.orders)
    big_spenders = customer_spend.filter(F.col("sales") > 1000)
    spenders_with_region = join_aggregated(
        big_spenders, joins.accounts(shop, "region"), "customer_id", "inner"
    )
    return spenders_with_region.groupBy("region").agg(
        F.count("*").alias("big_spenders")
    )
