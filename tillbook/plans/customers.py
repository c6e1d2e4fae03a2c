"""Customer rankings and lifetime metrics. Shared and reseller accounts are included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import order_count, revenue
from tillbook.functions.predicates import all_not_null, like_any
from tillbook.operators import ranking
from tillbook.operators.skew import (
    join_aggregated,
    lookup,
    spread_lookup,
    aggregate_per_key,
)
from tillbook.plans import joins
from tillbook.sources.shop import Shop, Source, open_shop
from tillbook.storage.publish import materialize

# LIKE patterns that identify Apple products in customer rankings.
APPLE_PATTERNS = ("%Apple%", "%Macbook%")


def top_customers_per_platform(
    spark: SparkSession, source: Source, *, k: int = 3
) -> DataFrame:
    """Return each platform's top ``k`` customers by order count, breaking ties by lowest id."""
    orders = open_shop(spark, source).orders
    order_counts = orders.groupBy("purchase_platform", "customer_id").agg(
        order_count().alias("num_purchases")
    )
    order_by = [F.desc("num_purchases"), "customer_id"]
    return ranking.top_k_per_group(
        order_counts, ["purchase_platform"], order_by, k, "order_ranking"
    )


def top_customers_by_aov(
    spark: SparkSession,
    source: Source,
    *,
    patterns: Sequence[str] = APPLE_PATTERNS,
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` accounts by unrounded average order value on matching products."""
    shop = open_shop(spark, source)
    spend = joins.spend_per_customer(
        shop.orders.filter(like_any(F.col("product_name"), patterns))
    )
    customer_aov = join_aggregated(
        spend, joins.accounts(shop), "customer_id", "inner"
    ).select("customer_id", F.try_divide("sales", "priced").alias("aov"))
    top_customers = ranking.top_k(
        customer_aov, [F.desc("aov"), "customer_id"], k, "customer_ranking"
    )
    return top_customers.withColumn("aov", F.col("aov").cast("double"))


def top_customer_products(
    spark: SparkSession,
    source: Source,
    *,
    patterns: Sequence[str] = APPLE_PATTERNS,
    k: int = 5,
) -> DataFrame:
    """Return all purchases by the customers in ``top_customers_by_aov``, one row per order row."""
    shop = open_shop(spark, source)
    top_customers = materialize(
        top_customers_by_aov(spark, shop, patterns=patterns, k=k)
    )
    purchases = lookup(
        shop.orders.select("customer_id", "product_name"),
        top_customers,
        "customer_id",
        "inner",
    )
    return ranking.sort_with_salt(
        purchases.select(*top_customers.columns, "product_name"),
        ["customer_ranking", "product_name"],
    )


def top_customers_per_region(
    spark: SparkSession,
    source: Source,
    *,
    id_patterns: Sequence[str] = ("0%", "%c", "%a%"),
    k: int = 2,
) -> DataFrame:
    """Return the accounts with each region's ``k`` highest revenues, including ties.

    Revenue covers only the product ids that match ``id_patterns``.
    """
    shop = open_shop(spark, source)
    spend = joins.spend_per_customer(
        shop.orders.filter(like_any(F.col("product_id"), id_patterns))
    )
    totals = join_aggregated(
        spend, joins.accounts(shop, "region"), "customer_id", "inner"
    ).select(
        "region",
        F.col("customer_id").alias("id"),
        (F.col("sales") * F.col("matches")).alias("total_sales"),
    )
    top_customers = ranking.dense_top_k_per_group(
        totals, "region", "total_sales", k, "customer_rank"
    )
    return top_customers.withColumn("total_sales", F.col("total_sales").cast("double"))


def customer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's lifetime orders, revenue, refunds, top product and revenue rank.

    Accounts with no orders are included with zero totals. Revenue ties share a rank.
    """
    shop = open_shop(spark, source)
    orders = shop.orders.filter(all_not_null("customer_id"))
    accounts = shop.customers.filter(all_not_null("id")).select(
        F.col("id").alias("customer_id")
    )
    combined = _order_metrics(shop, orders)
    for df in (
        orders.select("customer_id", "product_name", F.lit(1).alias("bought")),
        accounts.withColumn("has_account", F.lit(True)),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    totals = aggregate_per_key(
        combined,
        ["customer_id", "product_name"],
        orders.select("customer_id").union(accounts),
        **dict.fromkeys(("orders", "sales", "refunded", "bought"), F.sum),
        first=F.min,
        last=F.max,
        has_account=F.max,
    )
    purchase_count = F.when(all_not_null("product_name"), F.col("bought")).otherwise(0)
    summary = (
        totals.withColumn("bought", purchase_count)
        .groupBy("customer_id")
        .agg(
            F.zeroifnull(F.sum("orders")).alias("order_count"),
            F.zeroifnull(F.sum("sales")).alias("total_sales"),
            F.min("first").alias("first_purchase"),
            F.max("last").alias("last_purchase"),
            F.zeroifnull(F.sum("refunded")).alias("refunded_orders"),
            ranking.most_frequent("product_name", "bought").alias("top_product"),
            F.max("has_account").alias("has_account"),
        )
        .filter("has_account")
        .drop("has_account")
    )
    ranked = ranking.with_global_rank(materialize(summary), "total_sales", "sales_rank")
    return ranked.withColumn("total_sales", F.col("total_sales").cast("double"))


def _order_metrics(shop: Shop, orders: DataFrame) -> DataFrame:
    """Compute the per-order metrics that roll up into the customer summary."""
    return (
        spread_lookup(orders, joins.first_refunds(shop), "id")
        .groupBy("customer_id", "id")
        .agg(
            all_not_null("id").cast("int").alias("orders"),
            revenue().alias("sales"),
            F.min("purchase_ts").alias("first"),
            F.max("purchase_ts").alias("last"),
            F.max(all_not_null("refund_ts").cast("int")).alias("refunded"),
        )
    )
