"""Product catalogue queries, and product and brand rankings.

Product names are free text. Case and whitespace are preserved unless an analysis states that it
cleans the names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import aov, order_count, revenue
from tillbook.functions.predicates import like_any, is_in
from tillbook.functions.products import (
    BRANDS_BY_PREFIX,
    PRODUCT_NAME_FIXES,
    BrandRules,
    brand,
    clean_product_name,
)
from tillbook.functions.ratios import ratio
from tillbook.operators.components import find_connected_components
from tillbook.operators.ranking import most_frequent, top_k_per_group
from tillbook.operators.skew import lookup, repartition_by_key
from tillbook.plans import joins
from tillbook.sources.shop import Source, open_shop
from tillbook.storage.publish import materialize

# Exact catalogue names of Apple products.
APPLE_PRODUCTS = ("Apple Airpods Headphones", "Apple iPhone", "Macbook Air Laptop")


def product_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct product names in alphabetical order."""
    orders = open_shop(spark, source).orders
    return orders.select("product_name").distinct().orderBy("product_name")


def products_by_currency_platform(
    spark: SparkSession,
    source: Source,
    *,
    currency: str = "AUD",
    platform: str = "mobile%",
) -> DataFrame:
    """Return products sold in ``currency`` on each platform matching the ``platform`` pattern."""
    orders = open_shop(spark, source).orders
    return (
        orders.filter(
            (F.col("currency") == currency) & F.col("purchase_platform").like(platform)
        )
        .select("product_name", "purchase_platform")
        .distinct()
        .orderBy("product_name", "purchase_platform")
    )


def brand_products(
    spark: SparkSession,
    source: Source,
    *,
    patterns: Sequence[str] = ("%Apple%", "Macbook Air Laptop"),
) -> DataFrame:
    """Return the distinct (product id, name) pairs of a brand identified by name ``patterns``."""
    orders = open_shop(spark, source).orders.filter(
        like_any(F.col("product_name"), patterns)
    )
    return orders.select("product_id", "product_name").distinct()


def aov_for_patterns(
    spark: SparkSession,
    source: Source,
    *,
    patterns: Sequence[str] = ("Apple %", "Macbook Air Laptop"),
) -> DataFrame:
    """Return the average order value of products whose name matches any of ``patterns``."""
    orders = open_shop(spark, source).orders.filter(
        like_any(F.col("product_name"), patterns)
    )
    return orders.agg(aov().cast("double").alias("average_apple"))


def aov_for_products(
    spark: SparkSession, source: Source, *, names: Sequence[str] = APPLE_PRODUCTS
) -> DataFrame:
    """Return the average order value of the products listed in ``names``."""
    orders = open_shop(spark, source).orders.filter(is_in("product_name", names))
    return orders.agg(aov().cast("double").alias("average_apple"))


def platform_popularity(
    spark: SparkSession,
    source: Source,
    *,
    patterns: Sequence[str] = ("%Laptop", "Apple%"),
) -> DataFrame:
    """Count orders per purchase platform for products matching ``patterns``, highest first."""
    orders = open_shop(spark, source).orders.filter(
        like_any(F.col("product_name"), patterns)
    )
    return (
        orders.groupBy("purchase_platform")
        .agg(order_count().alias("order_count"))
        .orderBy(F.desc("order_count"), "purchase_platform")
    )


def top_product_per_region(
    spark: SparkSession, source: Source, *, k: int = 1
) -> DataFrame:
    """Return each region's top ``k`` products by order count, breaking ties by name."""
    shop = open_shop(spark, source)
    order_counts = (
        joins.with_region(shop, shop.orders)
        .groupBy("region", "product_name")
        .agg(order_count().alias("total_orders"))
    )
    order_by = [F.desc("total_orders"), "product_name"]
    return top_k_per_group(order_counts, ["region"], order_by, k, "order_ranking")


def top_brand_in_region(
    spark: SparkSession,
    source: Source,
    *,
    region: str = "APAC",
    k: int = 1,
    rules: BrandRules = BRANDS_BY_PREFIX,
) -> DataFrame:
    """Return the top ``k`` brands in ``region`` by order count. Unknown brands form one group."""
    shop = open_shop(spark, source)
    orders = shop.orders.select("id", "customer_id", brand(rules))
    return _top_k_by_order_count(
        joins.filter_by_region(shop, orders, region), "brand", k
    )


def top_product_excluding(
    spark: SparkSession,
    source: Source,
    *,
    region: str = "NA",
    exclude: str = "%Samsung%",
    k: int = 1,
) -> DataFrame:
    """Return the top ``k`` products in ``region`` by order count.

    Product names that are null or match the ``exclude`` pattern are filtered out.
    """
    shop = open_shop(spark, source)
    orders = shop.orders.filter(~F.col("product_name").like(exclude))
    return _top_k_by_order_count(
        joins.filter_by_region(shop, orders, region), "product_name", k
    )


def product_mix(
    spark: SparkSession,
    source: Source,
    *,
    fixes: Mapping[str, str] = PRODUCT_NAME_FIXES,
) -> DataFrame:
    """Return order count, revenue and revenue share per product, with known corrupt names fixed."""
    grouped = repartition_by_key(open_shop(spark, source).orders, "id").groupBy(
        clean_product_name(fixes)
    )
    totals = materialize(
        grouped.agg(order_count().alias("order_count"), revenue().alias("sales"))
    )
    return totals.select(
        "product_clean",
        "order_count",
        F.col("sales").cast("double").alias("total_sales"),
        ratio(F.col("sales"), totals.agg(F.sum("sales")).scalar(), 4).alias(
            "sales_share"
        ),
    )


def unify_product_names(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve spelling variants and renames to a canonical product using shared product ids.

    Orders link ids to names, and each connected component is one product. Each name is returned
    with its product's minimum id as ``product_key``, its id count and its most frequent name.
    """
    orders = open_shop(spark, source).orders
    valid_orders = orders.filter(
        (F.col("product_id") != "") & (F.col("product_name") != "")
    )
    edges = materialize(valid_orders.groupBy("product_id", "product_name").count())

    # Represent each name by its minimum id so that the graph contains only short ids.
    name_nodes = edges.groupBy("product_name").agg(
        F.min("product_id").alias("node"), F.sum("count").alias("uses")
    )
    components = find_connected_components(
        lookup(edges, name_nodes, "product_name", "inner"), "product_id", "node"
    )

    keyed_names = lookup(name_nodes, components, "node").withColumn(
        "product_key", F.coalesce("root", "node")
    )
    non_root_counts = components.groupBy(F.col("root").alias("product_key")).count()
    products = (
        keyed_names.groupBy("product_key")
        .agg(most_frequent("product_name", "uses").alias("main_name"))
        .join(non_root_counts, "product_key", "left")
        .withColumn("id_count", F.coalesce("count", F.lit(0)) + 1)
    )
    return lookup(keyed_names, products, "product_key", "inner").select(
        "product_name", "product_key", "id_count", "main_name"
    )


def _top_k_by_order_count(orders: DataFrame, group_col: str, k: int) -> DataFrame:
    order_counts = orders.groupBy(group_col).agg(order_count().alias("order_count"))
    return order_counts.orderBy(F.desc("order_count"), group_col).limit(k)
