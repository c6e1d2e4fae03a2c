"""Sort, limit and ranking recipes. Every ordering has a tiebreaker for deterministic results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import year_of
from tillbook.functions.measures import order_count
from tillbook.functions.predicates import all_not_null
from tillbook.operators import ranking
from tillbook.operators.sequences import SkewAwareWindow
from tillbook.operators.skew import estimate_hot_keys
from tillbook.sources.shop import Source, open_shop


def order_by(spark: SparkSession, source: Source) -> DataFrame:
    """``ORDER BY``: sort all accounts by creation date, newest first."""
    return ranking.sort_with_salt(
        open_shop(spark, source).customers, [F.desc("created_on"), "id"]
    )


def limit_rows(spark: SparkSession, source: Source, *, k: int = 20) -> DataFrame:
    """``LIMIT``: preview the first ``k`` accounts with a non-null ID."""
    customers = open_shop(spark, source).customers.filter(all_not_null("id"))
    return customers.orderBy(customers.columns).limit(k)


def top_k(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """``ORDER BY`` with ``LIMIT``: return the top ``k`` order rows by price without a full sort."""
    orders = open_shop(spark, source).orders.select("id", "product_name", "usd_price")
    return orders.orderBy(F.desc("usd_price"), "id", "product_name").limit(k)


def top_k_per_group(spark: SparkSession, source: Source, *, k: int = 3) -> DataFrame:
    """``ROW_NUMBER() <= k``: return each year's top ``k`` product variants by order count."""
    orders = open_shop(spark, source).orders.withColumn("year", year_of("purchase_ts"))
    product_counts = orders.groupBy("year", "product_id").agg(
        order_count().alias("orders")
    )
    return ranking.top_k_per_group(
        product_counts, ["year"], [F.desc("orders"), "product_id"], k, "place"
    )


def nth_per_group(spark: SparkSession, source: Source, *, n: int = 2) -> DataFrame:
    """``ROW_NUMBER() = n``: return each buyer's ``n``-th purchase."""
    purchases = _distinct_purchases(open_shop(spark, source).orders)
    first_n_purchases = ranking.top_k_per_group(
        purchases, ["customer_id"], ["purchase_ts", "id"], n, "number"
    )
    return first_n_purchases.filter(F.col("number") == n).drop("number")


def window_row_number(spark: SparkSession, source: Source) -> DataFrame:
    """``ROW_NUMBER()`` with no limit: number each buyer's purchases, splitting hot keys."""
    orders = open_shop(spark, source).orders
    customer_window = SkewAwareWindow(
        "customer_id", ["purchase_ts", "id"], totals={"number": "one"}
    )
    purchases = _distinct_purchases(orders).withColumn("one", F.lit(1))
    return customer_window.apply(
        purchases, estimate_hot_keys(orders, "customer_id")
    ).drop("one")


def window_global_row_number(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """``ROW_NUMBER()`` with no partition: rank the top ``k`` days by order count."""
    daily_counts = _orders_per_day(open_shop(spark, source).orders)
    return ranking.top_k(daily_counts, [F.desc("orders"), "purchase_ts"], k, "place")


def window_dense_rank(spark: SparkSession, source: Source, *, k: int = 3) -> DataFrame:
    """``DENSE_RANK() <= k``: return the days with each year's top ``k`` order counts, with ties."""
    daily_counts = _orders_per_day(open_shop(spark, source).orders)
    daily_counts = daily_counts.withColumn("year", year_of("purchase_ts"))
    return ranking.dense_top_k_per_group(daily_counts, "year", "orders", k, "place")


def window_qualify(spark: SparkSession, source: Source) -> DataFrame:
    """``QUALIFY`` as a window column filter: return days that set a year-to-date high in orders."""
    daily_counts = _orders_per_day(open_shop(spark, source).orders)
    year_window = Window.partitionBy(F.year("purchase_ts")).orderBy("purchase_ts")
    previous_max = F.max("orders").over(
        year_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_max = daily_counts.withColumn("record", F.zeroifnull(previous_max))
    return with_previous_max.filter(F.col("orders") > F.col("record")).drop("record")


def _distinct_purchases(orders: DataFrame) -> DataFrame:
    columns = ("customer_id", "purchase_ts", "id")
    return orders.filter(all_not_null(*columns)).select(*columns).distinct()


def _orders_per_day(orders: DataFrame) -> DataFrame:
    by_day = orders.filter(all_not_null("purchase_ts")).groupBy("purchase_ts")
    return by_day.agg(order_count().alias("orders"))
