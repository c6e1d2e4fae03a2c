"""Orders, revenue and average order value (AOV) over time and by region.

Rows with a null date or region form their own group unless an analysis filters on that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import in_year, period_start, year_of
from tillbook.functions.measures import aov, order_count, sales_metrics
from tillbook.functions.predicates import price_between
from tillbook.functions.ratios import percent, ratio
from tillbook.operators.skew import join_aggregated, repartition_by_key
from tillbook.plans import joins
from tillbook.sources.shop import Shop, Source, open_shop

_MONEY_DECIMAL_TYPE = "decimal(30,2)"
_GROWTH_SOURCE_COLUMNS = {
    "order_growth": "order_count",
    "sales_growth": "total_sales",
    "aov_growth": "aov",
}


def order_date_range(
    spark: SparkSession,
    source: Source,
    *,
    currency: str = "AUD",
    above: float | None = 50,
    below: float | None = None,
) -> DataFrame:
    """Return the first and last purchase date for a currency, within exclusive USD price bounds."""
    orders = open_shop(spark, source).orders
    return orders.filter(
        (F.col("currency") == currency) & price_between(above, below)
    ).agg(
        F.min("purchase_ts").alias("earliest_purchase"),
        F.max("purchase_ts").alias("latest_purchase"),
    )


def aov_for_currency(
    spark: SparkSession,
    source: Source,
    *,
    currency: str = "USD",
    year: int | None = 2019,
) -> DataFrame:
    """Return the average order value for a given payment currency and year."""
    orders = open_shop(spark, source).orders
    filtered_orders = orders.filter(
        (F.col("currency") == currency) & in_year("purchase_ts", year)
    )
    return filtered_orders.agg(aov().cast("double").alias("avg_usd_order"))


def aov_all_time(
    spark: SparkSession, source: Source, *, currency: str = "USD"
) -> DataFrame:
    """Return the all-time average order value for a currency, including orders with a null date."""
    return aov_for_currency(spark, source, currency=currency, year=None)


def aov_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average order value per purchase year, sorted by year."""
    orders = open_shop(spark, source).orders
    by_year = orders.groupBy(year_of("purchase_ts").alias("year"))
    return by_year.agg(aov().cast("double").alias("aov")).orderBy("year")


def sales_trend(
    spark: SparkSession, source: Source, *, grain: str = "month"
) -> DataFrame:
    """Return order count, revenue and average order value per week, month, quarter or year."""
    orders = repartition_by_key(open_shop(spark, source).orders, "id")
    return orders.groupBy(period_start("purchase_ts", grain).alias("period")).agg(
        *sales_metrics()
    )


def monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly sales metrics with their month-over-month percent change.

    The change is null when the previous calendar month has no orders or its metric is 0.
    """
    return _compute_period_growth(
        open_shop(spark, source).orders, "month", months_apart=1
    )


def yearly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly sales metrics with their year-over-year percent change."""
    return _compute_period_growth(
        open_shop(spark, source).orders, "year", months_apart=12
    )


def quarterly_kpis(
    spark: SparkSession,
    source: Source,
    *,
    pattern: str = "%Macbook%",
    region: str = "NA",
) -> DataFrame:
    """Return quarterly order count, revenue and AOV for a product line in a region."""
    quarterly_sales = _quarterly_sales(
        open_shop(spark, source), pattern, region, money="double"
    )
    return quarterly_sales.orderBy(F.desc("quarter"))


def avg_quarterly_kpis(
    spark: SparkSession,
    source: Source,
    *,
    pattern: str = "%Macbook%",
    region: str = "NA",
) -> DataFrame:
    """Return the mean of each quarterly KPI for a product line in a region.

    All quarters with orders are weighted equally, regardless of order volume.
    """
    quarterly_sales = _quarterly_sales(
        open_shop(spark, source), pattern, region, money=_MONEY_DECIMAL_TYPE
    )
    metrics_by_alias = {
        "avg_orders": "order_count",
        "avg_sales": "total_sales",
        "avg_aov": "aov",
    }
    return quarterly_sales.agg(
        *(
            ratio(F.sum(metric), F.count(metric)).alias(name)
            for name, metric in metrics_by_alias.items()
        )
    )


def region_buyers_and_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct buyers and orders per region.

    Orders with no matching account fall under the null region and do not add to the buyer count.
    """
    shop = open_shop(spark, source)
    matched_customer_id = F.when(F.col("matches").isNotNull(), F.col("customer_id"))
    return (
        joins.with_region(shop, shop.orders)
        .groupBy("region")
        .agg(
            F.count_distinct(matched_customer_id).alias("customer_count"),
            order_count().alias("orders_count"),
        )
        .orderBy("region")
    )


def top_regions_by_sales(
    spark: SparkSession,
    source: Source,
    *,
    pattern: str = "%Macbook%",
    year: int | None = 2020,
    k: int = 2,
) -> DataFrame:
    """Return the top ``k`` regions by revenue for a product line in a given year."""
    shop = open_shop(spark, source)
    orders = shop.orders.filter(
        F.col("product_name").like(pattern) & in_year("purchase_ts", year)
    )
    return (
        join_aggregated(
            joins.spend_per_customer(orders),
            joins.accounts(shop, "region"),
            "customer_id",
        )
        .groupBy("region")
        .agg(joins.weighted_sum("sales").alias("sales"))
        .orderBy(F.desc("sales"), "region")
        .limit(k)
        .select("region", F.col("sales").cast("double").alias("macbook_sales"))
    )


def quarter_aov_by_region(
    spark: SparkSession, source: Source, *, quarter: int = 1, default_region: str = "NA"
) -> DataFrame:
    """Return the average order value per region for a calendar quarter, across all years.

    Orders with a null region are assigned to ``default_region``.
    """
    shop = open_shop(spark, source)
    orders = shop.orders.filter(F.quarter("purchase_ts") == quarter)
    return (
        join_aggregated(
            joins.spend_per_customer(orders),
            joins.accounts(shop, "region"),
            "customer_id",
        )
        .groupBy(F.coalesce("region", F.lit(default_region)).alias("region"))
        .agg(joins.aov_from_spend())
    )


def _compute_period_growth(
    orders: DataFrame, grain: str, months_apart: int
) -> DataFrame:
    period = period_start("purchase_ts", grain).alias("period")
    trend = (
        repartition_by_key(orders, "id")
        .groupBy(period)
        .agg(*sales_metrics(money=_MONEY_DECIMAL_TYPE))
    )
    # An unpartitioned window is safe here: the input has only one row per calendar period.
    period_window = Window.orderBy("period")
    is_consecutive = F.lag("period").over(period_window) == F.add_months(
        "period", -months_apart
    )
    growth_columns = []
    for name, metric in _GROWTH_SOURCE_COLUMNS.items():
        previous_value = F.when(is_consecutive, F.lag(metric).over(period_window))
        growth_columns.append(
            percent(F.col(metric) - previous_value, previous_value, 2).alias(name)
        )
    money_columns = [F.col(name).cast("double") for name in ("total_sales", "aov")]
    return trend.select("period", "order_count", *money_columns, *growth_columns)


def _quarterly_sales(shop: Shop, pattern: str, region: str, money: str) -> DataFrame:
    orders = joins.filter_by_region(
        shop, shop.orders.filter(F.col("product_name").like(pattern)), region
    )
    quarter = period_start("purchase_ts", "quarter").alias("quarter")
    return orders.groupBy(quarter).agg(*sales_metrics(joins.matches(), money))
