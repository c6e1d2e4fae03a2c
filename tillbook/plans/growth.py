"""Drivers of the sales trend: customer acquisition and churn, refunds and revenue concentration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import period_start, year_of
from tillbook.functions.measures import revenue
from tillbook.functions.predicates import all_not_null
from tillbook.functions.ratios import ratio
from tillbook.operators.ranking import with_global_rank
from tillbook.operators.skew import lookup
from tillbook.plans import joins
from tillbook.sources.schemas import WAREHOUSE_SNAPSHOT_DATE
from tillbook.sources.shop import Source, open_shop
from tillbook.storage.publish import materialize


def sales_bridge(
    spark: SparkSession, source: Source, *, as_of: date | str = WAREHOUSE_SNAPSHOT_DATE
) -> DataFrame:
    """Break down year-over-year revenue change by new, returning, retained and lost buyers.

    Retained buyers also purchased in the previous year, returning buyers only in earlier years, and
    lost buyers in the previous year but not the current one. Each year's components sum to its
    change in revenue from known buyers.

    The bridge ends with the year of ``as_of``, and purchases after that date are excluded. For a
    partial year, ``year_is_complete`` is false, as its lost buyers may still purchase again.
    """
    as_of_date = F.lit(as_of).cast("date")
    orders = open_shop(spark, source).orders
    orders = orders.filter(
        all_not_null("customer_id") & (F.col("purchase_ts") <= as_of_date)
    )
    yearly_sales = orders.groupBy(
        "customer_id", year_of("purchase_ts").alias("year")
    ).agg(F.zeroifnull(revenue()).alias("sales"))
    year, sales = F.col("year"), F.col("sales")
    window = Window.partitionBy("customer_id").orderBy(year)
    is_retained = F.lag(year).over(window) == year - 1
    movement = (
        F.when(F.lag(year).over(window).isNull(), "new")
        .when(is_retained, "retained")
        .otherwise("returning")
    )
    change = sales - F.when(is_retained, F.lag(sales).over(window)).otherwise(0)
    churns_next_year = ~F.lead(year).over(window).eqNullSafe(year + 1)
    movements = F.array(
        _build_movement(year, movement, change),
        _build_movement(F.when(churns_next_year, year + 1), "lost", -sales),
    )
    return (
        yearly_sales.select(movements.alias("moves"))
        .select(F.inline("moves"))
        .filter(year <= F.year(as_of_date))
        .groupBy("year", "movement")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("change").cast("double").alias("sales_change"),
        )
        .withColumn("year_is_complete", year < F.year(F.date_add(as_of_date, 1)))
    )


def net_sales_trend(
    spark: SparkSession, source: Source, *, grain: str = "month"
) -> DataFrame:
    """Return gross, refunded and net revenue per purchase period.

    Refunds are attributed to the purchase period, so recent net revenue can still decrease.
    """
    shop = open_shop(spark, source)
    refunded = F.sum(F.when(all_not_null("refund_ts"), F.col("usd_price")))
    gross = F.zeroifnull(revenue())
    refunded = F.zeroifnull(refunded)
    return (
        lookup(shop.orders, joins.first_refunds(shop), "id")
        .groupBy(period_start("purchase_ts", grain).alias("period"))
        .agg(
            gross.cast("double").alias("gross_sales"),
            refunded.cast("double").alias("refunded_sales"),
            (gross - refunded).cast("double").alias("net_sales"),
            ratio(refunded, gross, 4).alias("refunded_share"),
        )
    )


def sales_concentration(
    spark: SparkSession, source: Source, *, groups: int = 10
) -> DataFrame:
    """Return the revenue share of each buyer spend quantile (deciles by default).

    Group 1 holds the highest spenders. Tied buyers share a group, so group sizes may differ.
    """
    orders = open_shop(spark, source).orders.filter(all_not_null("customer_id"))
    spend = materialize(
        orders.groupBy("customer_id").agg(F.zeroifnull(revenue()).alias("sales"))
    )
    total_buyers = spend.agg(F.count("*")).scalar()
    total_sales = spend.agg(F.sum("sales")).scalar()
    spend_group = F.call_function("div", (F.col("rank") - 1) * groups, total_buyers) + 1
    return (
        with_global_rank(spend, "sales", "rank")
        .withColumn("spend_group", spend_group)
        .groupBy("spend_group")
        .agg(F.count("*").alias("buyers"), F.sum("sales").alias("sales"))
        .select(
            "spend_group",
            "buyers",
            F.col("sales").cast("double").alias("total_sales"),
            ratio(F.col("sales"), total_sales, 4).alias("sales_share"),
        )
    )


def _build_movement(year: Column, movement: Column | str, change: Column) -> Column:
    return F.struct(
        year.alias("year"), F.lit(movement).alias("movement"), change.alias("change")
    )
