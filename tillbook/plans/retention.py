"""Customer retention and repeat purchase analyses. Buyers without an account row are included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    days_between,
    in_year,
    month_boundaries_between,
    period_start,
    year_of,
)
from tillbook.functions.predicates import all_not_null
from tillbook.functions.ratios import percent
from tillbook.operators.intervals import count_open_intervals_per_day
from tillbook.operators.ranking import top_k_per_group
from tillbook.operators.sequences import SkewAwareWindow
from tillbook.operators.skew import (
    join_aggregated,
    estimate_hot_keys,
    aggregate_per_key,
)
from tillbook.sources.shop import Source, open_shop


def months_to_nth_purchase(
    spark: SparkSession, source: Source, *, n: int = 5
) -> DataFrame:
    """Return the calendar months between each repeat buyer's first and ``n``-th purchase.

    Each order row counts as a purchase, and null dates sort first. Column names refer to the
    fifth purchase regardless of ``n``, to keep the output schema stable.
    """
    orders = open_shop(spark, source).orders.filter(all_not_null("customer_id"))
    first_n_orders = top_k_per_group(
        orders, ["customer_id"], ["purchase_ts"], n, "number"
    )

    def nth_purchase_date(purchase_number: int) -> Column:
        return F.max(F.when(F.col("number") == purchase_number, F.col("purchase_ts")))

    return (
        first_n_orders.groupBy("customer_id")
        .agg(
            nth_purchase_date(1).alias("first_purchase_date"),
            nth_purchase_date(n).alias("fifth_purchase_date"),
        )
        .filter(all_not_null("fifth_purchase_date"))
        .withColumn(
            "first_to_fifth_purchase_months",
            month_boundaries_between("first_purchase_date", "fifth_purchase_date"),
        )
    )


def retention_rate(
    spark: SparkSession, source: Source, *, base_year: int = 2021, next_year: int = 2022
) -> DataFrame:
    """Return the percentage of ``base_year`` buyers who also purchased in ``next_year``.

    Orders with a null customer ID count as a single buyer who is never retained.
    """
    in_base_year = in_year("purchase_ts", base_year)
    in_next_year = in_year("purchase_ts", next_year)
    orders = open_shop(spark, source).orders.filter(in_base_year | in_next_year)
    buyers = (
        orders.groupBy("customer_id")
        .agg(F.max(in_base_year).alias("in_base"), F.max(in_next_year).alias("in_next"))
        .filter("in_base")
    )
    retained_count = F.count_if(F.col("in_next") & all_not_null("customer_id"))
    return buyers.agg(percent(retained_count, F.count("*"), 4).alias("retention_rate"))


def latest_order_of_repeat_buyers(
    spark: SparkSession, source: Source, *, min_orders: int = 4
) -> DataFrame:
    """Return the latest order of each buyer with at least ``min_orders`` rows with an order ID."""
    orders = open_shop(spark, source).orders.filter(all_not_null("customer_id"))
    recency_key = F.struct(
        F.col("purchase_ts").isNull().alias("undated"),
        (-F.unix_date("purchase_ts")).alias("age"),
        "id",
        "product_name",
        "purchase_ts",
    )
    agg_input = orders.withColumns(
        {"orders": all_not_null("id").cast("int"), "latest": recency_key}
    )
    return (
        aggregate_per_key(agg_input, ["customer_id"], orders=F.sum, latest=F.min)
        .filter(F.col("orders") >= min_orders)
        .select("customer_id", "latest.id", "latest.product_name", "latest.purchase_ts")
        .withColumn("order_ranking", F.lit(1).cast("long"))
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly active buyers and retention rate for each first-purchase month cohort."""
    orders = open_shop(spark, source).orders
    active_months = _active_periods(orders, period_start("purchase_ts", "month"))
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("period").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            month_boundaries_between("cohort_month", "period").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", cohort_size).withColumn(
        "retention_rate", percent(F.col("active_customers"), F.col("cohort_size"), 4)
    )


def retention_by_loyalty(spark: SparkSession, source: Source) -> DataFrame:
    """Return year-over-year retention by loyalty membership for every year except the last.

    A buyer with conflicting account rows is a member if any of them has the loyalty flag set.
    """
    shop = open_shop(spark, source)
    active_years = _active_periods(shop.orders, year_of("purchase_ts"))
    max_year = (
        _filter_dated_purchases(shop.orders).agg(F.max(year_of("purchase_ts"))).scalar()
    )
    next_active_year = F.lead("period").over(
        Window.partitionBy("customer_id").orderBy("period")
    )
    retention_flags = active_years.withColumn(
        "returned", next_active_year == F.col("period") + 1
    )
    membership = (
        shop.customers.filter(all_not_null("id"))
        .groupBy(F.col("id").alias("customer_id"))
        .agg(F.max("loyalty_program").alias("loyalty_program"))
    )
    return (
        join_aggregated(
            retention_flags.filter(F.col("period") < max_year),
            membership,
            "customer_id",
        )
        .groupBy(F.col("period").alias("base_year"), "loyalty_program")
        .agg(F.count("*").alias("buyers"), F.count_if("returned").alias("retained"))
        .withColumn("retention_rate", percent(F.col("retained"), F.col("buyers"), 4))
    )


def repeat_purchase_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Number each buyer's purchases and add days since the previous one and cumulative revenue.

    Rows are deduplicated by order ID, customer ID and date, keeping the highest price.
    """
    orders = _filter_dated_purchases(open_shop(spark, source).orders).filter(
        all_not_null("id")
    )
    purchases = orders.groupBy("customer_id", "purchase_ts", "id").agg(
        F.zeroifnull(F.max("usd_price")).alias("worth"), F.lit(1).alias("one")
    )
    customer_window = SkewAwareWindow(
        "customer_id",
        ["purchase_ts", "id"],
        totals={"purchase_number": "one", "sales_to_date": "worth"},
        previous={"previous_purchase": "purchase_ts"},
    )
    return customer_window.apply(
        purchases, estimate_hot_keys(orders, "customer_id")
    ).select(
        "customer_id",
        "purchase_number",
        "id",
        "purchase_ts",
        days_between("previous_purchase", "purchase_ts").alias("days_since_previous"),
        F.col("sales_to_date").cast("double"),
    )


def trailing_active_buyers(
    spark: SparkSession, source: Source, *, spans: Sequence[int] = (30, 365)
) -> DataFrame:
    """Return exact daily counts of distinct buyers over trailing windows of ``spans`` days.

    Each purchase opens an interval that ends after the span or at the next purchase, whichever is
    earlier. A buyer's intervals never overlap, so counting them counts distinct buyers.
    """
    active_days = _active_periods(open_shop(spark, source).orders, F.col("purchase_ts"))
    next_purchase = F.lead("period").over(
        Window.partitionBy("customer_id").orderBy("period")
    )
    return count_open_intervals_per_day(
        active_days.withColumn("next", next_purchase),
        calendar="period",
        intervals={
            f"active_{span}": (
                F.col("period"),
                F.least("next", F.date_add("period", span)),
            )
            for span in spans
        },
    )


def _filter_dated_purchases(orders: DataFrame) -> DataFrame:
    return orders.filter(all_not_null("customer_id", "purchase_ts"))


def _active_periods(orders: DataFrame, period: Column) -> DataFrame:
    """Return one row per buyer and ``period``, which bounds per-buyer window partition sizes."""
    return (
        _filter_dated_purchases(orders)
        .select("customer_id", period.alias("period"))
        .distinct()
    )
