"""Shipping and delivery lead times.

The purchase date is recorded on both the order and its status row, and the two can differ; each
analysis states which it uses. Aggregates include negative durations and skip rows with a null date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    days_between,
    in_year,
    period_start,
    in_date_range,
    year_of,
)
from tillbook.functions.predicates import any_of, all_not_null
from tillbook.functions.ratios import ratio
from tillbook.operators.intervals import count_open_intervals_per_day
from tillbook.operators.ranking import sort_with_salt
from tillbook.operators.skew import join_aggregated, lookup, aggregate_per_key
from tillbook.plans import joins
from tillbook.sources.shop import Shop, Source, open_shop


def orders_by_ship_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per ship month, newest first. Unshipped orders sort last, under a null month."""
    status = open_shop(spark, source).status
    return (
        status.groupBy(period_start("ship_ts", "month").alias("month"))
        .agg(F.count_distinct("order_id").alias("order_count"))
        .orderBy(F.desc("month"))
    )


def days_to_ship(spark: SparkSession, source: Source) -> DataFrame:
    """Return all status rows and columns, adding the days from purchase to shipping."""
    status = open_shop(spark, source).whole("order_status")
    return status.withColumn("days_to_ship", days_between("purchase_ts", "ship_ts"))


def slowest_shipments(
    spark: SparkSession,
    source: Source,
    *,
    start: date | str = "2020-01-01",
    end: date | str = "2021-12-31",
) -> DataFrame:
    """Return status rows in a purchase date range, slowest to ship first and unshipped last."""
    status = (
        open_shop(spark, source)
        .whole("order_status")
        .filter(in_date_range("purchase_ts", start, end))
    )
    ship_times = status.withColumn(
        "time_to_ship", days_between("purchase_ts", "ship_ts")
    )
    return sort_with_salt(ship_times, [F.desc("time_to_ship"), "order_id"])


def avg_days_to_ship(
    spark: SparkSession, source: Source, *, currency: str = "EUR"
) -> DataFrame:
    """Return mean days to ship for orders in ``currency``, from the status row's purchase date."""
    shop = open_shop(spark, source)
    orders = shop.orders.filter(F.col("currency") == currency)
    durations = lookup(
        orders, _status_durations_per_order(shop, "ship_ts"), "id", "inner"
    )
    return durations.agg(
        ratio(_decimal_sum("days"), _decimal_sum("spans"), 2).alias("avg_days_to_ship")
    )


def delivery_by_region(
    spark: SparkSession,
    source: Source,
    *,
    segments: Sequence[tuple[str, int | None]] = (
        ("website", 2022),
        ("mobile app", None),
    ),
) -> DataFrame:
    """Return mean days to deliver per region, slowest first, from the status row's purchase date.

    Each segment is a (purchase platform, purchase year) tuple; a year of ``None`` matches any year.
    """
    shop = open_shop(spark, source)
    in_segments = any_of(
        (F.col("purchase_platform") == platform) & in_year("purchase_ts", year)
        for platform, year in segments
    )
    orders = shop.orders.filter(in_segments)
    durations = lookup(
        orders, _status_durations_per_order(shop, "delivery_ts"), "id", "inner"
    )
    region_means = _mean_days_by_location(shop, durations, "region", "time_to_deliver")
    return region_means.orderBy(F.desc("time_to_deliver"), "region")


def delivery_by_platform(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean days to deliver per purchase platform, from the order's purchase date."""
    shop = open_shop(spark, source)
    return (
        _with_delivery_durations(shop, counted=F.lit(True))
        .groupBy("purchase_platform")
        .agg(
            ratio(_decimal_sum("days"), _decimal_sum("spans"), 4).alias(
                "avg_time_to_deliver"
            )
        )
    )


def delivery_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean days to deliver unrefunded orders per country, from the order's purchase date."""
    shop = open_shop(spark, source)
    unrefunded = _with_delivery_durations(shop, counted=F.col("refund_ts").isNull())
    return _mean_days_by_location(
        shop, unrefunded, "country", "avg_delivery_days"
    ).orderBy("country")


def delivery_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the p50, p90 and p99 delivery time in days per region and purchase year.

    Unlike the mean, percentiles are a suitable basis for a delivery SLA. Each order counts once per
    region, using its earliest status dates. Deliveries dated before the purchase are excluded.
    """
    shop = open_shop(spark, source)
    durations = joins.order_milestones(shop).select(
        "id",
        year_of("purchase_ts").alias("year"),
        days_between("purchase_ts", "delivery_ts").alias("days"),
    )
    orders = joins.with_region(shop, shop.orders).select("id", "region").distinct()
    delivered = join_aggregated(
        orders, durations.filter(F.col("days") >= 0), "id", "inner"
    )
    # Durations are whole days, so an exact histogram is only a few hundred rows per group.
    window = Window.partitionBy("region", "year")
    distribution = (
        delivered.groupBy("region", "year", "days")
        .count()
        .withColumn("arrived", F.sum("count").over(window.orderBy("days")))
        .withColumn("deliveries", F.sum("count").over(window))
    )

    def percentile_days(percentile: int) -> Column:
        meets_percentile = 100 * F.col("arrived") >= percentile * F.col("deliveries")
        return F.min(F.when(meets_percentile, F.col("days"))).alias(
            f"p{percentile}_days"
        )

    return distribution.groupBy("region", "year", "deliveries").agg(
        *map(percentile_days, (50, 90, 99))
    )


def daily_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orders awaiting shipment and in transit at the end of each day.

    Orders with multiple status rows use the earliest of each date. A delivery or refund closes
    both intervals, even if no ship date was recorded.
    """
    closed_ts = F.least("delivery_ts", "refund_ts")
    transit_start_ts = F.when(
        all_not_null("ship_ts"), F.greatest("purchase_ts", "ship_ts")
    )
    return count_open_intervals_per_day(
        joins.order_milestones(open_shop(spark, source)),
        calendar="purchase_ts",
        intervals={
            "awaiting_shipment": (F.col("purchase_ts"), F.least("ship_ts", closed_ts)),
            "in_transit": (transit_start_ts, closed_ts),
        },
    )


def _status_durations_per_order(shop: Shop, end: str) -> DataFrame:
    """Return the sum (``days``) and count (``spans``) of each order's status row durations."""
    duration = days_between("purchase_ts", end)
    return joins.aggregate_status_per_order(
        shop.status, F.sum(duration).alias("days"), F.count(duration).alias("spans")
    )


def _with_delivery_durations(shop: Shop, counted: Column) -> DataFrame:
    """Add the sum (``days``) and count (``spans``) of delivery durations to each order row.

    Only status rows that satisfy the ``counted`` predicate contribute. Orders that have status
    rows, but none that satisfy it, are dropped.
    """
    delivery_day = F.when(counted, F.unix_date("delivery_ts"))
    deliveries = joins.aggregate_status_per_order(
        shop.status,
        F.max(counted).alias("counted"),
        F.sum(delivery_day).alias("delivery_days"),
        F.count(delivery_day).alias("deliveries"),
    )
    duration_count = F.when(all_not_null("purchase_ts"), F.col("deliveries"))
    return (
        lookup(shop.orders, deliveries, "id")
        .filter(F.coalesce("counted", F.lit(True)))
        .withColumn("spans", duration_count)
        .withColumn(
            "days", F.col("delivery_days") - duration_count * F.unix_date("purchase_ts")
        )
    )


def _mean_days_by_location(
    shop: Shop, orders: DataFrame, location_col: str, output_col: str
) -> DataFrame:
    customer_totals = aggregate_per_key(
        orders, ["customer_id"], shop.orders, days=_decimal_sum, spans=_decimal_sum
    )
    mean_days = ratio(joins.weighted_sum("days"), joins.weighted_sum("spans"))
    joined = join_aggregated(
        customer_totals, joins.accounts(shop, location_col), "customer_id"
    )
    return joined.groupBy(location_col).agg(mean_days.alias(output_col))


def _decimal_sum(column: str) -> Column:
    """Sum as a decimal, since join fan-out on a heavily duplicated order can overflow 64 bits."""
    return F.sum(F.col(column).cast("decimal(20,0)"))
