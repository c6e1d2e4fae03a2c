"""Customer acquisition by account creation method, marketing channel and region."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import days_between, in_year, in_date_range, year_of
from tillbook.functions.predicates import any_of, all_not_null, is_in
from tillbook.operators.ranking import top_k_per_group
from tillbook.operators.skew import join_aggregated, lookup
from tillbook.plans import joins
from tillbook.sources.shop import Source, open_shop


def customers_by_method(
    spark: SparkSession,
    source: Source,
    *,
    methods: Sequence[str] = ("desktop", "mobile"),
) -> DataFrame:
    """Return accounts created via any of ``methods``, with loyalty status and creation date."""
    customers = open_shop(spark, source).customers
    return customers.filter(is_in("account_creation_method", methods)).select(
        F.col("id").alias("customer_id"),
        F.col("loyalty_program").alias("customer_loyalty_status"),
        F.col("created_on").alias("customer_account_created_date"),
    )


def countries_in_region(
    spark: SparkSession, source: Source, *, region: str = "NA", k: int = 10
) -> DataFrame:
    """Return the first ``k`` countries in ``region`` in descending alphabetical order."""
    geo = open_shop(spark, source).geo
    countries = geo.filter(F.col("region") == region).select("country")
    return countries.orderBy(F.desc("country")).limit(k)


def signups_by_method(
    spark: SparkSession, source: Source, *, year: int | None = 2021
) -> DataFrame:
    """Count signups in ``year`` per creation method, highest count first."""
    signups = open_shop(spark, source).customers.filter(in_year("created_on", year))
    return _count_accounts(signups, "account_creation_method", "signup_count")


def signups_by_region(
    spark: SparkSession,
    source: Source,
    *,
    start: date | str = "2022-01-01",
    end: date | str = "2022-03-31",
) -> DataFrame:
    """Count signups from ``start`` to ``end`` per region, highest count first."""
    shop = open_shop(spark, source)
    signups = shop.customers.filter(in_date_range("created_on", start, end))
    signups_with_region = lookup(
        signups, joins.build_country_lookup(shop), "country_code"
    )
    return _count_accounts(signups_with_region, "region", "customer_count")


def acquisition_segment_count(
    spark: SparkSession,
    source: Source,
    *,
    pairs: Sequence[tuple[str, str]] = (("email", "mobile"), ("affiliate", "desktop")),
) -> DataFrame:
    """Count customers acquired through any of the (channel, creation method) ``pairs``."""
    in_segment = any_of(
        (F.col("marketing_channel") == channel)
        & (F.col("account_creation_method") == method)
        for channel, method in pairs
    )
    customers = open_shop(spark, source).customers.filter(in_segment)
    return customers.agg(F.count_distinct("id").alias("customer_count"))


def first_signup_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest signup date for each marketing channel, oldest first."""
    customers = open_shop(spark, source).customers
    return (
        customers.groupBy("marketing_channel")
        .agg(F.min("created_on").alias("earliest_created_on"))
        .orderBy("earliest_created_on", "marketing_channel")
    )


def top_channels_per_platform(
    spark: SparkSession, source: Source, *, k: int = 2
) -> DataFrame:
    """Return the top ``k`` marketing channels by average order value for each platform.

    Channels are ranked on the reported value, rounded to the cent; ties are broken by name.
    """
    shop = open_shop(spark, source)
    spend = joins.spend_per_customer(shop.orders, "purchase_platform")
    channels = (
        join_aggregated(spend, joins.accounts(shop, "marketing_channel"), "customer_id")
        .groupBy("purchase_platform", "marketing_channel")
        .agg(joins.aov_from_spend())
    )
    order_by = [F.desc("aov"), "marketing_channel"]
    top_channels = top_k_per_group(
        channels, ["purchase_platform"], order_by, k, "ranking"
    )
    return top_channels.orderBy("purchase_platform", "ranking")


def signup_conversion(
    spark: SparkSession, source: Source, *, early_days: int = 30
) -> DataFrame:
    """Report conversions and time to first purchase per signup year and marketing channel.

    Only purchases on or after the signup date count. ``early_buyers`` converted within
    ``early_days`` days, and ``median_wait_days`` is an exact median.
    """
    shop = open_shop(spark, source)
    signups = shop.customers.select(
        F.col("id").alias("customer_id"),
        F.col("created_on").alias("day"),
        F.lit(False).alias("is_purchase"),
        "marketing_channel",
    )
    purchases = shop.orders.select(
        "customer_id",
        F.col("purchase_ts").alias("day"),
        F.lit(True).alias("is_purchase"),
    )
    # Deduplicate per customer and day so even a hot key's window is bounded by the number of days.
    events = (
        signups.unionByName(purchases, allowMissingColumns=True)
        .filter(all_not_null("customer_id", "day"))
        .distinct()
    )
    latest_first = Window.partitionBy("customer_id").orderBy(
        F.desc("day"), F.desc("is_purchase")
    )
    next_purchase = F.min(F.when(F.col("is_purchase"), F.col("day"))).over(latest_first)
    wait_histogram = (
        events.withColumn("wait", days_between("day", next_purchase))
        .filter(~F.col("is_purchase"))
        .groupBy(year_of("day").alias("signup_year"), "marketing_channel", "wait")
        .agg(F.count("*").alias("accounts"))
    )
    wait_days = F.col("wait")
    account_count = F.col("accounts")
    return wait_histogram.groupBy("signup_year", "marketing_channel").agg(
        F.sum(account_count).alias("signups"),
        F.sum(F.when(wait_days.isNotNull(), account_count).otherwise(0)).alias(
            "buyers"
        ),
        F.sum(F.when(wait_days <= early_days, account_count).otherwise(0)).alias(
            "early_buyers"
        ),
        F.percentile(wait_days, 0.5, account_count).alias("median_wait_days"),
    )


def _count_accounts(customers: DataFrame, group_col: str, count_col: str) -> DataFrame:
    counts = customers.groupBy(group_col).agg(F.count_distinct("id").alias(count_col))
    return counts.orderBy(F.desc(count_col), group_col)
