"""Refunds over time, by product and by customer.

An order is refunded if any of its status rows has a refund date. Rates are computed over orders
left-joined to status rows, so an order with no status row counts as one unrefunded row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import days_between, in_year, period_start
from tillbook.functions.measures import is_refund
from tillbook.functions.predicates import all_not_null, price_between
from tillbook.functions.products import (
    BRANDS_ANY_CASE,
    PRODUCT_NAME_FIXES,
    BrandRules,
    brand,
    clean_product_name,
)
from tillbook.functions.ratios import ratio
from tillbook.operators.ranking import with_global_rank
from tillbook.operators.sequences import explode_count
from tillbook.operators.skew import join_aggregated, lookup
from tillbook.plans import joins
from tillbook.sources.schemas import TABLES, WAREHOUSE_SNAPSHOT_DATE
from tillbook.sources.shop import Shop, Source, open_shop
from tillbook.storage.publish import materialize


def refund_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return all status rows and columns, adding an ``is_refund`` flag (1 or 0)."""
    return (
        open_shop(spark, source)
        .whole("order_status")
        .withColumn("is_refund", is_refund())
    )


def refund_flags_preview(
    spark: SparkSession, source: Source, *, k: int = 20
) -> DataFrame:
    """Return the first ``k`` rows of ``refund_flags``, sorted by order id and dates."""
    order_by = (F.asc_nulls_last(column) for column in TABLES["order_status"])
    return refund_flags(spark, source).orderBy(*order_by).limit(k)


def refund_date_range(
    spark: SparkSession,
    source: Source,
    *,
    currency: str = "AUD",
    above: float | None = None,
    below: float | None = 50,
) -> DataFrame:
    """Return the earliest and latest refund dates for orders in ``currency``.

    ``above`` and ``below`` are exclusive bounds on the USD price.
    """
    shop = open_shop(spark, source)
    orders = shop.orders.filter(
        (F.col("currency") == currency) & price_between(above, below)
    )
    order_ids = orders.select(F.col("id").alias("order_id")).distinct()
    return lookup(
        shop.status.filter(all_not_null("refund_ts")),
        order_ids,
        "order_id",
        "left_semi",
    ).agg(
        F.min("refund_ts").alias("earliest_return"),
        F.max("refund_ts").alias("latest_return"),
    )


def refund_rate_by_brand(
    spark: SparkSession, source: Source, *, rules: BrandRules = BRANDS_ANY_CASE
) -> DataFrame:
    """Return the refund rate per brand, highest first."""
    brands = _refund_counts(open_shop(spark, source), brand(rules), "brand")
    rate = ratio(F.col("refunds"), F.col("pairs"), 3).alias("refund_rate")
    return brands.select("brand", rate).orderBy(F.desc("refund_rate"), "brand")


def refunds_by_product(
    spark: SparkSession,
    source: Source,
    *,
    fixes: Mapping[str, str] = PRODUCT_NAME_FIXES,
) -> DataFrame:
    """Return refund count and rate per product, highest rate first, fixing known corrupt names."""
    products = _product_refunds(open_shop(spark, source), fixes)
    return products.orderBy(F.desc("refund_rate"), "product_clean")


def most_refunded_products(
    spark: SparkSession,
    source: Source,
    *,
    fixes: Mapping[str, str] = PRODUCT_NAME_FIXES,
) -> DataFrame:
    """Rank all products by refund count; ties share a rank."""
    products = materialize(_product_refunds(open_shop(spark, source), fixes))
    return with_global_rank(products, "refunds", "refund_rank").orderBy(
        "refund_rank", "product_clean"
    )


def refunds_by_month(
    spark: SparkSession, source: Source, *, year: int | None = 2021
) -> DataFrame:
    """Count refunded orders per month of ``year``."""
    return _refunds_per_period(open_shop(spark, source), year, "month")


def refunds_by_quarter(
    spark: SparkSession, source: Source, *, year: int | None = 2021
) -> DataFrame:
    """Count refunded orders per quarter of ``year``."""
    return _refunds_per_period(open_shop(spark, source), year, "quarter")


def refunds_by_week(
    spark: SparkSession,
    source: Source,
    *,
    year: int | None = 2021,
    week_start: str = "sunday",
) -> DataFrame:
    """Count refunded orders per week of ``year``. The first week may start in the previous year."""
    return _refunds_per_period(open_shop(spark, source), year, "week", week_start)


def refund_maturity(
    spark: SparkSession,
    source: Source,
    *,
    horizons: Sequence[int] = (14, 30, 90),
    as_of: date | str = WAREHOUSE_SNAPSHOT_DATE,
    skip_misdated: bool = False,
) -> DataFrame:
    """Return each purchase month's refund rate within each of ``horizons``, given in days.

    A raw refund rate is understated for recent months, whose refunds are still incomplete. To avoid
    this bias, an order counts towards a horizon only if it is at least that old on ``as_of``.
    Purchases after ``as_of`` are excluded.

    A refund dated before its purchase is still a real refund, so it is treated as immediate. Set
    ``skip_misdated`` to exclude such orders instead.
    """
    age = days_between("purchase_ts", F.lit(as_of).cast("date"))
    orders = (
        joins.order_milestones(open_shop(spark, source))
        .withColumn("age", age)
        .filter(age >= 0)
    )
    if skip_misdated:
        orders = orders.filter(
            F.isnull("refund_ts") | (F.col("refund_ts") >= F.col("purchase_ts"))
        )

    def refund_rate_within(days: int) -> Column:
        is_mature = F.col("age") >= days
        refund_count = F.count_if(
            is_mature & (days_between("purchase_ts", "refund_ts") <= days)
        )
        return ratio(refund_count, F.count_if(is_mature), 4).alias(
            f"refunded_within_{days}"
        )

    monthly_cohorts = orders.groupBy(
        period_start("purchase_ts", "month").alias("month")
    )
    return monthly_cohorts.agg(
        F.count("*").alias("orders"), *map(refund_rate_within, horizons)
    )


def refund_sequence(
    spark: SparkSession, source: Source, *, year: int | None = 2020
) -> DataFrame:
    """Return one row per refund in ``year`` with its per-customer sequence number, highest first.

    Sequence numbers are generated from each customer's total, which avoids a per-customer sort.
    """
    totals = _refunds_per_customer(open_shop(spark, source), year)
    return explode_count(totals, "refund_count").orderBy(F.desc("refund_count"), "id")


def nth_refund_customers(
    spark: SparkSession, source: Source, *, year: int | None = 2021, n: int = 2
) -> DataFrame:
    """Return the customers with at least ``n`` refunds in ``year``."""
    totals = _refunds_per_customer(open_shop(spark, source), year)
    qualifying_customers = totals.filter(F.col("refund_count") >= n)
    return qualifying_customers.withColumn("refund_count", F.lit(n).cast("long"))


def top_refunders(
    spark: SparkSession, source: Source, *, year: int | None = 2020
) -> DataFrame:
    """Return the customers with the most refunds in ``year``, including ties."""
    totals = materialize(_refunds_per_customer(open_shop(spark, source), year))
    return totals.filter(
        F.col("refund_count") == totals.agg(F.max("refund_count")).scalar()
    )


def _get_refunds_in_year(shop: Shop, year: int | None) -> DataFrame:
    return shop.status.filter(all_not_null("refund_ts") & in_year("refund_ts", year))


def _refund_counts(shop: Shop, group_expr: Column, group_col: str) -> DataFrame:
    """Count ``refunds`` and joined order-status rows (``pairs``), grouped by ``group_expr``."""
    status_counts = joins.aggregate_status_per_order(
        shop.status,
        F.count("*").alias("matches"),
        F.count("refund_ts").alias("refunds"),
    )
    return (
        lookup(
            shop.orders.select("id", group_expr.alias(group_col)), status_counts, "id"
        )
        .groupBy(group_col)
        .agg(
            F.sum(F.coalesce("refunds", F.lit(0))).alias("refunds"),
            F.sum(joins.matches()).alias("pairs"),
        )
    )


def _product_refunds(shop: Shop, fixes: Mapping[str, str]) -> DataFrame:
    products = _refund_counts(shop, clean_product_name(fixes), "product_clean")
    rate = ratio(F.col("refunds"), F.col("pairs")).alias("refund_rate")
    return products.select("product_clean", "refunds", rate)


def _refunds_per_period(
    shop: Shop, year: int | None, grain: str, week_start: str = "sunday"
) -> DataFrame:
    return (
        _get_refunds_in_year(shop, year)
        .groupBy(period_start("refund_ts", grain, week_start).alias(grain))
        .agg(F.count_distinct("order_id").alias("refunds"))
        .orderBy(grain)
    )


def _refunds_per_customer(shop: Shop, year: int | None) -> DataFrame:
    """Return ``id`` and ``refund_count`` for each account with refunds in ``year``."""
    order_refunds = joins.aggregate_status_per_order(
        _get_refunds_in_year(shop, year), F.count("*").alias("refunds")
    )
    customer_refunds = (
        lookup(shop.orders, order_refunds, "id", "inner")
        .groupBy("customer_id")
        .agg(F.sum("refunds").alias("refunds"))
    )
    return join_aggregated(
        customer_refunds, joins.accounts(shop), "customer_id", "inner"
    ).select(
        F.col("customer_id").alias("id"),
        (F.col("refunds") * F.col("matches")).alias("refund_count"),
    )
