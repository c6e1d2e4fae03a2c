"""Lookup tables for the shop's joins, pre-aggregated to a few rows per join key.

The source tables have no unique constraints, and every match on a duplicate key counts. Joining
them directly would cause many-to-many fan-out, so duplicates are counted first and the analyses
use that count as a weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import priced_rows, revenue
from tillbook.functions.predicates import all_not_null
from tillbook.functions.ratios import ratio
from tillbook.operators.skew import lookup, repartition_by_key
from tillbook.sources.schemas import STATUS_VALUE_COLUMNS, TABLES
from tillbook.sources.shop import Shop


def build_country_lookup(shop: Shop) -> DataFrame:
    """Return ``country_code``, ``country`` and ``region``, with their row count as ``matches``."""
    grouped = shop.geo.filter(all_not_null("country")).groupBy("country", "region")
    return grouped.agg(F.count("*").alias("matches")).withColumn(
        "country_code", F.col("country")
    )


def accounts(shop: Shop, *columns: str) -> DataFrame:
    """Count ``matches`` per ``customer_id`` and the given account or geography ``columns``."""
    customers = shop.customers.filter(all_not_null("id"))
    weight = F.lit(1)
    if TABLES["geo_lookup"].keys() & columns:
        customers = lookup(customers, build_country_lookup(shop), "country_code")
        weight = matches()
    return customers.groupBy(F.col("id").alias("customer_id"), *columns).agg(
        F.sum(weight).alias("matches")
    )


def matches() -> Column:
    """Return a joined row's weight: its match count, or 1 if it is unmatched."""
    return F.coalesce("matches", F.lit(1))


def with_region(shop: Shop, orders: DataFrame) -> DataFrame:
    """Add the customer's ``region`` (null if unknown) and ``matches`` to ``orders``."""
    return lookup(orders, accounts(shop, "region"), "customer_id")


def filter_by_region(shop: Shop, orders: DataFrame, region: str) -> DataFrame:
    """Filter ``orders`` to customers in ``region`` and add ``matches``."""
    region_accounts = accounts(shop, "region").filter(F.col("region") == region)
    return lookup(orders, region_accounts, "customer_id", "inner")


def aggregate_status_per_order(status: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate ``status`` to one row per order ``id`` using ``agg_exprs``."""
    partitioned = repartition_by_key(
        status.filter(all_not_null("order_id")), "order_id"
    )
    return partitioned.groupBy(F.col("order_id").alias("id")).agg(*agg_exprs)


def first_refunds(shop: Shop) -> DataFrame:
    """Return one row per refunded order ``id``, with its earliest ``refund_ts``."""
    refunded = shop.status.filter(all_not_null("refund_ts"))
    return aggregate_status_per_order(refunded, F.min("refund_ts").alias("refund_ts"))


def order_milestones(shop: Shop) -> DataFrame:
    """Return the earliest of each status date per order ``id``, for orders with a purchase date."""
    earliest_dates = (
        F.min(date_col).alias(date_col) for date_col in STATUS_VALUE_COLUMNS
    )
    return aggregate_status_per_order(shop.status, *earliest_dates).filter(
        all_not_null("purchase_ts")
    )


def spend_per_customer(orders: DataFrame, *columns: str) -> DataFrame:
    """Aggregate ``sales`` and the ``priced`` row count per ``customer_id`` and ``columns``.

    Pre-aggregating additive measures before joining to accounts shrinks the join and removes the
    skew caused by guest checkout orders.
    """
    return orders.groupBy("customer_id", *columns).agg(
        revenue().alias("sales"), priced_rows().alias("priced")
    )


def weighted_sum(column: str) -> Column:
    """Sum ``column``, weighting each joined row by its match count.

    Uses a decimal because duplicates on both sides of a join multiply and can overflow 64 bits.
    """
    return F.sum(F.col(column) * matches().cast("decimal(20,0)"))


def aov_from_spend() -> Column:
    """Compute average order value from ``spend_per_customer`` rows joined to accounts.

    The result is rounded to two decimal places.
    """
    return ratio(weighted_sum("sales"), weighted_sum("priced"), 2).alias("aov")
