"""Standard sales metrics, defined as aggregates over order rows.

Duplicate order rows count as one order, but each contributes to monetary metrics. When a row
represents several rows, such as after a join to a table with pre-aggregated duplicates,
``weight`` gives its multiplicity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.ratios import decimal_ratio


def order_count() -> Column:
    return F.count_distinct("id")


def revenue(weight: Column | None = None) -> Column:
    """Return the exact sum of non-null prices, or null if there are none."""
    return F.sum("usd_price" if weight is None else F.col("usd_price") * weight)


def priced_rows(weight: Column | None = None) -> Column:
    """Count the rows with a non-null price."""
    if weight is None:
        return F.count("usd_price")
    return F.sum(F.when(F.col("usd_price").isNotNull(), weight).otherwise(0))


def aov(weight: Column | None = None) -> Column:
    """Return average order value (the mean of non-null prices) as a decimal rounded to cents."""
    return decimal_ratio(revenue(weight), priced_rows(weight), 2)


def sales_metrics(weight: Column | None = None, money: str = "double") -> list[Column]:
    """Return ``order_count``, ``total_sales`` and ``aov``, the last two cast to type ``money``."""
    return [
        order_count().alias("order_count"),
        revenue(weight).cast(money).alias("total_sales"),
        aov(weight).cast(money).alias("aov"),
    ]


def is_refund() -> Column:
    """Return 1 if the row has a refund date, otherwise 0."""
    return F.col("refund_ts").isNotNull().cast("long").alias("is_refund")
