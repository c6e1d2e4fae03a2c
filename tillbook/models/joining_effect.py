"""Event study of members' spending around the month they join the loyalty programme."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.predicates import all_not_null
from tillbook.operators.skew import join_aggregated
from tillbook.sources.schemas import WAREHOUSE_SNAPSHOT_DATE
from tillbook.sources.shop import Shop, Source, open_shop
from tillbook.storage.publish import materialize


def loyalty_joining_effect(
    spark: SparkSession,
    source: Source,
    *,
    months: int = 6,
    as_of: date | str = WAREHOUSE_SNAPSHOT_DATE,
) -> DataFrame:
    """Compare members' monthly revenue around enrolment with that of accounts that never joined.

    Each member's control group is the non-members with the same sign-up month, observed over the
    same calendar months. ``effect`` is member revenue minus control revenue scaled by the
    pre-enrolment ratio of the two, which controls for seasonality, account age and time-invariant
    group differences. Pre-enrolment effects far from 0 indicate that this adjustment is
    insufficient. Month 0 is biased upward by customers who enrol while making a purchase.

    A member is included only with at least ``months`` full months between sign-up and enrolment,
    and between enrolment and ``as_of``. Members with no enrolment date are excluded from both
    groups.
    """
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    shop = open_shop(spark, source)
    accounts = materialize(_accounts(shop))
    cohort_keys = ("signed_up", "joined")
    # After aggregating by cohort, row counts are bounded by the date range.
    cohort_sizes = materialize(
        accounts.groupBy(*cohort_keys).agg(F.count("*").alias("accounts"))
    )
    account_sales = join_aggregated(
        _monthly_sales(shop), accounts, "customer_id", "inner"
    )
    sales = materialize(
        account_sales.groupBy(*cohort_keys, "month").agg(F.sum("sales").alias("sales"))
    )

    join_month = F.col("joined")
    is_control = F.isnull("joined")
    control_sizes = cohort_sizes.filter(is_control).select(
        "signed_up", F.col("accounts").alias("peers")
    )
    control_sales = sales.filter(is_control).select(
        "signed_up", "month", F.col("sales").alias("peer_sales")
    )
    has_full_window = (F.add_months(join_month, -months) > F.col("signed_up")) & (
        F.last_day(F.add_months(join_month, months)) <= F.lit(as_of).cast("date")
    )
    weighted_control_sales = (
        F.zeroifnull("peer_sales").cast("double") * F.col("accounts") / F.col("peers")
    )
    comparison = (
        cohort_sizes.filter(has_full_window)
        .join(control_sizes, "signed_up")
        .withColumn(
            "months_since_joining", F.explode(F.sequence(F.lit(-months), F.lit(months)))
        )
        .withColumn("month", F.add_months(join_month, "months_since_joining"))
        .join(sales, [*cohort_keys, "month"], "left")
        .join(control_sales, ["signed_up", "month"], "left")
        .groupBy("months_since_joining")
        .agg(
            F.sum("accounts").alias("members"),
            (F.zeroifnull(F.sum("sales")).cast("double") / F.sum("accounts")).alias(
                "member_sales"
            ),
            (F.sum(weighted_control_sales) / F.sum("accounts")).alias(
                "non_member_sales"
            ),
        )
    )
    member_sales = F.col("member_sales")
    non_member_sales = F.col("non_member_sales")
    # The unpartitioned window is safe because there is only one row per month.
    pre_period_totals = (
        F.sum(F.when(F.col("months_since_joining") < 0, sales_col)).over(
            Window.partitionBy()
        )
        for sales_col in (member_sales, non_member_sales)
    )
    effect = member_sales - non_member_sales * F.try_divide(*pre_period_totals)
    return comparison.withColumn("effect", effect).orderBy("months_since_joining")


def _accounts(shop: Shop) -> DataFrame:
    """Return each account's ``signed_up`` month and first ``joined`` month (null if never)."""
    by_customer = shop.customers.filter(all_not_null("id")).groupBy(
        F.col("id").alias("customer_id")
    )
    signups = by_customer.agg(
        F.trunc(F.min("created_on"), "month").alias("signed_up"),
        F.max("loyalty_program").alias("flag"),
    )
    enrolments_by_customer = shop.table("loyalty_joins").groupBy("customer_id")
    enrolments = enrolments_by_customer.agg(
        F.trunc(F.min("joined_on"), "month").alias("joined"),
        F.count("*").alias("enrolments"),
    )
    never_joined = (F.col("flag") == 0) & F.isnull("enrolments")
    accounts = join_aggregated(signups, enrolments, "customer_id").filter(
        all_not_null("joined") | never_joined
    )
    return accounts.filter(all_not_null("signed_up")).select(
        "customer_id", "signed_up", "joined"
    )


def _monthly_sales(shop: Shop) -> DataFrame:
    """Deduplicate orders and sum revenue by customer and month, bounding the rows per customer."""
    return (
        shop.orders.filter(all_not_null("id", "customer_id", "purchase_ts"))
        .groupBy("customer_id", "id")
        .agg(F.min("purchase_ts").alias("day"), F.max("usd_price").alias("price"))
        .groupBy("customer_id", F.trunc("day", "month").alias("month"))
        .agg(F.sum("price").alias("sales"))
    )
