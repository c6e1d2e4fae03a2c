"""Estimate the loyalty programme's incremental effect, adjusting for selection bias."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import days_between
from tillbook.functions.predicates import all_not_null
from tillbook.models.features import located_account_features
from tillbook.sources.schemas import WAREHOUSE_SNAPSHOT_DATE
from tillbook.sources.shop import Shop, Source, open_shop

OUTCOMES = (
    "first_year_revenue",
    "first_year_orders",
    "second_year_revenue",
    "second_year_active",
)
# Pre-treatment covariates: fixed at sign-up, so they cannot be affected by membership.
MATCHING_COLUMNS = (
    "signup_quarter",
    "marketing_channel",
    "account_creation_method",
    "region",
)

_ESTIMATE_KEY = ("population", "outcome")
_DAYS_PER_YEAR = 365
_Z_SCORE_95 = 1.96


def loyalty_effect_estimate(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date | str = WAREHOUSE_SNAPSHOT_DATE,
    household_orders: int = 100,
) -> DataFrame:
    """Estimate the loyalty programme's effect on a member's revenue, orders and retention.

    Accounts are observed for two years from sign-up and included only if that period has ended by
    ``as_of``. Each member is matched to non-members with the same sign-up quarter, region, channel
    and account creation method. ``effect`` is the mean matched difference, with a 95% confidence
    interval; ``raw_difference`` is the unadjusted difference in means.

    Rows where ``population`` is ``all`` cover every account. A few shared and reseller accounts can
    greatly widen those intervals, so the ``households`` rows repeat the estimate excluding accounts
    with more than ``household_orders`` orders. That filter conditions on an outcome, so treat those
    rows as a sensitivity check only. Both estimates are causal only if there are no unobserved
    confounders of membership and purchasing.
    """
    is_household = F.col("orders") <= household_orders
    populations = F.array_compact(
        F.array(F.lit("all"), F.when(is_household, "households"))
    )
    outcomes = (
        _compute_account_outcomes(open_shop(spark, source), F.lit(as_of).cast("date"))
        .withColumn("population", F.explode(populations))
        .unpivot(
            ["population", *MATCHING_COLUMNS, "is_member"],
            list(OUTCOMES),
            "outcome",
            "value",
        )
    )
    strata = outcomes.groupBy(*_ESTIMATE_KEY, *MATCHING_COLUMNS).agg(
        _moments(F.col("is_member")).alias("inside"),
        _moments(~F.col("is_member")).alias("outside"),
    )
    strata = strata.withColumn(
        "noise", _variance_of_mean("inside") + _variance_of_mean("outside")
    )

    is_matched = (F.col("inside.n") > 0) & (F.col("outside.n") > 0)
    weight = F.when(is_matched, F.col("inside.n")).otherwise(0)
    difference = F.col("inside.mean") - F.col("outside.mean")
    estimates = strata.groupBy(*_ESTIMATE_KEY).agg(
        F.sum("inside.n").alias("members"),
        F.sum(weight).alias("matched_members"),
        F.sum("outside.n").alias("non_members"),
        _pooled_mean("inside").alias("member_mean"),
        (_pooled_mean("inside") - _pooled_mean("outside")).alias("raw_difference"),
        F.try_divide(F.sum(weight * difference), F.sum(weight)).alias("effect"),
        F.try_divide(F.sqrt(F.sum(weight**2 * F.col("noise"))), F.sum(weight)).alias(
            "std_error"
        ),
    )
    margin = _Z_SCORE_95 * F.col("std_error")
    bounds = {
        "effect_low": F.col("effect") - margin,
        "effect_high": F.col("effect") + margin,
    }
    return estimates.withColumns(bounds).orderBy(*_ESTIMATE_KEY)


def _compute_account_outcomes(shop: Shop, as_of: Column) -> DataFrame:
    """Compute outcomes for accounts with known membership status and two full years of history."""
    orders = shop.orders.filter(all_not_null("id", "customer_id", "purchase_ts"))
    # Pre-aggregate to one row per customer and day to limit join skew from high-volume accounts.
    daily_totals = (
        orders.groupBy("customer_id", "id")
        .agg(F.min("purchase_ts").alias("day"), F.max("usd_price").alias("price"))
        .groupBy("customer_id", "day")
        .agg(F.count("*").alias("orders"), F.sum("price").alias("sales"))
    )
    accounts = (
        located_account_features(shop)
        .filter(all_not_null("loyalty_program"))
        .filter(days_between("created_on", as_of) >= 2 * _DAYS_PER_YEAR - 1)
        .withColumn("signup_quarter", F.trunc("created_on", "quarter"))
        .withColumn("is_member", F.col("loyalty_program") == 1)
    )
    account_year = F.floor(days_between("created_on", "day") / _DAYS_PER_YEAR) + 1

    def sum_for_years(metric: str, *years: int) -> Column:
        return F.zeroifnull(
            F.sum(F.when(account_year.isin(*years), F.col(metric)))
        ).cast("double")

    return (
        accounts.join(daily_totals, "customer_id", "left")
        .groupBy("customer_id", "is_member", *MATCHING_COLUMNS)
        .agg(
            sum_for_years("orders", 1, 2).alias("orders"),
            sum_for_years("sales", 1).alias("first_year_revenue"),
            sum_for_years("orders", 1).alias("first_year_orders"),
            sum_for_years("sales", 2).alias("second_year_revenue"),
            F.signum(sum_for_years("orders", 2)).alias("second_year_active"),
        )
    )


def _moments(condition: Column) -> Column:
    value = F.when(condition, F.col("value"))
    return F.struct(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.var_samp(value).alias("variance"),
    )


def _variance_of_mean(group: str) -> Column:
    """Return the variance of a group's mean, using the pooled variance for groups of size one."""
    n = F.col(f"{group}.n")
    variance = F.col(f"{group}.variance")
    dof = F.greatest(n - 1, F.lit(0))
    outcome_window = Window.partitionBy(*_ESTIMATE_KEY)
    pooled_variance = F.try_divide(
        F.sum(variance * dof).over(outcome_window), F.sum(dof).over(outcome_window)
    )
    return F.try_divide(F.coalesce(variance, pooled_variance), n)


def _pooled_mean(group: str) -> Column:
    return F.try_divide(
        F.sum(F.col(f"{group}.n") * F.col(f"{group}.mean")), F.sum(f"{group}.n")
    )
