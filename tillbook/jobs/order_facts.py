"""Build a denormalized fact table with one row per order, for dashboards and ad hoc analysis."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import days_between, period_start
from tillbook.functions.measures import is_refund
from tillbook.functions.predicates import all_not_null
from tillbook.functions.products import brand, clean_product_name
from tillbook.operators.ranking import max_row_per_key
from tillbook.operators.skew import (
    estimate_hot_keys,
    is_broadcastable,
    lookup,
    repartition_with_salt,
    spread_lookup,
)
from tillbook.session import run_in_parallel
from tillbook.sources.shop import Source, open_shop
from tillbook.storage.folders import Output, get_job_folder
from tillbook.storage.publish import materialize, publish

ACCOUNT_FACT_COLUMNS = ("loyalty_program", "marketing_channel", "country_code")
FACTS_SCHEMA = (
    "id bigint, customer_id bigint, purchase_ts date, product_id string, product_clean string, "
    "brand string, currency string, usd_price decimal(12,2), purchase_platform string, "
    "loyalty_program int, marketing_channel string, country_code string, region string, "
    "days_to_ship bigint, days_to_deliver bigint, is_refund bigint"
)


class _DeduplicationResult(NamedTuple):
    winners: DataFrame
    set_aside: DataFrame


def build_order_facts(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write one row per order with its status, account and region, and return the table.

    Each input is deduplicated by keeping the greatest row per key, comparing columns in order.
    ``order_facts`` is partitioned by ``purchase_month``. Rows with a null key and conflicting
    duplicates go to ``quarantine``; exact duplicates of a retained row are dropped.
    """
    shop = open_shop(spark, source).checked()
    job_folder = get_job_folder(spark, output, "build_order_facts")
    lookup_tables = ("order_status", "store_customers", "geo_lookup")
    status, customers, geo = run_in_parallel(
        spark,
        lambda name: _deduplicate_with_rejects(name, shop.table(name)),
        lookup_tables,
    )
    status_dates = status.winners.drop("purchase_ts").withColumnRenamed(
        "order_id", "id"
    )
    orders = _deduplicate_with_rejects("store_orders", shop.orders, status_dates)
    rejected_dfs = (result.set_aside for result in (orders, status, customers, geo))
    publish(reduce(DataFrame.union, rejected_dfs), job_folder / "quarantine")

    accounts = customers.winners.withColumnRenamed("id", "customer_id")
    facts = denormalize_orders(orders.winners, accounts, geo.winners, orders.winners)
    facts = facts.withColumn("purchase_month", period_start("purchase_ts", "month"))
    return publish(facts, job_folder / "order_facts", "purchase_month").drop(
        "purchase_month"
    )


def denormalize_orders(
    orders: DataFrame,
    accounts: DataFrame,
    regions: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Build fact rows from ``orders`` with status dates. Each input must have one row per key."""
    accounts_with_region = lookup(
        accounts, regions.withColumnRenamed("country", "country_code"), "country_code"
    )
    return spread_lookup(
        orders, accounts_with_region, "customer_id", sample_from=sample_from
    ).select(
        "id",
        "customer_id",
        "purchase_ts",
        "product_id",
        clean_product_name(),
        brand(),
        "currency",
        "usd_price",
        "purchase_platform",
        *ACCOUNT_FACT_COLUMNS,
        "region",
        days_between("purchase_ts", "ship_ts").alias("days_to_ship"),
        days_between("purchase_ts", "delivery_ts").alias("days_to_deliver"),
        is_refund(),
    )


def _deduplicate_with_rejects(
    table: str, df: DataFrame, lookup_df: DataFrame | None = None
) -> _DeduplicationResult:
    """Return the greatest row per key, joined to ``lookup_df``, and the rejects in one shuffle.

    Hot keys are salted, so their greatest rows are resolved across salt buckets before rejects
    are selected. There are few such keys.
    """
    columns = df.columns
    key = df.columns[0]
    row_struct = F.struct(*df.columns)
    hot_keys = {} if is_broadcastable(df) else estimate_hot_keys(df, key)
    is_hot_key = F.col(key).isin([value for value in hot_keys if value is not None])
    salted_window = Window.partitionBy(key, "piece").orderBy(*map(F.desc, columns[1:]))
    rank_flags = {
        "leads": F.row_number().over(salted_window) == 1,
        "lost": F.rank().over(salted_window) > 1,
    }
    ranked_df = (
        repartition_with_salt(df, key, hot_keys, "piece")
        .withColumns(rank_flags)
        .drop("piece")
    )
    if lookup_df is not None:
        ranked_df = lookup(ranked_df, lookup_df, key, sample_from=df)
    ranked_df = materialize(ranked_df)
    deduplicated_df = ranked_df.filter(all_not_null(key) & F.col("leads")).drop(
        *rank_flags
    )
    is_conflicting = F.col("lost")
    if hot_keys:
        hot_key_max_df = materialize(
            max_row_per_key(deduplicated_df.filter(is_hot_key), [key])
        )
        deduplicated_df = deduplicated_df.filter(~is_hot_key).union(hot_key_max_df)
        ranked_df = ranked_df.join(
            F.broadcast(hot_key_max_df.select(key, row_struct.alias("winner"))),
            key,
            "left",
        )
        is_conflicting |= row_struct != F.col("winner")
    rejected_df = ranked_df.filter(F.isnull(key) | is_conflicting).select(
        F.lit(table).alias("table_name"),
        F.when(F.isnull(key), "null key")
        .otherwise("lost to another row")
        .alias("reason"),
        F.to_json(row_struct, {"ignoreNullFields": "false"}).alias("record"),
    )
    return _DeduplicationResult(deduplicated_df, rejected_df)
