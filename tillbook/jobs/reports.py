"""Report jobs that run a set of analyses together and write each result under its name."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans import (
    acquisition,
    customers,
    fulfilment,
    loyalty,
    products,
    refunds,
    retention,
    sales,
)
from tillbook.session import run_in_parallel
from tillbook.sources.shop import Source, open_shop
from tillbook.storage.folders import Output, get_job_folder
from tillbook.storage.publish import publish

Analysis = Callable[[SparkSession, Source], DataFrame]


def index_by_name(*analyses: Analysis) -> dict[str, Analysis]:
    return {analysis.__name__: analysis for analysis in analyses}


BASIC_REPORTS = index_by_name(
    sales.order_date_range,
    sales.aov_for_currency,
    acquisition.customers_by_method,
    products.products_by_currency_platform,
    acquisition.countries_in_region,
    fulfilment.orders_by_ship_month,
    sales.aov_by_year,
    refunds.refund_flags_preview,
    products.brand_products,
    fulfilment.days_to_ship,
    refunds.refund_rate_by_brand,
    refunds.refund_sequence,
    refunds.nth_refund_customers,
)
SIGNUP_AND_REFUND_REPORTS = index_by_name(
    refunds.refund_date_range,
    products.product_catalog,
    products.aov_for_patterns,
    products.aov_for_products,
    loyalty.loyalty_member_count,
    acquisition.signups_by_method,
    fulfilment.slowest_shipments,
    loyalty.loyalty_share,
    products.platform_popularity,
    acquisition.signups_by_region,
    fulfilment.avg_days_to_ship,
    acquisition.acquisition_segment_count,
    refunds.refund_rate_by_brand,
    refunds.refunds_by_product,
    refunds.nth_refund_customers,
) | {"nth_refund_customers_2020": partial(refunds.nth_refund_customers, year=2020)}
TREND_REPORTS = index_by_name(
    sales.avg_quarterly_kpis,
    fulfilment.delivery_by_region,
    refunds.refunds_by_product,
    products.top_product_per_region,
    loyalty.loyalty_by_channel,
)
RANKING_REPORTS = index_by_name(
    refunds.refunds_by_month,
    sales.region_buyers_and_orders,
    fulfilment.delivery_by_platform,
    sales.top_regions_by_sales,
    acquisition.first_signup_by_channel,
    customers.top_customers_per_platform,
    products.top_brand_in_region,
    customers.top_customers_by_aov,
    customers.top_customer_products,
    acquisition.top_channels_per_platform,
)
RETENTION_REPORTS = index_by_name(
    products.top_product_excluding,
    customers.top_customers_per_region,
    fulfilment.delivery_by_country,
    sales.quarter_aov_by_region,
    retention.months_to_nth_purchase,
    retention.retention_rate,
    retention.latest_order_of_repeat_buyers,
)


def run_reports(
    spark: SparkSession, source: Source, output: Output, reports: Mapping[str, Analysis]
) -> DataFrame:
    """Write each report as Parquet to ``<output>/<name>`` and return the written row counts.

    The four source tables are validated before anything is written. A report is published under
    its final name only once it is complete, so an interrupted run is safe to restart.
    """
    shop = open_shop(spark, source).checked()
    job_folder = get_job_folder(spark, output, "reports")

    def publish_report(name: str) -> DataFrame:
        report_df = publish(reports[name](spark, shop), job_folder / name)
        return report_df.agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )

    return reduce(DataFrame.union, run_in_parallel(spark, publish_report, reports))


def run_basic_reports(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the basic reports on orders, shipping and refunds."""
    return run_reports(spark, source, output, BASIC_REPORTS)


def run_signup_and_refund_reports(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the reports on sign-ups, loyalty, shipping time and refunds."""
    return run_reports(spark, source, output, SIGNUP_AND_REFUND_REPORTS)


def run_trend_reports(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the reports on quarterly KPIs, delivery, products and loyalty."""
    return run_reports(spark, source, output, TREND_REPORTS)


def run_ranking_reports(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the regional totals and the rankings of customers, brands and channels."""
    return run_reports(spark, source, output, RANKING_REPORTS)


def run_retention_reports(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the reports on top customers, repeat purchases and retention."""
    return run_reports(spark, source, output, RETENTION_REPORTS)
