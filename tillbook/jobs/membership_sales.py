"""Sales by each customer's loyalty status at the time of purchase."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import period_start
from tillbook.functions.measures import priced_rows, revenue
from tillbook.functions.predicates import all_not_null
from tillbook.functions.ratios import ratio
from tillbook.jobs.customer_history import merge_customer_history
from tillbook.jobs.order_export import load_order_export
from tillbook.operators.ranking import max_row_per_key
from tillbook.operators.skew import join_aggregated
from tillbook.session import run_in_parallel
from tillbook.sources.schemas import WAREHOUSE_SNAPSHOT_DATE
from tillbook.sources.shop import Shop
from tillbook.storage.folders import Output, get_job_folder
from tillbook.storage.publish import publish
from tillbook.streaming.feeds import FeedFolder


def sales_by_membership(
    spark: SparkSession,
    source: FeedFolder,
    output: Output = None,
    *,
    warehouse_day: date | str = WAREHOUSE_SNAPSHOT_DATE,
) -> DataFrame:
    """Aggregate exported orders into monthly sales by loyalty status on the purchase date.

    Using the current status would attribute members' pre-enrolment purchases to the programme.
    The job refreshes the exported orders and the account history in separate folders, then writes
    the result to ``sales_by_membership``.

    The history has no changes up to ``warehouse_day``. No member had left the programme by then,
    so earlier purchases use the member's first date in ``loyalty_joins``. Members without a join
    date are treated as always enrolled, and those rows are flagged ``status_assumed``.
    """
    enrolments = Shop.from_folder(spark, source).table("loyalty_joins")
    job_folder = get_job_folder(spark, output, "sales_by_membership")
    orders, history = run_in_parallel(
        spark,
        lambda step: step(spark, source, (job_folder / step.__name__).path, batches=1),
        (load_order_export, merge_customer_history),
    )
    dated_orders = orders.filter(all_not_null("purchase_ts")).withColumnRenamed(
        "purchase_ts", "day"
    )
    daily_sales = dated_orders.groupBy("customer_id", "day").agg(
        F.count("*").alias("orders"),
        revenue().alias("sales"),
        priced_rows().alias("priced"),
    )
    join_dates = enrolments.groupBy("customer_id").agg(
        F.min("joined_on").alias("joined_on")
    )
    day = F.col("day")
    loyalty_flag = F.col("loyalty_program")
    is_early_member = loyalty_flag.eqNullSafe(1) & (
        day <= F.lit(warehouse_day).cast("date")
    )
    status_columns = {
        "loyalty_program": F.when(
            is_early_member & (day < F.col("joined_on")), 0
        ).otherwise(loyalty_flag),
        "status_assumed": is_early_member & F.isnull("joined_on"),
    }
    monthly_sales = (
        join_aggregated(
            with_account_value_as_of(daily_sales, history, "loyalty_program"),
            join_dates,
            "customer_id",
        )
        .withColumns(status_columns)
        .groupBy(period_start("day", "month").alias("period"), *status_columns)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("sales").cast("double").alias("total_sales"),
            ratio(F.sum("sales"), F.sum("priced"), 2).alias("aov"),
        )
    )
    return publish(monthly_sales, job_folder / "sales_by_membership")


def with_account_value_as_of(
    df: DataFrame, history: DataFrame, column: str
) -> DataFrame:
    """Add the value of ``column`` as of the end of each row's ``day``; null if no account exists.

    ``df`` has one row per ``customer_id`` and ``day``, and the history is reduced to the same
    grain. This bounds each window partition by the number of days and avoids a join fan-out.
    """
    version_starts = history.select(
        "customer_id", F.col("valid_from").alias("moment"), column
    )
    version_ends = history.select(
        "customer_id", F.col("valid_to").alias("moment")
    ).filter(all_not_null("moment"))
    # On a timestamp tie, a version start takes precedence because the end's null sorts lowest.
    changes = version_starts.unionByName(version_ends, allowMissingColumns=True)
    changes = changes.withColumn("day", F.col("moment").cast("date"))
    latest_per_day = max_row_per_key(changes, ["customer_id", "day"], ["moment"])
    daily_states = latest_per_day.select(
        "customer_id", "day", F.struct(column).alias("_state")
    )

    customer_window = Window.partitionBy("customer_id").orderBy("day")
    return (
        df.unionByName(daily_states, allowMissingColumns=True)
        .withColumn(
            column, F.last("_state", ignorenulls=True).over(customer_window)[column]
        )
        .filter(F.isnull("_state"))
        .drop("_state")
    )
