"""Forecast next year's monthly orders and revenue per region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import order_count, revenue
from tillbook.models.training import report_quality
from tillbook.plans import joins
from tillbook.sources.shop import Shop, Source, open_shop
from tillbook.storage.folders import Output, get_job_folder
from tillbook.storage.publish import materialize, publish

_MEASURES = ("orders", "sales")


def sales_forecast(
    spark: SparkSession, source: Source, output: Output = None, *, year: int = 2023
) -> DataFrame:
    """Forecast each region's monthly orders and revenue for ``year`` from prior years.

    The forecast is the product of the region's prior-year monthly average, the year-over-year
    growth factor and the month's seasonal index. Growth and seasonality are medians computed on all
    regions combined: small regions are too noisy to estimate separately, and one outlier year
    should not distort them. The job writes ``forecast``, which includes actuals to date, and a
    ``quality`` report.
    """
    job_folder = get_job_folder(spark, output, "sales_forecast")
    monthly_metrics = materialize(_monthly_metrics(open_shop(spark, source), year))
    predictions = _extrapolate(monthly_metrics.filter(F.col("year") < year), year)
    actuals = monthly_metrics.filter(F.col("year") == year).withColumnRenamed(
        "value", "actual"
    )
    pivot_exprs = [
        F.sum(F.when(F.col("measure") == measure, F.col(kind))).alias(
            f"{kind}_{measure}"
        )
        for kind in ("actual", "forecast")
        for measure in _MEASURES
    ]
    forecast_vs_actual = (
        predictions.unionByName(actuals, allowMissingColumns=True)
        .groupBy("region", F.make_date(F.lit(year), "month", F.lit(1)).alias("month"))
        .agg(*pivot_exprs)
        .filter(F.isnotnull("forecast_orders"))
        .fillna(0, ["actual_orders", "actual_sales"])
        .withColumn("actual_orders", F.col("actual_orders").cast("long"))
    )
    forecast = publish(forecast_vs_actual, job_folder / "forecast")
    report_quality(job_folder, _compute_wape(forecast))
    return forecast


def _monthly_metrics(shop: Shop, end_year: int) -> DataFrame:
    """Aggregate orders to one ``value`` per region, year, calendar month and ``measure``."""
    orders = shop.orders.filter(
        F.col("purchase_ts") <= F.lit(f"{end_year:04}-12-31").cast("date")
    )
    return (
        joins.with_region(shop, orders)
        .withColumns({"year": F.year("purchase_ts"), "month": F.month("purchase_ts")})
        .groupBy("region", "year", "month")
        .agg(
            order_count().cast("double").alias("orders"),
            revenue(joins.matches()).cast("double").alias("sales"),
        )
        .unpivot(["region", "year", "month"], list(_MEASURES), "measure", "value")
    )


def _extrapolate(history: DataFrame, year: int) -> DataFrame:
    yoy_window = (
        Window.partitionBy("measure", "month").orderBy("year").rangeBetween(-1, -1)
    )
    year_window = Window.partitionBy("measure", "year")
    is_prior_year = F.col("year") == year - 1
    monthly_totals = (
        history.groupBy("measure", "year", "month")
        .agg(F.sum("value").alias("value"))
        .filter(F.col("value") > 0)
        .withColumn("season", F.col("value") / F.avg("value").over(year_window))
        .withColumn("growth", F.col("value") / F.sum("value").over(yoy_window))
    )
    seasonality = monthly_totals.groupBy("measure", "month").agg(
        F.median("season").alias("season")
    )
    trends = monthly_totals.groupBy("measure").agg(
        F.median("growth").alias("growth"),
        F.count_if(is_prior_year).alias("trading_months"),
    )
    level = F.try_divide("last_year", "trading_months")
    forecast = (
        level * F.coalesce("growth", F.lit(1.0)) * F.coalesce("season", F.lit(1.0))
    )
    # Safe to broadcast at any input size: at most 2 trend rows and 24 seasonality rows.
    return (
        history.groupBy("region", "measure")
        .agg(F.sum(F.when(is_prior_year, F.col("value"))).alias("last_year"))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(F.broadcast(trends), "measure", "left")
        .join(F.broadcast(seasonality), ["measure", "month"], "left")
        .select(
            "region",
            "month",
            "measure",
            F.greatest(forecast, F.lit(0.0)).alias("forecast"),
        )
    )


def _compute_wape(forecast: DataFrame) -> dict:
    """Compute WAPE for each measure: total absolute error divided by the actual total."""
    wape_exprs = [
        F.try_divide(
            F.sum(F.abs(F.col(f"forecast_{measure}") - F.col(f"actual_{measure}"))),
            F.sum(f"actual_{measure}"),
        ).alias(f"relative_error_of_{measure}")
        for measure in _MEASURES
    ]
    return forecast.agg(*wape_exprs).first().asDict()
