"""Predict order delivery time in days."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import days_between
from tillbook.functions.predicates import all_not_null
from tillbook.models.features import ORDER_CATEGORIES, order_examples
from tillbook.models.training import LinearModel, report_quality
from tillbook.sources.shop import Source, open_shop
from tillbook.storage.folders import Output, get_job_folder
from tillbook.storage.publish import materialize, publish

MODEL = LinearModel("log_days", ORDER_CATEGORIES, ["log_price"], shrinkage=5)


def delivery_days_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cutoff: date | str = "2023-01-01",
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict delivery days for orders on or after it.

    The regression target is log-transformed, so the model predicts the typical delivery time and
    is robust to outliers such as dates that are off by a year. The job writes ``model``,
    ``predictions`` and a ``quality`` report that compares them with a historical median baseline.
    """
    job_folder = get_job_folder(spark, output, "delivery_days_model")
    orders = order_examples(
        open_shop(spark, source), F.min("delivery_ts").alias("delivery_ts")
    )
    delivery_days = days_between("purchase_ts", "delivery_ts")
    actual = F.when(delivery_days >= 0, delivery_days).alias("actual_days")
    examples = materialize(orders.select("id", "purchase_ts", actual, *MODEL.features))

    is_train = F.col("purchase_ts") < F.lit(cutoff).cast("date")
    train_df = examples.filter(is_train & all_not_null("actual_days"))
    regression = LinearRegression(solver="l-bfgs")
    model, fit_metrics = MODEL.fit(
        regression, train_df.withColumn("log_days", F.log1p("actual_days")), job_folder
    )

    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_days")
    scored_df = model.transform(examples.filter(~is_train)).select(
        "id", "actual_days", predicted
    )
    predictions = publish(scored_df, job_folder / "predictions")
    report_quality(
        job_folder, _compute_error_metrics(predictions, train_df) | fit_metrics
    )
    return predictions


def _compute_error_metrics(predictions: DataFrame, train_df: DataFrame) -> dict:
    median_days = train_df.agg(F.median("actual_days")).first()[0]
    metrics = predictions.agg(
        F.count("*").alias("rows"),
        F.count("actual_days").alias("delivered"),
        F.avg(F.abs(F.col("actual_days") - F.col("predicted_days"))).alias(
            "mean_error"
        ),
        F.avg(F.abs(F.col("actual_days") - F.lit(median_days))).alias(
            "mean_error_of_past_median"
        ),
    )
    return metrics.first().asDict()
