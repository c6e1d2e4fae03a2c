"""Predict which of a year's buyers will purchase again the following year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import days_between
from tillbook.functions.measures import revenue
from tillbook.functions.predicates import all_not_null
from tillbook.models.features import ACCOUNT_CATEGORIES, account_features
from tillbook.models.training import LinearModel
from tillbook.operators.skew import join_aggregated
from tillbook.sources.shop import Source, open_shop
from tillbook.storage.folders import Output, get_job_folder
from tillbook.storage.publish import materialize

MODEL = LinearModel(
    "bought_again",
    ACCOUNT_CATEGORIES,
    [
        "log_orders",
        "log_orders_year_before",
        "log_sales",
        "idle_share",
        "active_share",
        "is_new",
    ],
    shrinkage=2,
)


def repeat_purchase_model(
    spark: SparkSession, source: Source, output: Output = None, *, base_year: int = 2022
) -> DataFrame:
    """Predict the probability that each buyer in ``base_year`` purchases again the next year.

    Fits a logistic regression on recency, frequency and monetary value (RFM) and account features.
    It is trained on buyers from all earlier years, whose labels are fully observed by the end of
    ``base_year``. The job writes ``model``, ``predictions`` and a ``quality`` report.
    """
    shop = open_shop(spark, source)
    job_folder = get_job_folder(spark, output, "repeat_purchase_model")
    buyers = join_aggregated(
        _build_buyer_year_features(shop.orders), account_features(shop), "customer_id"
    )
    examples = materialize(
        buyers.select("customer_id", "year", MODEL.label, *MODEL.features)
    )
    train_df = examples.filter(F.col("year") < base_year)
    scoring_df = examples.filter(F.col("year") == base_year)
    return MODEL.classify(
        train_df,
        scoring_df,
        job_folder,
        key="customer_id",
        probability="return_probability",
    )


def _build_buyer_year_features(orders: DataFrame) -> DataFrame:
    """Build features per buyer and year. To avoid leakage, only the label uses later data."""
    yearly_totals = (
        orders.filter(all_not_null("customer_id", "purchase_ts"))
        .groupBy("customer_id", F.year("purchase_ts").alias("year"))
        .agg(
            F.count("*").alias("orders"),
            revenue().alias("sales"),
            F.min("purchase_ts").alias("first"),
            F.max("purchase_ts").alias("last"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("year")
    prior_year_orders = F.sum("orders").over(customer_window.rangeBetween(-1, -1))
    year_end = F.make_date("year", F.lit(12), F.lit(31))
    return yearly_totals.withColumns(
        {
            "bought_again": F.count("*").over(customer_window.rangeBetween(1, 1)),
            "log_orders": F.log("orders"),
            "log_orders_year_before": F.log1p(F.zeroifnull(prior_year_orders)),
            "log_sales": F.log1p(F.greatest("sales", F.lit(0))),
            "idle_share": days_between("last", year_end) / 365,
            "active_share": days_between("first", "last") / 365,
            "is_new": (F.row_number().over(customer_window) == 1).cast("double"),
        }
    )
