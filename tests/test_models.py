"""Tests for model accuracy on the holdout year, data leakage and edge-case inputs."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.messy_shop import generate_messy_tables
from tests.support import (
    to_multiset,
    day,
    read_json,
    rows,
    run_sql,
    run_concurrently,
    write_shop,
)
from tillbook import catalog
from tillbook.models.forecast import sales_forecast
from tillbook.models.joining_effect import loyalty_joining_effect
from tillbook.models.loyalty_effect import loyalty_effect_estimate
from tillbook.models.segments import customer_segments

MODELS = {
    name: job
    for name, job in catalog.discover_commands("models").items()
    if catalog.writes_tables(job)
}
ORDERS_SQL = "(SELECT id, min(purchase_ts) AS day FROM store_orders WHERE id IS NOT NULL GROUP BY id)"
HOLDOUT_SQL = f"""
    {ORDERS_SQL} LEFT JOIN order_status ON order_id = id WHERE year(day) >= 2023 GROUP BY id, day
"""
PURCHASE_HISTORY_SQL = """
    SELECT DISTINCT customer_id, product_id FROM store_orders
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND year(purchase_ts) < 2023
"""


def make_tables_with_altered_holdout() -> dict[str, list[dict]]:
    """Build the messy shop tables with altered outcomes and extra orders in the 2023 holdout."""
    tables = generate_messy_tables()
    dated_orders = [order for order in tables["store_orders"] if order["purchase_ts"]]
    train_ids = {
        order["id"] for order in dated_orders if order["purchase_ts"].year < 2023
    }
    outcome = {"refund_ts": "2024-03-01", "delivery_ts": "2024-02-01"}
    tables["order_status"] = [
        row if row["order_id"] in train_ids else {**row, **outcome}
        for row in tables["order_status"]
    ]
    new_ids = range(-1, -1 - len(dated_orders), -1)
    for ids in (new_ids, [None] * len(dated_orders)):
        tables["store_orders"] += [
            {**row, "id": order_id, "purchase_ts": "2023-06-01"}
            for order_id, row in zip(ids, dated_orders, strict=True)
        ]
    tables["order_status"] += [
        {"order_id": order_id, **outcome} for order_id in new_ids
    ]
    return tables


@pytest.fixture(scope="module")
def shops(data_dir, messy_shop, empty_shop, tmp_path_factory):
    altered = write_shop(
        tmp_path_factory.mktemp("altered"), **make_tables_with_altered_holdout()
    )
    first_order = {"id": 1, "customer_id": 1, "purchase_ts": "2023-01-01"}
    new = write_shop(tmp_path_factory.mktemp("new"), store_orders=[first_order])
    sample = data_dir / "sf0.1"
    return dict(
        sample=sample, messy=messy_shop, altered=altered, new=new, empty=empty_shop
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def result(spark, shops, output):
    def run_model(case):
        name, shop = case
        return MODELS[name](spark, shops[shop], output / shop / name).toArrow()

    futures = run_concurrently(
        [(name, shop) for shop in shops for name in MODELS], run_model
    )
    return lambda name, shop="sample": futures[name, shop].result()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    concordant_pairs = (
        scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * negatives)


@pytest.mark.parametrize(
    ("name", "label", "score", "least_area", "calibration"),
    [
        ("repeat_purchase_model", "bought_again", "return_probability", 0.70, 0.04),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    result, output, name, label, score, least_area, calibration
):
    predictions_df = result(name).to_pandas()
    auc = area_under_roc(predictions_df[label], predictions_df[score])
    assert auc >= least_area
    assert predictions_df[score].mean() == pytest.approx(
        predictions_df[label].mean(), abs=calibration
    )
    report = read_json(output / "sample" / name / "quality.json")
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert (output / "sample" / name / "model" / "stages").is_dir()


def test_recommender_trains_until_log_likelihood_converges(result, output):
    report = read_json(output / "sample" / "next_product_suggestions" / "quality.json")
    *earlier_gains, last_gain = np.diff(report["log_likelihoods"])
    assert last_gain < 0.001 <= min(earlier_gains)


def test_delivery_predictions_beat_median_baseline(result, output):
    df = result("delivery_days_model").to_pandas()
    mae = (df.actual_days - df.predicted_days).abs().mean()
    report = read_json(output / "sample" / "delivery_days_model" / "quality.json")
    assert report["mean_error"] == pytest.approx(mae)
    assert mae <= 0.75 * (df.actual_days - df.actual_days.median()).abs().mean()


def test_forecast_holdout_error_is_within_tolerance(result):
    df = result("sales_forecast").to_pandas()
    for measure in ("orders", "sales"):
        actual = df[f"actual_{measure}"]
        forecast = df[f"forecast_{measure}"]
        assert (actual - forecast).abs().sum() <= 0.06 * actual.sum()


def test_forecast_extrapolates_exact_trend_and_seasonality(spark, make_shop):
    order_dates = [
        f"{year}-{month:02}-10"
        for year, monthly_orders in ((2020, 1), (2021, 2), (2022, 4))
        for month in range(1, 13)
        for _ in range(monthly_orders * (3 if month == 12 else 1))
    ]
    orders = [
        {"id": n, "purchase_ts": order_date, "usd_price": 10}
        for n, order_date in enumerate(order_dates)
    ]
    forecast_df = (
        sales_forecast(spark, make_shop(store_orders=orders))
        .orderBy("month")
        .toPandas()
    )
    assert list(forecast_df.forecast_orders) == pytest.approx([8] * 11 + [24])
    assert list(forecast_df.forecast_sales) == pytest.approx([80] * 11 + [240])


@pytest.mark.parametrize("shop", ["sample", "messy"])
def test_suggestions_are_distinct_known_and_not_already_purchased(result, shops, shop):
    suggestions_df = result("next_product_suggestions", shop).to_pandas()
    suggested_pairs = set(
        zip(suggestions_df.customer_id, suggestions_df.product_id, strict=True)
    )
    history = set(run_sql(shops[shop], PURCHASE_HISTORY_SQL).rows)
    assert len(suggested_pairs) == len(suggestions_df)
    assert not suggested_pairs & history
    assert set(suggestions_df.product_id) <= {product for _, product in history}


def test_suggestions_beat_popularity_baseline(result, shops, output):
    history_df = pd.DataFrame(
        run_sql(shops["sample"], PURCHASE_HISTORY_SQL).rows,
        columns=["buyer", "product"],
    )
    holdout_pairs = set(
        run_sql(shops["sample"], PURCHASE_HISTORY_SQL.replace("< 2023", ">= 2023")).rows
    )
    buyer_counts = history_df["product"].value_counts()
    ranked_products = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = 0
    for buyer, purchased in history_df.groupby("buyer")["product"].agg(set).items():
        suggested = [
            product
            for product in ranked_products[: len(purchased) + 5]
            if product not in purchased
        ][:5]
        baseline_hits += any((buyer, product) in holdout_pairs for product in suggested)

    suggestions_df = result("next_product_suggestions").to_pandas()
    hit_pairs = holdout_pairs.intersection(
        zip(suggestions_df.customer_id, suggestions_df.product_id, strict=True)
    )
    hits = len({buyer for buyer, _ in hit_pairs})
    report = read_json(output / "sample" / "next_product_suggestions" / "quality.json")
    assert (report["hits"], report["hits_of_most_bought"]) == (hits, baseline_hits)
    assert hits >= 1.3 * baseline_hits


@pytest.mark.parametrize("shop", ["sample", "messy"])
def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    result, output, shop
):
    df = result("customer_segments", shop).to_pandas()
    features = [
        df.recency_days,
        np.log1p(df.order_count),
        np.log1p(df.total_sales.clip(0)),
    ]
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features]
    )
    centroids = np.array(
        [points[df.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == df.segment).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(df)), df.segment].sum()
        <= 0.35 * (points**2).sum()
    )
    saved_model = read_json(output / shop / "customer_segments" / "model.json")
    assert [segment["size"] for segment in saved_model["segments"]] == list(
        np.bincount(df.segment)
    )


@pytest.mark.parametrize("distinct_points", [3, 5])
def test_outliers_get_separate_segments_from_dominant_cluster(
    spark, make_shop, distinct_points
):
    prices = [1] * 500 + [10**power for power in range(1, distinct_points)]
    orders = [
        {"id": n, "customer_id": n, "purchase_ts": "2021-01-01", "usd_price": price}
        for n, price in enumerate(prices)
    ]
    segments_df = customer_segments(spark, make_shop(store_orders=orders))
    expected = [(10.0**power, power) for power in range(distinct_points)]
    assert to_multiset(
        segments_df.select("total_sales", "segment").distinct()
    ) == to_multiset(expected)


class TestLoyaltyEffect:
    def test_recovers_known_effect_despite_confounder(self, spark, make_shop):
        """Email customers join more often and spend 200 more; the true effect of joining is 30."""
        rng = random.Random(8)
        signup_date = day("2020-01-01")
        accounts, orders = [], []
        for customer_id in range(1, 2_001):
            is_email = rng.random() < 0.5
            is_member = int(rng.random() < (0.8 if is_email else 0.2))
            channel = "email" if is_email else "direct"
            accounts.append(
                {
                    "id": customer_id,
                    "loyalty_program": is_member,
                    "created_on": signup_date,
                    "marketing_channel": channel,
                }
            )
            price = round(100 + 200 * is_email + 30 * is_member + rng.gauss(0, 20), 2)
            order_date = signup_date + timedelta(rng.randrange(365))
            orders.append(
                {
                    "id": customer_id,
                    "customer_id": customer_id,
                    "purchase_ts": order_date,
                    "usd_price": price,
                }
            )
        outlier_order = {
            "customer_id": 1,
            "purchase_ts": signup_date,
            "usd_price": 5_000,
        }
        orders += [{"id": -n, **outlier_order} for n in range(1, 200)]

        shop = make_shop(store_orders=orders * 2, store_customers=accounts)
        estimates = {
            row[:2]: row for row in loyalty_effect_estimate(spark, shop).collect()
        }
        revenue = estimates["households", "first_year_revenue"]
        assert revenue.raw_difference > 120
        assert revenue.effect_low < 30 < revenue.effect_high
        # Noise stddev is 20, with groups of 800 and 200 in two channels weighted 0.8 and 0.2.
        expected_std_error = 20 * np.sqrt((0.8**2 + 0.2**2) * (1 / 800 + 1 / 200))
        assert revenue.std_error == pytest.approx(expected_std_error, rel=0.05)

        spend_by_customer = pd.DataFrame(orders).groupby("customer_id").usd_price.sum()
        for population, included_accounts in (
            ("all", accounts),
            ("households", accounts[1:]),
        ):
            customers_df = pd.DataFrame(included_accounts).join(
                spend_by_customer, on="id"
            )
            groups = customers_df.groupby(
                ["loyalty_program", "marketing_channel"]
            ).usd_price
            expected_effect = np.average(
                groups.mean()[1] - groups.mean()[0], weights=groups.size()[1]
            )
            estimate = estimates[population, "first_year_revenue"]
            assert estimate.effect == pytest.approx(expected_effect)
            assert estimate.members + estimate.non_members == len(included_accounts)
        assert estimates["households", "first_year_orders"].effect == 0
        assert estimates["all", "second_year_active"].effect == 0

    def test_future_dated_order_does_not_make_recent_accounts_eligible(
        self, spark, make_shop
    ):
        signup_dates = ["2022-01-01", "2022-01-01", "2022-01-02", "2022-01-02"]
        shop = make_shop(
            store_orders=[{"id": 1, "customer_id": 9, "purchase_ts": "2024-12-20"}],
            store_customers=[
                {"id": n, "created_on": signup_date, "loyalty_program": n % 2}
                for n, signup_date in enumerate(signup_dates)
            ],
        )

        def get_group_sizes(**kwargs):
            estimates_df = loyalty_effect_estimate(spark, shop, **kwargs)
            return set(rows(estimates_df.select("members", "non_members")))

        assert get_group_sizes() == {(1, 1)}
        assert get_group_sizes(as_of="2024-01-01") == {(2, 2)}

    def test_handles_messy_and_empty_tables(self, spark, messy_shop, empty_shop):
        assert len(loyalty_effect_estimate(spark, messy_shop).collect()) == 8
        assert loyalty_effect_estimate(spark, empty_shop).collect() == []


class TestJoiningEffect:
    def test_controls_for_seasonality_and_baseline_difference(self, spark, make_shop):
        """Account 1 spends three times the mean of accounts 2 and 3, plus 5 after joining."""
        monthly_spend = {
            1: [30, 60, 195, 125, 155],
            2: [20, 40, 60, 80, 100],
            4: [999] * 5,
            5: [999] * 5,
        }
        orders = [
            {
                "id": n,
                "customer_id": customer_id,
                "purchase_ts": f"2021-0{n}-20",
                "usd_price": price,
            }
            for customer_id, prices in monthly_spend.items()
            for n, price in enumerate(prices, 2)
        ]
        # Member 4 has no enrollment date, and member 5 enrolled too soon after signup.
        enrollments = [
            (1, "2021-04-30"),
            (1, "2021-08-01"),
            (4, None),
            (5, "2021-03-31"),
        ]
        shop = make_shop(
            store_orders=orders * 2,
            store_customers=[
                {
                    "id": n,
                    "created_on": "2021-01-15",
                    "loyalty_program": int(n not in (2, 3)),
                }
                for n in range(1, 6)
            ],
            loyalty_joins=[
                {"customer_id": n, "joined_on": joined_on}
                for n, joined_on in enrollments
            ],
        )
        assert rows(loyalty_joining_effect(spark, shop, months=2)) == [
            (-2, 1, 30, 10, 0),
            (-1, 1, 60, 20, 0),
            (0, 1, 195, 30, 105),
            (1, 1, 125, 40, 5),
            (2, 1, 155, 50, 5),
        ]
        assert loyalty_joining_effect(
            spark, shop, months=2, as_of="2021-06-29"
        ).isEmpty()

    def test_empty_shop_returns_no_rows(self, spark, empty_shop):
        assert loyalty_joining_effect(spark, empty_shop).isEmpty()
