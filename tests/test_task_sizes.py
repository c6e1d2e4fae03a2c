"""Tests that tasks stay small as tables grow, even with few shuffle partitions configured."""

import pytest

from tests.support import (
    make_large_scale_session,
    assert_matches_sql,
    collect_stage_metrics,
    write_shop,
)
from tillbook import catalog
from tillbook.operators.skew import DEFAULT_HOT_KEY_ROWS

ORDERS, BUYERS = 12_000, 3_000


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a skewed dataset in which one account has 10% of the orders."""
    orders = [
        {
            "id": order_id,
            "customer_id": order_id // 4 if order_id % 10 else 0,
            "purchase_ts": f"{2020 + order_id % 4}-03-01",
            "product_id": f"p{order_id % 8}",
            "product_name": f"product {order_id % 8}",
            "usd_price": order_id % 7,
        }
        for order_id in range(ORDERS)
    ]
    return write_shop(
        tmp_path_factory.mktemp("busy"),
        store_orders=orders,
        order_status=[
            {"order_id": n, "delivery_ts": "2023-03-05"} for n in range(ORDERS)
        ],
        store_customers=[{"id": n, "country_code": "JP"} for n in range(0, BUYERS, 6)],
        geo_lookup=[{"country": "JP", "region": "APAC"}],
    )


@pytest.fixture
def narrow(spark, shop):
    """Return a session with two shuffle partitions and a task size of 1/16 of the status table."""
    session = make_large_scale_session(spark, DEFAULT_HOT_KEY_ROWS)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    task_bytes = (shop / "order_status.parquet").stat().st_size // 16
    session.conf.set("spark.tillbook.taskBytes", str(task_bytes))
    return session


def collect_job_stages(session, name, shop):
    def run():
        assert_matches_sql(catalog.discover_commands()[name](session, shop), name, shop)

    return collect_stage_metrics(session, run)


def max_avg_rows_per_task(stages):
    """Return the highest per-stage average of shuffle records read per task."""
    return max(
        stage.shuffleReadRecords() / stage.numCompleteTasks() for stage in stages
    )


def test_customer_summary_runs_in_small_tasks(narrow, shop):
    assert (
        max_avg_rows_per_task(collect_job_stages(narrow, "customer_summary", shop))
        < ORDERS / 5
    )


def test_delivery_by_country_runs_in_small_tasks(narrow, shop):
    assert (
        max_avg_rows_per_task(collect_job_stages(narrow, "delivery_by_country", shop))
        < ORDERS / 5
    )


def test_delivery_training_data_is_built_in_small_tasks(narrow, shop):
    stages = collect_stage_metrics(
        narrow, lambda: catalog.discover_commands()["delivery_days_model"](narrow, shop)
    )
    assert max_avg_rows_per_task(stages) < ORDERS / 5


def test_latest_order_selection_runs_in_small_tasks(narrow, shop):
    stages = collect_job_stages(narrow, "latest_order_of_repeat_buyers", shop)
    assert max_avg_rows_per_task(stages) < BUYERS / 3


def test_identical_product_sets_are_deduplicated_for_training(narrow, shop):
    def run_suggestions():
        suggestions = catalog.discover_commands()["next_product_suggestions"](
            narrow, shop, k=2, tastes=2
        )
        # The hot-key account already bought all but one of the products sold before the cutoff.
        assert suggestions.count() == 2 * (BUYERS - 1) + 1

    assert (
        sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(narrow, run_suggestions)
        )
        < 4 * ORDERS
    )


def test_order_facts_and_quarantine_share_one_shuffle_by_id(narrow, shop):
    stages = collect_job_stages(narrow, "build_order_facts", shop)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 6 * ORDERS
