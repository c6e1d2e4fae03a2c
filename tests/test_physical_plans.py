"""Tests for the physical plan properties that let analyses scale to large tables."""

import re

import pytest

from tests.support import (
    make_large_scale_session,
    get_physical_plan,
    count_table_scans,
    run_concurrently,
)
from tillbook import catalog

ANALYSES = catalog.discover_commands("plans", "recipes")


@pytest.fixture(scope="module")
def plans(spark, messy_shop):
    session = make_large_scale_session(spark)
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return run_concurrently(
        ANALYSES, lambda name: get_physical_plan(ANALYSES[name](session, messy_shop))
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_udfs_or_cross_joins(plans, name):
    forbidden_operators = "EvalPython|InPandas|CartesianProduct|NestedLoopJoin"
    assert not re.search(forbidden_operators, plans[name].result())


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("aov_for_currency", "GreaterThanOrEqual(purchase_ts,2019-01-01)"),
        ("order_date_range", "GreaterThan(usd_price,50.00)"),
        ("quarterly_kpis", "StringContains(product_name,Macbook)"),
        ("quarterly_kpis", "EqualTo(region,NA)"),
        ("delivery_by_region", "EqualTo(purchase_platform,mobile app)"),
        ("nth_refund_customers", "LessThanOrEqual(refund_ts,2021-12-31)"),
        ("cohort_retention", "IsNotNull(customer_id)"),
        ("filter_like_any", "StringEndsWith(product_name,Phone)"),
    ],
)
def test_predicates_are_pushed_down(plans, name, pushed):
    assert pushed in " ".join(re.findall(r"PushedFilters: .*", plans[name].result()))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("aov_by_year", "purchase_ts:date,usd_price:decimal(12,2)"),
        ("top_product_per_region", "id:bigint,customer_id:bigint,product_name:string"),
        ("top_product_per_region", "id:bigint,country_code:string"),
        ("refunds_by_product", "order_id:bigint,refund_ts:date"),
        ("months_to_nth_purchase", "customer_id:bigint,purchase_ts:date"),
    ],
)
def test_unused_columns_are_pruned(plans, name, columns):
    assert f"ReadSchema: struct<{columns}>" in plans[name].result()


@pytest.mark.parametrize(
    "name",
    ["top_product_per_region", "top_customers_per_platform", "months_to_nth_purchase"],
)
def test_window_group_limit_is_applied_before_shuffle(plans, name):
    assert re.search(r"WindowGroupLimit .*Partial", plans[name].result())


@pytest.mark.parametrize("name", ["top_product_per_region", "refunds_by_product"])
def test_skewed_joins_are_salted_when_broadcast_is_disabled(plans, name):
    assert re.search(r"Join .*_salt", plans[name].result())
    assert "Broadcast" not in plans[name].result()


@pytest.mark.parametrize(
    ("name", "most"),
    [("product_mix", 1), ("customer_summary", 2), ("build_order_facts", 2)],
)
def test_orders_table_has_no_redundant_scans(spark, messy_shop, name, most):
    # Disable AQE: an adaptive plan lists each scan twice, before and after re-optimization.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def run_command():
        catalog.discover_commands()[name](session, messy_shop).collect()

    assert 1 <= count_table_scans(spark, run_command, "store_orders") <= most
