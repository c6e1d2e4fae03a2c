"""Tests that approximate aggregates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import to_multiset, rows, run_sql
from tillbook.plans import estimates

ORDERS_WITH_GEO_SQL = """
    store_orders o
    LEFT JOIN store_customers c ON c.id = o.customer_id
    LEFT JOIN geo_lookup g ON g.country = c.country_code
"""


@pytest.fixture(params=["sample", "messy", "empty"])
def shop(request, data_dir, messy_shop, empty_shop):
    return {"sample": data_dir / "sf0.1", "messy": messy_shop, "empty": empty_shop}[
        request.param
    ]


def test_approx_buyers_by_period_within_error_bounds(spark, shop, tmp_path):
    exact_rows = run_sql(
        shop,
        f"""
        SELECT grain, date_trunc(grain, purchase_ts)::DATE, region,
            count(*), count(DISTINCT customer_id)
        FROM {ORDERS_WITH_GEO_SQL}, unnest(['month', 'quarter', 'year']) grains(grain)
        WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL
        GROUP BY ALL
        """,
    ).rows
    approx_rows = rows(estimates.approx_buyers_by_period(spark, shop, tmp_path))
    assert to_multiset(row[:4] for row in approx_rows) == to_multiset(
        row[:4] for row in exact_rows
    )
    estimates_by_group = {row[:4]: row[4] for row in approx_rows}
    for *group_key, buyer_count in exact_rows:
        assert estimates_by_group[tuple(group_key)] == pytest.approx(
            buyer_count, rel=0.05, abs=2
        )
    sketches_df = spark.read.parquet(str(tmp_path / "buyer_sketches"))
    assert sketches_df.count() == sum(row[0] == "month" for row in exact_rows)


def test_approx_order_value_quantiles_within_error_bounds(spark, shop):
    exact_rows = run_sql(
        shop,
        f"""
        SELECT year(purchase_ts), region, list(usd_price ORDER BY usd_price)
        FROM {ORDERS_WITH_GEO_SQL} WHERE usd_price IS NOT NULL GROUP BY ALL
        """,
    ).rows
    prices_by_group = {(year, region): prices for year, region, prices in exact_rows}
    approx_rows = rows(estimates.approx_order_value_quantiles(spark, shop))
    assert to_multiset(row[:3] for row in approx_rows) == to_multiset(
        (*key, len(group_prices)) for key, group_prices in prices_by_group.items()
    )
    for year, region, count, *quantiles in approx_rows:
        prices = prices_by_group[year, region]
        assert quantiles == sorted(quantiles)
        for probability, price in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(prices, price)
            upper_rank = bisect_right(prices, price)
            assert lower_rank < upper_rank
            assert lower_rank <= (probability + 0.002) * count + 1
            assert upper_rank >= (probability - 0.002) * count - 1


def test_approx_frequent_customers_within_error_bounds(spark, shop):
    statement = "SELECT customer_id, count(customer_id) FROM store_orders GROUP BY ALL"
    exact_counts = dict(run_sql(shop, statement).rows)
    total = sum(exact_counts.values())
    approx_rows = rows(estimates.approx_frequent_customers(spark, shop))
    reported_ids = {customer_id for customer_id, _, _ in approx_rows}
    assert len(reported_ids) == len(approx_rows)
    assert reported_ids >= {
        customer_id
        for customer_id, count in exact_counts.items()
        if count >= 0.002 * total
    }
    for customer_id, estimate, reported_total in approx_rows:
        assert reported_total == total
        assert exact_counts[customer_id] >= 0.001 * total
        assert abs(estimate - exact_counts[customer_id]) <= 0.001 * total


def test_approx_frequent_customers_rejects_error_equal_to_share(spark, empty_shop):
    with pytest.raises(ValueError, match="below share"):
        estimates.approx_frequent_customers(spark, empty_shop, share=0.01, error=0.01)
