"""Tests for the report jobs, the order fact table and the dashboard table."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, rows, run_concurrently
from tillbook import SchemaError, Shop
from tillbook.jobs import reports
from tillbook.jobs.membership_sales import sales_by_membership, with_account_value_as_of
from tillbook.jobs.order_facts import build_order_facts
from tillbook.jobs.wide_status import publish_wide_status

REPORT_COUNTS = {
    "run_basic_reports": 13,
    "run_signup_and_refund_reports": 16,
    "run_trend_reports": 5,
    "run_ranking_reports": 10,
    "run_retention_reports": 7,
}


@pytest.fixture(scope="module")
def report_runs(spark, messy_shop, tmp_path_factory):
    root = tmp_path_factory.mktemp("reports")
    return root, run_concurrently(
        REPORT_COUNTS,
        lambda name: rows(getattr(reports, name)(spark, messy_shop, root / name)),
    )


def test_empty_reports_are_written_with_schema(spark, empty_shop, tmp_path):
    counts = dict(rows(reports.run_trend_reports(spark, empty_shop, tmp_path)))
    assert counts == {
        **dict.fromkeys(reports.TREND_REPORTS, 0),
        "avg_quarterly_kpis": 1,
    }
    report_df = spark.read.parquet(str(tmp_path / "delivery_by_region"))
    assert report_df.columns == ["region", "time_to_deliver"]


@pytest.mark.parametrize("job", [reports.run_basic_reports, build_order_facts])
def test_missing_table_fails_job_before_writing(spark, messy_shop, tmp_path, job):
    only_orders = Shop.from_frames(
        store_orders=Shop.from_folder(spark, messy_shop).orders
    )
    with pytest.raises(SchemaError, match="missing table geo_lookup"):
        job(spark, only_orders, tmp_path)
    assert not list(tmp_path.iterdir())


def test_order_facts_quarantine_conflicts_and_are_partitioned_by_month(
    spark, make_shop, tmp_path
):
    newer = {"id": 1, "purchase_ts": "2021-02-03"}
    older = {"id": 1, "purchase_ts": "2021-01-03"}
    build_order_facts(spark, make_shop(store_orders=[older]), tmp_path)
    shop = make_shop(
        store_orders=[newer, older, newer, {"id": 2}, {"currency": "USD"}],
        geo_lookup=[{"country": "DO", "region": "NA"}, {"country": "DO"}],
    )
    assert to_multiset(
        build_order_facts(spark, shop, tmp_path).select("id")
    ) == to_multiset([(1,), (2,)])

    (partition_dir,) = (tmp_path / "order_facts").glob("purchase_month=2*")
    assert partition_dir.name == "purchase_month=2021-02-01"
    assert rows(spark.read.parquet(str(partition_dir)).select("id")) == [(1,)]
    quarantined = [
        (
            table,
            reason,
            {name: value for name, value in json.loads(record).items() if value},
        )
        for table, reason, record in sorted(
            rows(spark.read.parquet(str(tmp_path / "quarantine")))
        )
    ]
    assert quarantined == [
        ("geo_lookup", "lost to another row", {"country": "DO"}),
        ("store_orders", "lost to another row", older),
        ("store_orders", "null key", {"currency": "USD"}),
    ]


def test_as_of_join_uses_end_of_day_account_value(spark):
    joined = datetime(2024, 1, 2, 9)
    left = datetime(2024, 1, 4)
    rejoined = datetime(2024, 1, 6, 8)
    versions = [
        (7, None, joined, 0),
        (7, joined, left, 1),
        (7, rejoined, rejoined.replace(hour=9), 1),
    ]
    history = spark.createDataFrame(
        [*versions, (7, rejoined.replace(hour=9), None, 0)],
        "customer_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, member int",
    )
    days = [(7, date(2024, 1, day)) for day in range(1, 7)] + [(None, date(2024, 1, 7))]
    purchases = spark.createDataFrame(days, "customer_id long, day date")
    result = with_account_value_as_of(purchases, history, "member").orderBy("day")
    assert [row.member for row in result.collect()] == [0, 1, 1, None, None, 0, None]


def test_pre_feed_membership_uses_join_date_or_is_flagged(spark, make_shop):
    purchases = [
        (1, "2023-03-09"),
        (1, "2023-03-10"),
        (2, "2023-03-01"),
        (2, "2024-01-01"),
    ]
    lines = [
        f"{n},{customer_id},{day},,,,{10**n},"
        for n, (customer_id, day) in enumerate(purchases)
    ]
    shop = make_shop(
        order_export_lines=[
            {"line_id": n, "raw_line": line} for n, line in enumerate(lines)
        ],
        store_customers=[
            {"id": customer_id, "loyalty_program": 1} for customer_id in (1, 2)
        ],
        loyalty_joins=[
            {"customer_id": 1, "joined_on": day} for day in ("2023-03-10", "2023-09-01")
        ],
    )
    assert sorted(
        rows(sales_by_membership(spark, shop).drop("order_count", "aov"))
    ) == [
        (date(2023, 3, 1), 0, False, 1.0),
        (date(2023, 3, 1), 1, False, 10.0),
        (date(2023, 3, 1), 1, True, 100.0),
        (date(2024, 1, 1), 1, False, 1000.0),
    ]


class TestWideStatus:
    @pytest.fixture
    def status(self, spark, make_shop):
        row = {"order_id": 1, "purchase_ts": "2021-01-03", "ship_ts": "2021-01-01"}
        return Shop.from_folder(spark, make_shop(order_status=[row])).status

    def test_columns_of_any_name_and_type_pass_through(self, spark, status, tmp_path):
        extra_columns = {
            "a.b `c`": F.array(F.lit(" x ")),
            "is_refund": F.lit("no"),
            "fee": F.lit(None),
        }
        reordered_df = status.select(F.lit(0.5).alias("fee"), *reversed(status.columns))
        shop = Shop.from_frames(
            one=status.withColumns(extra_columns), other=reordered_df
        )
        publish_wide_status(spark, shop, tmp_path, tables=["one"])
        wide_df = publish_wide_status(spark, shop, tmp_path, tables=["one", "other"])
        assert wide_df.columns[5:] == [
            "a.b `c`",
            "_is_refund",
            "fee",
            "days_to_ship",
            "is_refund",
        ]
        assert sorted((row[5:] for row in rows(wide_df)), key=str) == [
            (None, None, 0.5, -2, 0),
            ([" x "], "no", None, -2, 0),
        ]

    def test_missing_column_or_type_conflict_fails_job(self, spark, status, tmp_path):
        shop = Shop.from_frames(
            one=status.withColumn("fee", F.lit(1)),
            other=status.withColumn("fee", F.lit("1")),
            narrow=status.drop("ship_ts"),
        )
        for table, message in (
            ("narrow", "column narrow.ship_ts"),
            ("other", "fee is string"),
        ):
            with pytest.raises(SchemaError, match=message):
                publish_wide_status(spark, shop, tmp_path, tables=["one", table])
        assert not list(tmp_path.iterdir())
