"""Tests for loading shop tables and validating their schemas."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, rows, write_table
from tillbook import SchemaError, Shop
from tillbook.plans import acquisition, fulfilment, products, refunds
from tillbook.recipes import selecting
from tillbook.sources.schemas import KEY_COLUMNS, TABLES, WAREHOUSE_TABLES


@pytest.fixture
def frames(spark, messy_shop):
    shop = Shop.from_folder(spark, messy_shop)
    return {table: shop.table(table) for table in WAREHOUSE_TABLES}


def test_empty_table_directory_raises_error_with_table_name(spark, tmp_path):
    (tmp_path / "geo_lookup.parquet").mkdir()
    with pytest.raises(SchemaError, match="unreadable table geo_lookup"):
        acquisition.countries_in_region(spark, tmp_path)


def test_analysis_requires_only_its_input_tables_and_detects_schema_changes(
    spark, tmp_path
):
    path = tmp_path / "geo_lookup.parquet"
    write_table(path, "geo_lookup", [{"country": "US", "region": "NA"}])
    assert rows(acquisition.countries_in_region(spark, tmp_path)) == [("US",)]
    write_table(path, "order_status", [])
    with pytest.raises(SchemaError, match="geo_lookup.country"):
        acquisition.countries_in_region(spark, tmp_path)


def test_columns_follow_schema_order_and_whole_includes_extra_columns(frames):
    reordered_df = frames["geo_lookup"].select(
        F.lit(1).alias("extra"), "REGION", "country"
    )
    shop = Shop.from_frames(geo_lookup=reordered_df)
    assert shop.geo.columns == list(TABLES["geo_lookup"])
    assert shop.whole("geo_lookup").columns == ["country", "region", "extra"]


@pytest.mark.parametrize(
    "analysis",
    [
        partial(selecting.table_scan, table="order_status"),
        selecting.project_star,
        fulfilment.days_to_ship,
        fulfilment.slowest_shipments,
        refunds.refund_flags,
        refunds.refund_flags_preview,
    ],
)
def test_full_row_analyses_preserve_extra_columns(spark, make_shop, analysis):
    shop_dir = make_shop(order_status=[{"order_id": 1, "purchase_ts": "2020-05-01"}])
    extra_columns = {
        "carrier.name": F.lit("post"),
        "_tie": F.create_map(F.lit("kg"), F.lit(2)),
    }
    status_df = Shop.from_folder(spark, shop_dir).status.withColumns(extra_columns)
    (row,) = analysis(spark, Shop.from_frames(order_status=status_df)).collect()
    assert (row.order_id, row["carrier.name"], row["_tie"]) == (1, "post", {"kg": 2})


def test_date_range_includes_timestamp_late_on_end_date(spark, frames):
    evening_ts = F.lit(datetime(2022, 3, 31, 18).isoformat()).cast("timestamp_ntz")
    account_df = frames["store_customers"].limit(1)
    account_df = account_df.withColumns(
        {"id": F.lit(1), "created_on": evening_ts, "country_code": F.lit("CA")}
    )
    shop = Shop.from_frames(store_customers=account_df, geo_lookup=frames["geo_lookup"])
    assert rows(acquisition.signups_by_region(spark, shop)) == [("NA", 1)]


@pytest.mark.parametrize(
    "analysis", [products.top_product_per_region, refunds.refund_rate_by_brand]
)
def test_supports_string_keys(spark, messy_shop, frames, analysis):
    string_key_dfs = {
        table: df.withColumns(
            {key: F.hex(key) for key in KEY_COLUMNS if key in df.columns}
        )
        for table, df in frames.items()
    }
    assert to_multiset(
        analysis(spark, Shop.from_frames(**string_key_dfs))
    ) == to_multiset(analysis(spark, messy_shop))


def test_loads_catalog_tables_with_custom_names(spark, messy_shop, frames):
    frames["store_orders"].createOrReplaceGlobalTempView("orders")
    shop = Shop.from_catalog(spark, "global_temp", {"store_orders": "orders"})
    expected_df = products.product_catalog(spark, messy_shop)
    assert to_multiset(products.product_catalog(spark, shop)) == to_multiset(
        expected_df
    )
    with pytest.raises(SchemaError, match="missing table order_status"):
        shop.checked()
