"""Merge and streaming jobs give the same result regardless of batching, failures or replays."""

from __future__ import annotations

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.messy_shop import generate_messy_tables
from tests.support import (
    Result,
    make_large_scale_session,
    assert_matches_sql,
    to_multiset,
    day,
    read_json,
    rows,
    run_concurrently,
    write_shop,
    write_table,
)
from tillbook import catalog
from tillbook.jobs.customer_history import (
    current_accounts_table,
    merge_customer_history,
)
from tillbook.jobs.facts_refresh import refresh_order_facts
from tillbook.jobs.sales_refresh import refresh_sales_trend
from tillbook.sources.schemas import ACCOUNT_VALUE_COLUMNS
from tillbook.storage.folders import Folder
from tillbook.storage.keyed_table import RANGE_ROWS_SETTING
from tillbook.streaming.daily_sales import stream_daily_sales
from tillbook.streaming.feeds import BATCH_BYTES_SETTING, read_feed, run_batches
from tillbook.streaming.refunded_orders import stream_refunded_orders
from tillbook.streaming.repeat_refunders import stream_repeat_refunders
from tillbook.streaming.weekly_refunds import stream_refunds_by_week

SEED = 2
FEEDS_BY_JOB = {
    "load_order_export": ["order_export_lines"],
    "merge_status_updates": ["status_updates"],
    "merge_customer_history": ["customer_updates"],
    "refresh_sales_trend": ["order_export_lines"],
    "refresh_order_facts": ["order_export_lines", "status_updates", "customer_updates"],
    "stream_daily_sales": ["store_orders"],
    "stream_refunds_by_week": ["status_updates"],
    "stream_refunded_orders": ["store_orders", "order_status"],
    "stream_repeat_refunders": ["order_status"],
}
# The last path each job commits in its second batch. Failing just before this commit is the
# worst case, because all of the job's other tables have already committed the batch.
FINAL_COMMIT_PATHS = {
    "load_order_export": "quarantine/commits/1.json",
    "merge_status_updates": "order_status/commits/1.json",
    "merge_customer_history": "current_accounts/commits/1.json",
    "refresh_sales_trend": "monthly_sales/2",
    "refresh_order_facts": "order_facts/commits/1.json",
    "stream_daily_sales": "daily_sales/2",
    "stream_refunded_orders": "refunded_orders/batch=1",
    "stream_refunds_by_week": "refunds_by_week/2",
    "stream_repeat_refunders": "alerts/batch=1",
}


def run_with_failure_and_replay(spark, job_name: str, job_dir: Path) -> Result:
    """Run until the second batch fails, add the remaining rows plus duplicates, and restart."""
    job = catalog.discover_commands()[job_name]
    source = job_dir / "shop"
    output = job_dir / "out"
    late_records = {}
    for table, records in generate_messy_tables(SEED).items():
        if table in FEEDS_BY_JOB[job_name]:
            random.Random(0).shuffle(records)
            write_table(source / f"{table}.parquet" / "0.parquet", table, records[0::3])
            write_table(source / f"{table}.parquet" / "1.parquet", table, records[1::3])
            late_records[table] = records[2::3] + records[0::6]
        else:
            write_table(source / f"{table}.parquet", table, records)

    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(spark, source, output, batches=2)

    for table, records in late_records.items():
        write_table(source / f"{table}.parquet" / "2.parquet", table, records)
    return Result.of(job(spark, source, output, batches=2))


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("mishaps")
    paths_to_fail = {
        str(root / name / "out" / path) for name, path in FINAL_COMMIT_PATHS.items()
    }
    original_rename = Folder.rename
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(RANGE_ROWS_SETTING, "150")

    def rename_or_fail_once(self, target):
        if target.path in paths_to_fail:
            paths_to_fail.remove(target.path)
            raise OSError("stopped for the test")
        original_rename(self, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_or_fail_once)
        return root, run_concurrently(
            FEEDS_BY_JOB,
            lambda name: run_with_failure_and_replay(session, name, root / name),
        )


@pytest.mark.parametrize("name", FEEDS_BY_JOB)
def test_failure_and_replay_cause_no_data_loss_or_duplicates(runs, name):
    root, results = runs
    assert_matches_sql(results[name].result(), name, root / name / "shop")


def test_customer_history_matches_sequential_replay(runs):
    def get_values(record):
        return tuple(record.get(column) for column in ACCOUNT_VALUE_COLUMNS)

    def nulls_first_key(record):
        return [(value is not None, value) for value in get_values(record)]

    tables = generate_messy_tables(SEED)
    accounts = sorted(tables["store_customers"], key=nulls_first_key)
    current = {
        row["id"]: (None, get_values(row)) for row in accounts if row["id"] is not None
    }
    sorted_updates = sorted(
        tables["customer_updates"], key=lambda update: update["update_id"]
    )
    deduplicated = {
        (update["changed_at"], update["customer_id"]): update
        for update in sorted_updates
    }
    expected = []
    for (changed_at, customer_id), update in sorted(deduplicated.items()):
        valid_from, old_values = current.get(customer_id, (None, None))
        new_values = None if update["op"] == "delete" else get_values(update)
        if new_values != old_values:
            if old_values:
                expected.append((customer_id, valid_from, changed_at, *old_values))
            current[customer_id] = (changed_at, new_values)
    expected += [
        (key, valid_from, None, *values)
        for key, (valid_from, values) in current.items()
        if values
    ]
    assert to_multiset(runs[1]["merge_customer_history"].result().rows) == to_multiset(
        expected
    )


def test_current_accounts_match_open_history_versions(spark, runs):
    root, results = runs
    current_df = current_accounts_table(
        Folder(spark, root / "merge_customer_history" / "out")
    ).read()
    history = results["merge_customer_history"].result().rows
    assert to_multiset(current_df) == to_multiset(
        (key, *values) for key, _, valid_to, *values in history if valid_to is None
    )


def test_emits_one_alert_per_flagged_customer_and_year(spark, runs):
    root, results = runs
    alerts_df = spark.read.parquet(
        str(root / "stream_repeat_refunders" / "out" / "alerts")
    )
    flagged_keys = [row[:2] for row in results["stream_repeat_refunders"].result().rows]
    assert to_multiset(alerts_df.select("customer_id", "refund_year")) == to_multiset(
        flagged_keys
    )
    assert alerts_df.select("batch").distinct().count() == 3


def test_rejects_alert_threshold_change_with_existing_state(spark, runs):
    job_dir = runs[0] / "stream_repeat_refunders"
    with pytest.raises(ValueError, match="another n"):
        stream_repeat_refunders(spark, job_dir / "shop", job_dir / "out", n=3)


def test_rerun_without_new_data_adds_no_batch(spark, runs):
    job_dir = runs[0] / "stream_refunds_by_week"
    rerun_df = stream_refunds_by_week(
        spark, job_dir / "shop", job_dir / "out", batches=2
    )
    assert_matches_sql(rerun_df, "stream_refunds_by_week", job_dir / "shop")
    assert len(list((job_dir / "out" / "refunds_by_week").glob("[0-9]"))) == 3


def test_overwritten_feed_file_can_retract_refund(spark, tmp_path):
    def ingest_update(update_id, changed_at, refund_ts):
        update = {
            "update_id": update_id,
            "order_id": 1,
            "op": "upsert",
            "changed_at": changed_at,
        }
        shop = write_shop(
            tmp_path / "shop", status_updates=[{**update, "refund_ts": refund_ts}]
        )
        return rows(stream_refunds_by_week(spark, shop, tmp_path / "out"))

    assert ingest_update(1, "2024-01-10", "2024-01-09") == [(day("2024-01-07"), 1)]
    assert ingest_update(2, "2024-01-20", None) == []
    assert ingest_update(3, "2024-01-15", "2024-01-14") == []


def test_order_correction_rewrites_only_old_and_new_months(spark, make_shop, tmp_path):
    orders = [
        {"id": n, "purchase_ts": f"2023-0{n}-05", "usd_price": 10} for n in (1, 2, 3)
    ]
    correction = {
        "line_id": 1,
        "file_name": "a.csv",
        "raw_line": "1,,2023-02-09,,,,5.01,",
    }
    shop = make_shop(store_orders=orders, order_export_lines=[correction])
    expected = [(day("2023-02-01"), 2, 15.01, 7.51), (day("2023-03-01"), 1, 10.0, 10.0)]
    assert to_multiset(refresh_sales_trend(spark, shop, tmp_path)) == to_multiset(
        expected
    )
    written_df = spark.read.parquet(str(tmp_path / "monthly_sales" / "1")).select(
        "period"
    )
    assert to_multiset(written_df) == to_multiset(
        [(day("2023-01-01"),), (day("2023-02-01"),)]
    )


@pytest.mark.parametrize("file_name", ["{}.parquet", "op=upsert/{}.parquet"])
def test_feed_reads_new_files_regardless_of_modification_time(
    spark, tmp_path, file_name
):
    job_folder = Folder(spark, tmp_path / "out")
    ingested_rows = []

    def ingest_updates(*update_ids, written_at):
        for update_id in update_ids:
            path = tmp_path / "status_updates.parquet" / file_name.format(update_id)
            write_table(
                path, "status_updates", [{"update_id": update_id, "op": "upsert"}]
            )
            if "=" in file_name:
                pq.write_table(pq.ParquetFile(path).read().drop_columns("op"), path)
            os.utime(path, (written_at, written_at))
        feed_df = read_feed(tmp_path, "status_updates", job_folder, batches=2).select(
            "update_id", "op"
        )
        run_batches(
            feed_df,
            job_folder,
            lambda batch_df, _: ingested_rows.extend(rows(batch_df)),
        )

    ingest_updates(1, written_at=time.time())
    ingest_updates(2, 3, written_at=time.time() - 90 * 24 * 3600)
    assert set(ingested_rows) == {(1, "upsert"), (2, "upsert"), (3, "upsert")}


def test_rejects_existing_output_with_missing_checkpoint(spark, empty_shop, tmp_path):
    stream_refunds_by_week(spark, empty_shop, tmp_path)
    (tmp_path / "checkpoint").rename(tmp_path / "misplaced")
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        stream_refunds_by_week(spark, empty_shop, tmp_path)


def read_batch_rows(spark, table: Path, batch_id: int):
    """Read the rows a batch wrote to a single-range keyed table, excluding tombstones."""
    (range_entry,) = read_json(table / "commits" / f"{batch_id}.json").values()
    return spark.read.parquet(str(table / range_entry["layers"][-1])).filter(
        "hides_older IS NULL"
    )


def test_batch_size_is_capped_by_byte_limit(spark, tmp_path):
    for update_id in range(6):
        path = tmp_path / "status_updates.parquet" / f"{update_id}.parquet"
        write_table(path, "status_updates", [{"update_id": update_id}])
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, str(int(2.5 * path.stat().st_size)))
    job_folder = Folder(session, tmp_path / "out")
    batch_sizes = []
    feed_df = read_feed(tmp_path, "status_updates", job_folder, batches=1)
    run_batches(
        feed_df, job_folder, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    assert batch_sizes == [2, 2, 2]
    assert not (tmp_path / "out" / "landing").exists()


def test_single_file_feed_is_split_into_batches_and_can_become_directory(
    spark, tmp_path
):
    job_folder = Folder(spark, tmp_path / "out")
    ingested_batches = []
    feed_path = tmp_path / "status_updates.parquet"

    def process_available_updates():
        updates_df = read_feed(
            tmp_path, "status_updates", job_folder, batches=3
        ).select("update_id")
        run_batches(
            updates_df,
            job_folder,
            lambda batch_df, _: ingested_batches.append(sorted(rows(batch_df))),
        )

    write_table(
        feed_path,
        "status_updates",
        [{"update_id": update_id} for update_id in range(5)],
    )
    process_available_updates()
    feed_path.rename(tmp_path / "earlier.parquet")
    write_table(feed_path / "more.parquet", "status_updates", [{"update_id": 5}])
    process_available_updates()
    assert sorted(ingested_batches) == [[(0,), (1,)], [(2,), (3,)], [(4,)], [(5,)]]


def test_daily_sales_state_size_is_independent_of_product_name_length(
    spark, make_shop, tmp_path
):
    long_names = [random.Random(seed).randbytes(50_000).hex() for seed in range(20)]
    orders = [{"id": 1, "product_name": name, "usd_price": 1} for name in long_names]
    result_df = stream_daily_sales(
        spark, make_shop(store_orders=orders * 2), tmp_path, batches=1
    )
    assert rows(result_df) == [(None, None, 1, 20.0)]
    state_files = (tmp_path / "checkpoint" / "state").rglob("*.changelog")
    assert (
        0 < sum(file.stat().st_size for file in state_files) < len(long_names[0]) / 10
    )


def test_late_update_rewrites_only_versions_from_its_timestamp_onward(spark, tmp_path):
    def ingest_updates(*changes):
        updates = [
            {
                "update_id": n,
                "customer_id": 1,
                "changed_at": changed_at,
                "country_code": changed_at,
            }
            for n, changed_at in changes
        ]
        shop = write_shop(tmp_path / "shop", customer_updates=updates)
        return merge_customer_history(spark, shop, tmp_path / "out", batches=1).count()

    assert ingest_updates(*((n, f"2024-01-{n}") for n in range(10, 31))) == 21
    assert ingest_updates((99, "2024-01-29 12:00")) == 22
    written_df = read_batch_rows(spark, tmp_path / "out" / "history", 1).select(
        "country_code"
    )
    assert sorted(rows(written_df)) == [
        ("2024-01-29",),
        ("2024-01-29 12:00",),
        ("2024-01-30",),
    ]


def test_account_update_rewrites_only_affected_orders(spark, make_shop, tmp_path):
    base_update = {"op": "upsert", "changed_at": "2024-01-01"}
    country_update = {
        "update_id": 1,
        "customer_id": 7,
        "country_code": "JP",
        **base_update,
    }
    unrelated_update = {
        "update_id": 2,
        "customer_id": 8,
        "created_on": "2020-01-01",
        **base_update,
    }
    shop = make_shop(
        store_orders=[
            {"id": order_id, "customer_id": 7 + order_id % 2} for order_id in range(4)
        ],
        store_customers=[{"id": 7}, {"id": 8}],
        geo_lookup=[{"country": "JP", "region": "APAC"}],
        customer_updates=[country_update, unrelated_update],
    )
    facts_df = refresh_order_facts(spark, shop, tmp_path, batches=1).select(
        "id", "region"
    )
    assert sorted(rows(facts_df)) == [(0, "APAC"), (1, None), (2, "APAC"), (3, None)]
    assert rows(read_batch_rows(spark, tmp_path / "order_facts", 0).select("id")) == [
        (0,),
        (2,),
    ]


def test_account_update_does_not_rewrite_order_inputs(spark, make_shop, tmp_path):
    base_update = {"update_id": 1, "op": "upsert", "changed_at": "2024-01-01"}
    shop = make_shop(
        store_orders=[{"id": order_id, "customer_id": 7} for order_id in range(3)],
        customer_updates=[{"customer_id": 7, "country_code": "JP", **base_update}],
        status_updates=[{"order_id": 1, "refund_ts": "2024-01-01", **base_update}],
    )
    facts_df = refresh_order_facts(
        make_large_scale_session(spark), shop, tmp_path, batches=1
    )
    actual = rows(facts_df.select("id", "country_code", "is_refund"))
    assert sorted(actual) == [(0, "JP", 0), (1, "JP", 1), (2, "JP", 0)]
    assert rows(read_batch_rows(spark, tmp_path / "order_inputs", 0).select("id")) == [
        (1,)
    ]
