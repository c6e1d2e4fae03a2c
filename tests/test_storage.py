"""Tests that stored tables stay consistent after a failure and existing data is never deleted."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    make_large_scale_session,
    to_multiset,
    get_physical_plan,
    read_json,
    rows,
)
from tillbook.session import temporary_settings
from tillbook.storage import keyed_table, totals_table
from tillbook.storage.folders import (
    Folder,
    get_job_folder,
    scratch_scope,
    get_shared_folder,
)
from tillbook.storage.keyed_table import KeyedTable
from tillbook.storage.publish import materialize, publish, staged

LARGE_KEY_OFFSET = 2**18


def test_republish_replaces_table_and_archives_previous_version(spark, tmp_path):
    target = Folder(spark, tmp_path) / "numbers"
    publish(spark.range(3), target)
    assert rows(publish(spark.range(7, 8), target)) == [(7,)]
    (previous,) = (tmp_path / "_previous" / "numbers").iterdir()
    assert spark.read.parquet(str(previous)).count() == 3


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    target = Folder(spark, tmp_path) / "numbers"
    publish(spark.range(3), target)
    failing_df = spark.range(9, numPartitions=1).filter(
        F.isnull(F.assert_true(F.col("id") < 8))
    )
    with pytest.raises(SparkRuntimeException):
        publish(failing_df, target)
    assert spark.read.parquet(target.path).count() == 3


def test_failed_staging_rename_restores_previous_table(spark, tmp_path):
    target = Folder(spark, tmp_path) / "numbers"
    publish(spark.range(3), target)
    with pytest.raises(Exception, match="_staging"), staged(target):
        pass
    assert spark.read.parquet(target.path).count() == 3


def test_intermediate_data_uses_session_shared_folder(spark):
    shared_path = get_shared_folder(spark).path.removeprefix("file:")
    assert shared_path in get_job_folder(spark, None, "job").path
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_file,) = materialize(outer_df.coalesce(1)).inputFiles()
        assert Folder(spark, scoped_file).exists()
    assert not Folder(spark, scoped_file).exists()
    assert outer_df.count() == 3


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_settings_are_reverted_on_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.tillbook.example": "on"}
    with pytest.raises(KeyError), temporary_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = KeyedTable(Folder(spark, tmp_path), "key long, value string", "key")
        table.seed(
            self.frame(spark, (1, "a"), (1, "a"), (LARGE_KEY_OFFSET, "b"), (None, "c"))
        )
        return table

    @staticmethod
    def frame(spark, *records):
        return spark.createDataFrame(list(records), "key long, value string")

    def upsert(self, spark, table, batch_id, *records):
        """Upsert one batch and return the replaced rows. A null value deletes its key."""
        changes = materialize(self.frame(spark, *records).coalesce(1))
        batch = table.begin(changes, batch_id)
        table.commit(batch, changes.filter("value is not null"))
        return rows(table.old_rows(batch))

    def test_batches_insert_update_and_delete(self, spark, table):
        assert self.upsert(spark, table, 0, (1, "x"), (2, "y")) == [(1, "a"), (1, "a")]
        deleted = self.upsert(spark, table, 1, (1, None), (LARGE_KEY_OFFSET, None))
        assert to_multiset(deleted) == to_multiset([(1, "x"), (LARGE_KEY_OFFSET, "b")])
        assert self.upsert(spark, table, 2, (LARGE_KEY_OFFSET, None)) == []
        assert to_multiset(table.read()) == to_multiset([(2, "y"), (None, "c")])

    def test_batch_replay_is_idempotent_and_returns_same_old_rows(self, spark, table):
        old_rows = self.upsert(spark, table, 0, (LARGE_KEY_OFFSET, "x"))
        assert self.upsert(spark, table, 0, (LARGE_KEY_OFFSET, "again")) == old_rows
        table.seed(self.frame(spark, (9, "again")))
        assert rows(table.read().filter("key > 1")) == [(LARGE_KEY_OFFSET, "x")]

    def test_appends_and_replaces_individual_rows_within_key(self, spark, tmp_path):
        table = KeyedTable(
            Folder(spark, tmp_path), "key long, value string", "key", ["value"]
        )
        table.seed(self.frame(spark, (1, None), (1, "a"), (2, None)))
        table.append(table.begin(added := self.frame(spark, (1, "b")), 0), added)
        replaced = self.frame(spark, (1, None), (1, "b"))
        table.commit(
            table.begin(replaced, 1), self.frame(spark, (1, "b"), (1, "c")), replaced
        )
        assert to_multiset(table.read()) == to_multiset(
            [(1, "a"), (1, "b"), (1, "c"), (2, None)]
        )

    @pytest.fixture
    def ranged(self, spark, tmp_path):
        """Return a session and a table of 1,000 sparse keys in range partitions of about 100."""
        session = make_large_scale_session(spark)
        table = KeyedTable(Folder(session, tmp_path), "key long, value string", "key")
        table.seed(
            session.range(-500, 500).select(
                (F.col("id") * LARGE_KEY_OFFSET**2).alias("key")
            )
        )
        return session, table

    def test_single_key_batch_reads_one_range_and_writes_only_changed_rows(
        self, ranged, tmp_path
    ):
        session, table = ranged
        seed_files = set(tmp_path.glob("data/*/*/*.parquet"))
        assert len({file.parent for file in seed_files}) >= 8
        change = self.frame(session, (0, "x"))
        (input_file,) = table.rows_of(change).inputFiles()
        assert self.upsert(session, table, 0, (0, "x")) == [(0, None)]
        (output_file,) = set(tmp_path.glob("data/*/*/*.parquet")) - seed_files
        assert output_file.parent.name == input_file.split("/")[-2]
        assert session.read.parquet(str(output_file)).count() == 2
        assert (table.read().count(), rows(table.read().dropna())) == (
            1_000,
            [(0, "x")],
        )

    def test_appended_rows_are_written_once_and_read_without_a_join(
        self, ranged, tmp_path
    ):
        session, table = ranged
        for batch_id, keys in enumerate([range(1, 301), [-1]]):
            added = self.frame(session, *((key, "new") for key in keys))
            table.append(table.begin(added, batch_id), added)
        assert "Join" not in get_physical_plan(table.read())
        assert table.read().distinct().count() == table.read().count() == 1_301
        written_df = session.read.parquet(
            *map(str, tmp_path.glob("data/*/*/*.parquet"))
        )
        assert written_df.filter("value = 'new'").count() == 301

    def test_oversized_range_is_split(self, ranged, tmp_path):
        session, table = ranged
        self.upsert(session, table, 0, *((key, "new") for key in range(1, 1_001)))
        before, after = (read_json(tmp_path / "commits" / f"{n}.json") for n in (-1, 0))
        assert len(after) >= len(before) + 7
        assert (
            sum(after[lower_bound] != before[lower_bound] for lower_bound in before)
            == 1
        )
        assert table.read().distinct().count() == table.read().count() == 2_000
        assert self.upsert(session, table, 1, (777, None)) == [(777, "new")]

    def test_layers_are_compacted_and_become_unused_once_not_needed_for_replay(
        self, spark, table, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "MAX_LAYERS", 1)
        self.upsert(spark, table, 0, (1, "x"))
        self.upsert(spark, table, 1, (LARGE_KEY_OFFSET, None))
        assert "Join" not in get_physical_plan(table.read())
        assert to_multiset(table.read()) == to_multiset([(1, "x"), (None, "c")])
        assert self.upsert(spark, table, 1, (LARGE_KEY_OFFSET, None)) == [
            (LARGE_KEY_OFFSET, "b")
        ]
        assert len(table.unused_folders()) == 1
        self.upsert(spark, table, 2, (1, "z"))
        unused = table.unused_folders()
        assert len(unused) == 3
        assert not any(
            folder in file for folder in unused for file in table.read().inputFiles()
        )

    def test_layout_remains_valid_after_cluster_resize(self, spark, table, tmp_path):
        self.upsert(spark, table, 0, (5 * LARGE_KEY_OFFSET, "x"))
        session = make_large_scale_session(spark)
        session.conf.set("spark.sql.shuffle.partitions", "3")
        reopened = KeyedTable(
            Folder(session, tmp_path), "key long, value string", "key"
        )
        assert self.upsert(session, reopened, 1, (5 * LARGE_KEY_OFFSET, "y")) == [
            (5 * LARGE_KEY_OFFSET, "x")
        ]


def test_totals_accumulate_deltas_across_replays_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(totals_table, "FULL_VERSION_EVERY", 2)
    schema = "key string, n long, money long"
    table = totals_table.TotalsTable(
        Folder(spark, tmp_path), schema, ["key"], count="n"
    )

    def add_deltas(batch_id, *deltas):
        table.add(spark.createDataFrame(list(deltas), schema), batch_id)

    table.seed(
        spark.createDataFrame([("a", 1, None), (None, 1, 5), ("c", 1, None)], schema)
    )
    add_deltas(0, ("a", 1, 7), ("a", 1, None), (None, -1, -5))
    add_deltas(0, ("a", 100, 100))
    assert to_multiset(table.read()) == to_multiset([("a", 3, 7), ("c", 1, None)])
    add_deltas(1, ("b", 1, 1))
    add_deltas(2, (None, 2, 3))
    assert to_multiset(table.read()) == to_multiset(
        [("a", 3, 7), ("b", 1, 1), ("c", 1, None), (None, 2, 3)]
    )
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {"2", "3"}
