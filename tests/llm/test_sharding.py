import random
import zlib
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_by_id,
    column_values_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan
from tillbook.llm.hilbert import hilbert_index
from tillbook.llm.queries import hilbert_shards
from tillbook.llm.sharding import assign_shards, build_file_manifest, write_shards
from tillbook.storage.folders import Folder
from tillbook.storage.publish import materialize

DIMENSIONS_SCHEMA = f"{TEXT_SCHEMA}, x double, y string"


def make_scattered_docs(spark, num_docs):
    rng = random.Random(1)
    records = [
        (i, "t" * 19, rng.expovariate(1), f"{rng.random():.3f}")
        for i in range(num_docs)
    ]
    return table(spark, records, DIMENSIONS_SCHEMA)


def assert_contiguous_slots_in_curve_order(sharded_rows):
    sorted_rows = sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    slots_by_shard = defaultdict(list)
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in sharded_rows
    )
    for row in sorted_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.indices([1 << bits] * axes).reshape(axes, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, index.argsort()])).sum(axis=0) == 1).all()


def test_shards_preserve_sample_corpus_and_are_balanced_by_bytes(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist()
    sharded_rows = hilbert_shards(spark, data_dir / "sf0.01").collect()
    assert to_multiset(row[:3] for row in sharded_rows) == to_multiset(
        (doc["doc_id"], len(doc["text"].encode()) + 1, zlib.crc32(doc["text"].encode()))
        for doc in docs
    )
    assert_contiguous_slots_in_curve_order(sharded_rows)
    shard_bytes = np.bincount(
        [row.shard for row in sharded_rows], [row.size for row in sharded_rows]
    )
    assert len(shard_bytes) == 16
    assert np.abs(shard_bytes - shard_bytes.mean()).max() <= max(
        row.size for row in sharded_rows
    )


def test_files_are_size_bounded_and_support_data_skipping_on_either_dimension(
    spark, tmp_path
):
    sharded_df = assign_shards(
        make_scattered_docs(spark, 6400), ["x", "y"], 4, file_bytes=2000
    )
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    written_df = write_shards(sharded_df, Folder(spark, tmp_path / "shards"))
    assert_contiguous_slots_in_curve_order(written_df.collect())
    files = build_file_manifest(written_df, ["x", "y"]).collect()
    assert [file.rows for file in files] == [100] * 64
    for column, value in (("x", 0.4), ("y", "0.700")):
        assert (
            sum(file[column].min <= value <= file[column].max for file in files) <= 16
        )


def test_identical_texts_in_one_hot_cell_are_sharded_evenly(spark):
    docs = table(
        spark, [(i, "same", 1.0, "hot") for i in range(400)], DIMENSIONS_SCHEMA
    )
    shards = [row.shard for row in assign_shards(docs, ["x", "y"], 8).collect()]
    assert np.bincount(shards).tolist() == [50] * 8


@pytest.mark.parametrize("from_files", [False, True])
def test_heavily_duplicated_row_is_sharded_evenly(spark, from_files):
    docs = make_scattered_docs(spark, 400).union(
        table(spark, [(None, "t" * 19, 1.0, "0.5")] * 400, DIMENSIONS_SCHEMA)
    )
    sharded_rows = assign_shards(
        materialize(docs) if from_files else docs, ["x", "y"], 8
    ).collect()
    assert np.bincount([row.shard for row in sharded_rows]).tolist() == [100] * 8
    assert_contiguous_slots_in_curve_order(sharded_rows)


def test_materializes_only_nondeterministic_input(spark):
    materialized_df = materialize(make_scattered_docs(spark, 50))
    for docs, reads_source_files in (
        (materialized_df.filter("x > 0.1"), True),
        (materialized_df.limit(20), False),
    ):
        input_files = assign_shards(docs, ["x"], 2).inputFiles()
        assert (
            set(input_files) == set(materialized_df.inputFiles())
        ) == reads_source_files


def test_shard_assignment_is_independent_of_input_partitioning(spark):
    docs = make_scattered_docs(spark, 300)
    expected = collect_by_id(assign_shards(docs, ["x", "y"], 5), "shard", "slot")
    assert (
        collect_by_id(
            assign_shards(docs.repartition(7), ["x", "y"], 5), "shard", "slot"
        )
        == expected
    )


def test_handles_edge_case_rows(spark, tmp_path):
    x_values = [None, float("nan"), float("inf"), -0.0]
    records = [
        (i, text, x_values[i % 4], None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [(None, "again", 2.0, None, date(2024, 2, 29))] * 40
    records += [(50, "long " * 200_000, 1.0, None, date(1999, 1, 1))]
    docs = table(spark, records, f"{DIMENSIONS_SCHEMA}, day date")
    docs = with_conflicting_columns(
        docs, "shard", "slot", "value", "size", "_run", "_origin", "_metadata"
    )
    sharded_df = assign_shards(docs, ["x", "y", "day"], 6)
    written_df = write_shards(sharded_df, Folder(spark, tmp_path / "shards"))
    assert to_multiset(written_df.select("doc_id", "text")) == to_multiset(
        doc[:2] for doc in records
    )
    assert_contiguous_slots_in_curve_order(written_df.collect())
    assert column_values_preserved(written_df)


def test_handles_empty_table(spark, tmp_path):
    sharded_df = assign_shards(table(spark, [], DIMENSIONS_SCHEMA), ["x", "y"], 3)
    assert write_shards(sharded_df, Folder(spark, tmp_path / "shards")).isEmpty()
