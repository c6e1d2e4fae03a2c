import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, table
from tillbook.llm.ordering import with_offsets, with_stored_order
from tillbook.llm.training import train_until_converged, sample_ids


def test_offsets_are_exclusive_prefix_sums(spark):
    sizes = np.random.default_rng(1).integers(0, 9, 500)
    df = table(spark, enumerate(sizes.tolist()), "doc_id long, size long").repartition(
        5
    )
    offsets = collect_by_id(with_offsets(df, ["doc_id"], F.col("size")), "offset")
    assert offsets == dict(enumerate(sizes.cumsum() - sizes))


def test_recovers_stored_order_from_files_of_unequal_size(spark, tmp_path):
    docs = spark.range(300).select(
        F.col("id").alias("doc_id"), F.repeat(F.uuid(), "id")
    )
    docs.repartitionByRange(12, "doc_id").sortWithinPartitions("doc_id").write.parquet(
        str(tmp_path / "sorted")
    )
    stored_df = spark.read.parquet(str(tmp_path / "sorted"))
    assert collect_by_id(with_stored_order(stored_df), "sequence") == {
        i: i for i in range(300)
    }
    assert collect_by_id(with_stored_order(table(spark, [(1, "")])), "sequence") == {
        1: None
    }


def test_recovers_stored_order_when_file_numbers_exceed_zero_padding(spark, tmp_path):
    file_numbers = [(7, 0), (20_000, 999), (20_000, 1_000), (99_999, 0), (100_000, 0)]
    for doc_id, (task_id, file_index) in enumerate(file_numbers):
        file_name = f"part-{task_id:05}-job-c{file_index:03}.parquet"
        pq.write_table(pa.table({"doc_id": [doc_id]}), tmp_path / file_name)
    stored_df = spark.read.parquet(str(tmp_path))
    assert collect_by_id(with_stored_order(stored_df), "sequence") == {
        i: i for i in range(5)
    }


def test_sample_is_bounded_stratified_and_deterministic(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 7, 'rare', 'usual') AS lang"
    )
    sampled_ids = sorted(
        row.doc_id for row in sample_ids(docs, 40, 0, by="lang").collect()
    )
    assert (sampled_ids[:7], len(sampled_ids)) == (list(range(7)), 27)
    resampled_df = sample_ids(docs.repartition(3), 40, 0, by="lang")
    assert sorted(row.doc_id for row in resampled_df.collect()) == sampled_ids
    with pytest.raises(ValueError, match="more values than"):
        sample_ids(docs, 1, 0, by="lang")


def test_training_steps_grow_with_distance_to_optimum():
    def count_steps_to_converge(optimum):
        weights = np.zeros(1)

        def compute_loss_and_gradients():
            return ((weights - optimum) ** 2).sum(), [2 * (weights - optimum)]

        steps = train_until_converged(
            [weights],
            compute_loss_and_gradients,
            rate=0.1,
            tolerance=1e-6,
            round_steps=25,
        )
        assert weights[0] == pytest.approx(optimum, abs=0.01)
        return steps

    assert count_steps_to_converge(200) > 10 * count_steps_to_converge(1)
