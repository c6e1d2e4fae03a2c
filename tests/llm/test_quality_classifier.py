import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column_values_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillbook.llm.quality_classifier import (
    PriorEstimator,
    QualityModel,
    fit_quality_model,
    minimise_risk,
    score_quality,
)
from tillbook.llm.queries import quality_scores
from tillbook.llm.tables import in_fold, read_table
from tillbook.storage.folders import Folder


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text: all caps, a navigation bar, or a repeated phrase."""
    text = generate_text(seed)
    return (text.upper().replace(" ", "!! "), text.replace(" ", " | "), text[:25] * 30)[
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on 600 documents: a quarter are low quality, and a third of the rest are trusted."""
    docs = table(
        spark,
        [
            (i, generate_text(i) if i % 4 else generate_low_quality_text(i))
            for i in range(600)
        ],
    )
    return fit_quality_model(docs, docs.filter("doc_id % 4 = 1"))


def test_classifies_unseen_texts_without_negative_labels(model):
    assert model.prior == pytest.approx(0.75, abs=0.05)
    assert (
        min(model.score(generate_text(seed).encode()) for seed in range(1000, 1100))
        > 0.7
    )
    assert (
        max(
            model.score(generate_low_quality_text(seed).encode())
            for seed in range(1000, 1100)
        )
        < 0.3
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model_file = Folder(spark, tmp_path / "quality.json")
    model.save(model_file)
    loaded = QualityModel.load(model_file)
    texts = (generate_text(1).encode(), generate_low_quality_text(2).encode())
    assert list(map(loaded.score, texts)) == list(map(model.score, texts))
    assert (loaded.prior, loaded.steps) == (model.prior, model.steps)


def test_long_text_is_scored_without_truncation(model):
    assert (
        model.score(f"{generate_text(1, 2000)} {'BUY NOW!! ' * 50_000}".encode()) < 0.3
    )


def test_clean_corpus_is_fully_retained_including_outliers(spark):
    records = [
        (i, generate_text(i) if i % 25 else f"{generate_text(i)} {'la la ' * 200}")
        for i in range(600)
    ]
    docs = table(spark, records)
    fitted_model = fit_quality_model(docs, docs.filter("doc_id % 2 = 0"))
    assert fitted_model.prior > 0.9
    assert min(fitted_model.score(text.encode()) for _, text in records) > 0.5


@pytest.mark.parametrize("share", [0.2, 0.6, 0.9])
def test_estimator_recovers_class_prior(share):
    rng = np.random.default_rng(1)
    positives, unlabelled = rng.normal(size=(2, 4000, 4))
    unlabelled[rng.random(4000) > share, 1] += 5
    positives[:, 0] = unlabelled[:, 0] = 1
    estimator = PriorEstimator(positives, unlabelled)
    histogram = np.unique(estimator.bins(unlabelled), return_counts=True)
    assert estimator.estimate(*histogram) == pytest.approx(share, abs=0.04)


def test_prior_includes_unsampled_documents(spark):
    sampled = [
        (i, generate_text(i) if i % 4 else generate_low_quality_text(i))
        for i in range(600)
    ]
    docs = table(
        spark,
        [*sampled, *((None, generate_low_quality_text(i)) for i in range(600, 900))],
    )
    fitted_model = fit_quality_model(docs, docs.filter("doc_id % 4 = 1"))
    assert fitted_model.prior == pytest.approx(0.5, abs=0.05)


def test_risk_is_clamped_at_zero_for_overparameterised_model():
    positives, unlabelled = np.random.default_rng(2).normal(size=(2, 60, 500))
    weights, _ = minimise_risk(positives, unlabelled, 0.8)
    positive_mean, unlabelled_mean = (
        (1 / (1 + np.exp(-features @ weights))).mean()
        for features in (positives, unlabelled)
    )
    assert unlabelled_mean - 0.8 * positive_mean > -0.1


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    labels = pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pylist()
    predictions = collect_by_id(
        quality_scores(spark, data_dir / "sf0.1").filter("held_out"), "predicted"
    )
    for quality in (0, 1):
        doc_ids = [row["doc_id"] for row in labels if row["quality"] == quality]
        assert (
            np.mean(
                [
                    predictions[doc_id] == quality
                    for doc_id in doc_ids
                    if doc_id in predictions
                ]
            )
            >= 0.95
        )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, data_dir, tmp_path
):
    corpus_dir = data_dir / "sf0.001"
    docs = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels")
    flipped_quality = F.when(in_fold(0, 5), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = collect_by_id(quality_scores(spark, corpus_dir), "score")
    assert collect_by_id(quality_scores(spark, tmp_path), "score") == expected


def test_handles_edge_case_rows(spark, model):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1)),
        (20, generate_text(1)),
        (None, generate_text(1)),
    ]
    docs = with_conflicting_columns(
        table(spark, records), "quality_score", "features", "trusted", "stratum"
    )
    for fitted_model in (model, fit_quality_model(docs, docs)):
        scored_df = score_quality(docs, fitted_model)
        scores = [row.quality_score for row in scored_df.collect()]
        assert scores[:3] == [0, 0, 0]
        assert all(0 <= score <= 1 for score in scores)
        assert len(scores) == len(records)
        assert len(set(scores[-3:])) == 1
        assert column_values_preserved(scored_df)


def test_handles_empty_trusted_set_and_empty_corpus(spark):
    docs = table(
        spark, [(1, generate_text(1)), (2, generate_low_quality_text(2)), (3, None)]
    )
    empty_df = table(spark, [])
    scored_df = score_quality(docs, fit_quality_model(docs, empty_df))
    assert collect_by_id(scored_df, "quality_score") == {1: 0.5, 2: 0.5, 3: 0}
    assert score_quality(empty_df, fit_quality_model(empty_df, empty_df)).isEmpty()
