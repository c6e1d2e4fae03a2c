import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TEXT_SCHEMA,
    collect_by_id,
    column_values_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillbook.llm.byte_network import ByteNetwork
from tillbook.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tillbook.llm.queries import language_predictions
from tillbook.llm.tables import in_fold, read_table
from tillbook.storage.folders import Folder

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on imbalanced data, where one language outnumbers each of the others 100:1."""
    languages = ["north"] * 500 + ["south", "east"] * 5
    docs = [
        (i, generate_text(i, 60, language), language)
        for i, language in enumerate(languages)
    ]
    return fit_language_model(table(spark, docs, LABELLED_SCHEMA), sample_size=60)


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model_path = Folder(spark, tmp_path / "languages.json")
    texts = [generate_text(1, 300, language).encode() for language in SYLLABLES]
    custom_widths_model = LanguageModel(
        ("a", "b"), ByteNetwork(2, widths=(1, 5), seed=4)
    )
    for original in (model, custom_widths_model, LanguageModel((), ByteNetwork(0))):
        original.save(model_path)
        loaded = LanguageModel.load(model_path)
        assert list(map(loaded.predict, texts)) == list(map(original.predict, texts))
        assert loaded.steps == original.steps


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(256, size=(6, 20), dtype=np.uint8)
    labels = np.arange(6) % 3
    network = ByteNetwork(3, filters_per_width=2)
    for name in ("embedding", "filters", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(float))

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    loss, gradients = network.loss_and_gradients(windows, labels)
    assert loss == pytest.approx(compute_loss())
    for parameter, gradient in zip(network.parameters, gradients, strict=True):
        perturbation = rng.normal(0, 1e-7, parameter.shape)
        if parameter is network.filters:
            perturbation *= parameter != 0
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize("language", SYLLABLES)
def test_model_learns_minority_languages_and_ignores_case(model, language):
    for seed in range(1000, 1020):
        predicted, score = model.predict(
            generate_text(seed, 30, language).upper().encode()
        )
        assert predicted == language
        assert score > 0.8


def test_prediction_uses_entire_long_text(model):
    text = f"{generate_text(1, 5000, 'north')} {generate_text(2, 20_000, 'south')}"
    assert model.predict(text.encode()) == ("south", pytest.approx(0.8, abs=0.05))


def test_tie_resolves_to_first_language():
    network = ByteNetwork(2)
    network.output[:] = 0
    assert LanguageModel(("a", "b"), network).predict(b"text") == ("a", 0.5)


def test_held_out_accuracy_without_label_or_metadata_leakage(spark, data_dir, tmp_path):
    ground_truth = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist()
    masked_label = (
        F.when(in_fold(2, 4), "hidden").otherwise(F.col("lang")).alias("lang")
    )
    docs = read_table(spark, data_dir / "sf0.01", "documents").select(
        "doc_id", "text", masked_label
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = collect_by_id(
        language_predictions(spark, tmp_path).filter("held_out"), "lang_pred"
    )
    is_correct = [
        predictions[doc["doc_id"]] == doc["lang"]
        for doc in ground_truth
        if doc["doc_id"] in predictions
    ]
    assert len(is_correct) > 200
    assert np.mean(is_correct) >= 0.97
    assert "hidden" not in predictions.values()


def test_handles_edge_case_rows(spark, model):
    records = [
        (i, text, "north" if i % 2 else None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [
        (20, "12 + 3 = 🙂", "maths"),
        *[(21, "kaki", "north")] * 2,
        (None, "kaki", "other"),
    ]
    docs = with_conflicting_columns(
        table(spark, records, LABELLED_SCHEMA), "lang_pred", "lang_score", "example"
    )
    edge_case_model = fit_language_model(docs)
    assert edge_case_model.languages == ("north",)
    for fitted_model in (model, edge_case_model):
        result_df = identify_languages(docs, fitted_model)
        predictions = result_df.collect()
        assert [row.doc_id for row in predictions] == [doc[0] for doc in records]
        assert [row.doc_id for row in predictions if row.lang_pred == "und"] == [
            0,
            1,
            2,
            20,
        ]
        assert all(
            (row.lang_score == 0) == (row.lang_pred == "und") for row in predictions
        )
        assert column_values_preserved(result_df)


def test_handles_empty_training_set(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    empty_model = fit_language_model(empty_df)
    assert empty_model.predict(b"text") == ("und", 0)
    assert identify_languages(empty_df, empty_model).isEmpty()
