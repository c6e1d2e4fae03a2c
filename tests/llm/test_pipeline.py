import hashlib

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SOURCE_SCHEMA,
    column_values_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows, run_concurrently
from tillbook.llm.tables import read_table
from tillbook.storage.publish import materialize

STAGES = dict(corpus_pipeline.STAGES)
LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a synthetic corpus and return its directory.

    It contains 200 clean documents, followed by low-quality text, a source of mostly short
    documents, and exact and near duplicates.
    """
    corpus_dir = tmp_path_factory.mktemp("corpus")
    records = [(i, generate_text(i, 60 + 10 * i), "abbbcc"[i % 6]) for i in range(200)]
    records += [
        (i, generate_text(i).upper().replace(" ", "$$$ "), "a") for i in range(300, 360)
    ]
    records += [
        (i, generate_text(i, 49 if i > 402 else 200), "stubs") for i in range(400, 430)
    ]
    records += [
        (500, records[5][1], "a"),
        (501, f"{records[199][1]} again", "c"),
        (502, None, None),
    ]
    table(spark, records, TEXT_SOURCE_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    positive_labels = [
        (doc_id, 1) for doc_id in (*range(0, 200, 2), *range(400, 430, 2))
    ]
    table(spark, positive_labels, LABEL_SCHEMA).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    stage_outputs = {}
    for name, stage in STAGES.items():
        stage_outputs[name] = docs = materialize(stage(spark, docs, corpus))
    return stage_outputs


def ids(docs):
    return sorted(row.doc_id for row in docs.select("doc_id").collect())


def test_each_filter_removes_only_expected_documents(outputs):
    clean_ids = list(range(200))
    assert ids(outputs["quality_classifier"]) == [
        *clean_ids,
        *range(400, 430),
        500,
        501,
    ]
    assert ids(outputs["quality_rules"]) == [*clean_ids, 500, 501]
    assert ids(outputs["simhash_near_dedup"]) == clean_ids


def test_mix_matches_source_weights(outputs):
    total_words = sum(
        len(row.text.split()) for row in outputs["simhash_near_dedup"].collect()
    )
    mixed_rows = outputs["source_mixing"].collect()
    for weight, source in enumerate("abc", 1):
        sampled_words = sum(
            len(row.text.split()) for row in mixed_rows if row.source == source
        )
        assert sampled_words == pytest.approx(total_words * weight / 6, abs=1025)


def test_end_to_end_run_encodes_documents_in_mix_order(spark, corpus, outputs):
    files = sorted(outputs["source_mixing"].inputFiles())
    mixed_rows = [row for file in files for row in spark.read.parquet(file).collect()]
    encoded_rows = corpus_pipeline.run(spark, corpus).orderBy("sequence").collect()
    assert [(row.sequence, row.doc_id, row.decoded_sha256) for row in encoded_rows] == [
        (index, row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for index, row in enumerate(mixed_rows)
    ]
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded_rows)


def test_resume_reruns_only_missing_or_stale_stages(spark, tmp_path, monkeypatch):
    executed_stages, failing_stages = [], {"second"}

    def make_stage(name):
        def stage(spark, docs, sf_dir):
            executed_stages.append(name)
            if name in failing_stages:
                raise InterruptedError
            return docs.withColumn("id", docs.id + 1)

        return name, stage

    def run_pipeline(*flags):
        executed_stages.clear()
        corpus_pipeline.main(
            ["--input", str(tmp_path), "--output", str(tmp_path / "out"), *flags]
        )
        return executed_stages

    def append_row(table_name):
        spark.range(1, numPartitions=1).write.parquet(
            str(tmp_path / f"{table_name}.parquet"), "append"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    append_row("documents")
    append_row("labels")
    with pytest.raises(InterruptedError):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline("--resume") == ["second"]
    assert run_pipeline("--resume") == []
    assert run_pipeline() == ["first", "second"]
    for changed_table in ("labels", "documents"):
        append_row(changed_table)
        assert run_pipeline("--resume") == ["first", "second"]
    assert rows(spark.read.parquet(str(tmp_path / "out" / "second"))) == [(2,), (2,)]


@pytest.fixture(scope="module")
def odd_outputs(spark, corpus):
    records = [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    records += [
        *[(20, generate_text(1), "a")] * 2,
        (None, generate_text(2), "a"),
        (22, generate_text(3, 50_000), None),
    ]
    conflicting_columns = (
        "quality_score",
        "kept",
        "n_words",
        "position",
        "token_ids",
        "carried_3",
    )
    edge_case_df = materialize(
        with_conflicting_columns(
            table(spark, records, TEXT_SOURCE_SCHEMA), *conflicting_columns
        )
    )
    inputs = {"odd": edge_case_df, "empty": materialize(edge_case_df.limit(0))}

    def run_stage(case):
        return materialize(STAGES[case[0]](spark, inputs[case[1]], corpus))

    return edge_case_df, run_concurrently(
        [(name, input_name) for name in STAGES for input_name in inputs], run_stage
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(odd_outputs, name):
    edge_case_df, results = odd_outputs
    result_df = results[name, "odd"].result()
    assert results[name, "empty"].result().isEmpty()
    copy_count = result_df.filter("doc_id = 20").count()
    assert copy_count == {"simhash_near_dedup": 1, "source_mixing": 6}.get(name, 2)
    if name == "bpe_encoding":
        assert result_df.count() == edge_case_df.count()
    else:
        assert result_df.dtypes == edge_case_df.dtypes
        assert column_values_preserved(result_df)
