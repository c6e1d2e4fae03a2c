"""Run every job on an empty corpus and on one with nulls and conflicting column names."""

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import Result, run_concurrently
from tillbook.llm.__main__ import JOBS

JOBS_BY_NAME = {job.__name__: job for job in JOBS}
TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(seed % 8) for seed in range(12))]
DOC_IDS = [-(2**63), -20, *range(len(TEXTS) - 3), 2**63 - 1]
TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string, n_chars long",
        [
            (i, text, "x" if i % 3 else None, None, None)
            for i, text in zip(DOC_IDS, TEXTS, strict=True)
        ],
    ),
    "labels": (
        "doc_id long, quality int",
        [(i, 1 if i > 8 else None) for i in DOC_IDS],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(i, [1e30, i % 3]) for i in DOC_IDS],
    ),
    "pages": (
        "page_id long, url string, html string",
        [(i, None, text) for i, text in zip(DOC_IDS, TEXTS, strict=True)],
    ),
}
CONFLICTING_COLUMNS = (
    "held_out",
    "score",
    "size",
    "shard",
    "slot",
    "rank",
    "kept",
    "target",
    "license",
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpora")
    for name, (schema, records) in TABLES.items():
        edge_case_df = with_conflicting_columns(
            table(spark, records, schema), *CONFLICTING_COLUMNS
        ).coalesce(2)
        edge_case_df.write.parquet(str(root / "odd" / f"{name}.parquet"))
        edge_case_df.limit(0).write.parquet(str(root / "empty" / f"{name}.parquet"))
    cases = [(name, corpus) for name in JOBS_BY_NAME for corpus in ("odd", "empty")]
    return run_concurrently(
        cases, lambda case: Result.of(JOBS_BY_NAME[case[0]](spark, root / case[1]))
    )


@pytest.mark.parametrize("name", JOBS_BY_NAME)
def test_job_returns_expected_ids_and_handles_empty_input(results, name):
    edge_case_result, empty_result = (
        results[name, corpus].result() for corpus in ("odd", "empty")
    )
    expected_ids = [-20] * 20 + [0] * 20 if name == "nearest_neighbours" else DOC_IDS
    assert sorted(row[0] for row in edge_case_result.rows) == expected_ids
    assert empty_result == (edge_case_result.columns, [])
