from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    TEXT_SOURCE_SCHEMA,
    collect_by_id,
    column_values_preserved,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import make_large_scale_session, get_physical_plan, rows
from tillbook.llm.curriculum import (
    apply_curriculum,
    plan_curriculum,
    assign_schedules_round_robin,
)
from tillbook.llm.queries import curriculum_mix

SCHEDULE_SCHEMA = "source string, weights array<double>"


def corpus(spark, **counts):
    """Create a DataFrame with the given number of ten-word documents per source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return table(
        spark,
        [(i, "w " * 10, source) for i, source in enumerate(sources)],
        TEXT_SOURCE_SCHEMA,
    )


def reference_targets(sizes):
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted(sizes))}
    targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sample_corpus_meets_source_targets(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist()
    plan_by_id = {
        row.doc_id: row for row in curriculum_mix(spark, data_dir / "sf0.001").collect()
    }
    source_sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for doc in docs:
        row, source = plan_by_id[doc["doc_id"]], doc["source"]
        assert row.size == len(words(doc["text"]))
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        source_sizes[source] += row.size
        sampled_words[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = reference_targets(source_sizes)
    for row in plan_by_id.values():
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_words[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark):
    docs = corpus(spark, a=86, b=12, c=2)
    plan_df = plan_curriculum(docs, assign_schedules_round_robin(docs, [[1], [2], [3]]))
    assert {row.source: row.target for row in plan_df.collect()} == {
        "a": 580,
        "b": 360,
        "c": 60,
    }


def test_cumulative_source_counts_match_schedule_integrals(spark):
    schedules = {
        "fading": [3.0, 0.0],
        "late": [0.0, 0.0, 6.0],
        "dipping": [3.0, 0.0, 0.0, 6.0],
    }
    session = make_large_scale_session(spark)
    docs = corpus(session, fading=1200, late=300, dipping=300)
    plan_df = plan_curriculum(docs, table(session, schedules.items(), SCHEDULE_SCHEMA))
    mixed_df = apply_curriculum(docs, plan_df)
    assert "rangepartitioning(position" in get_physical_plan(mixed_df)
    mixed_rows = mixed_df.collect()
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    assert Counter(row.epoch for row in mixed_rows if row.source == "late") == {
        0: 300,
        1: 300,
    }
    for source, weights in schedules.items():
        for progress in (0.1, 0.4, 0.6, 0.9, 1.0):
            grid = np.linspace(0, progress, 2001)
            integral = np.trapezoid(
                np.interp(grid, np.linspace(0, 1, len(weights)), weights), grid
            )
            actual_count = sum(
                row.source == source and row.position <= progress for row in mixed_rows
            )
            assert actual_count == pytest.approx(600 * integral / 1.5, abs=0.51)


def test_plan_depends_on_seed_but_not_on_partitioning(spark):
    docs = corpus(spark, a=40, b=25)
    schedules_df = table(spark, [("a", [1.0, 0.5]), ("b", [2.0])], SCHEDULE_SCHEMA)
    baseline = collect_by_id(plan_curriculum(docs, schedules_df), "positions")
    assert (
        collect_by_id(plan_curriculum(docs.repartition(5), schedules_df), "positions")
        == baseline
    )
    assert (
        collect_by_id(plan_curriculum(docs, schedules_df, seed=1), "positions")
        != baseline
    )


def test_round_robin_orders_sources_by_code_point_with_nulls_last(spark):
    sources = ["", "Z", "a", "src10", "src2", "￿", "🙂", None]
    docs = table(
        spark, [(1, "", source) for source in reversed(sources)], TEXT_SOURCE_SCHEMA
    )
    actual = dict(rows(assign_schedules_round_robin(docs, [[1], [2], [3]])))
    assert [actual[source] for source in sources] == [
        [1],
        [2],
        [3],
        [1],
        [2],
        [3],
        [1],
        [2],
    ]


def test_handles_edge_case_rows(spark):
    records = [(1, None, "blank"), (2, " ", None), (3, "a b", None), (3, "a b", None)]
    records += [(None, "w " * 100_000, "long"), (5, "w " * 50_000, "unscheduled")]
    docs = with_conflicting_columns(
        table(spark, records, TEXT_SOURCE_SCHEMA), "size", "position", "epoch", "offset"
    )
    schedules_df = table(
        spark, [("blank", [1.0]), (None, [1.0]), ("long", [1.0])], SCHEDULE_SCHEMA
    )
    plan_df = plan_curriculum(docs, schedules_df)
    assert collect_by_id(plan_df, "size", "source_size", "target", "taken") == {
        1: (0, 0, 0, 0),
        2: (0, 4, 12, 0),
        3: (2, 4, 12, 6),
        None: (100_000, 100_000, 149_992, 100_000),
        5: (50_000, 50_000, 0, 0),
    }
    assert collect_by_id(plan_df, "rows") == {1: 1, 2: 1, 3: 2, None: 1, 5: 1}
    mixed_df = apply_curriculum(docs, plan_df)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {3: 6, None: 1}
    assert column_values_preserved(mixed_df)


def test_documents_with_null_ids_are_positioned_independently(spark):
    docs = table(
        spark,
        [(None, f"text {i}", "ab"[i % 2]) for i in range(120)],
        TEXT_SOURCE_SCHEMA,
    )
    mixed_df = apply_curriculum(
        docs, plan_curriculum(docs, assign_schedules_round_robin(docs, [[1], [3]]))
    )
    source_positions = {(row.source, row.position) for row in mixed_df.collect()}
    assert Counter(source for source, _ in source_positions) == {"a": 30, "b": 90}
    assert mixed_df.count() == 120


def test_report_preserves_duplicate_rows_with_their_own_text_sizes(spark, tmp_path):
    records = [*[(1, "a b", "only")] * 3, (1, "a b c", "only"), (2, None, "only")]
    table(spark, records, TEXT_SOURCE_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(row[:5] for row in curriculum_mix(spark, tmp_path).collect()) == [
        *[(1, 2, 9, 9, 2)] * 3,
        (1, 3, 9, 9, 3),
        (2, 0, 9, 9, 0),
    ]


def test_report_assigns_sequence_numbers_in_position_order(spark, tmp_path):
    corpus(spark, a=40, b=15, c=5).write.parquet(str(tmp_path / "documents.parquet"))
    session = make_large_scale_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    report = curriculum_mix(session, tmp_path).collect()
    position_sequence_pairs = [
        pair
        for row in report
        for pair in zip(row.positions, row.sequences, strict=True)
    ]
    assert [sequence for _, sequence in sorted(position_sequence_pairs)] == list(
        range(60)
    )
    assert {(row.taken, len(row.sequences)) for row in report} == {
        (10 * n, n) for n in range(4)
    }


def test_handles_empty_input(spark):
    docs = corpus(spark)
    assert apply_curriculum(
        docs, plan_curriculum(docs, assign_schedules_round_robin(docs, [[1]]))
    ).isEmpty()


@pytest.mark.parametrize(
    "given", [[[-1.0]], [[]], [None], [[1.0, None]], [[1.0], [1.0]]]
)
def test_rejects_invalid_schedule(spark, given):
    schedules_df = table(spark, [("a", weights) for weights in given], SCHEDULE_SCHEMA)
    with pytest.raises(Exception, match="needs one schedule"):
        plan_curriculum(corpus(spark, a=1), schedules_df)
