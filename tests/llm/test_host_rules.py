import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SOURCE_SCHEMA,
    collect_by_id,
    column_values_preserved,
    generate_text,
    run_reference_sql,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import make_large_scale_session, to_multiset, get_physical_plan, rows
from tillbook.llm.host_rules import (
    BetaPrior,
    extract_host,
    apply_host_rules,
    with_quality_metrics,
)
from tillbook.llm.queries import host_rule_verdicts

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
HOST_STATS_SCHEMA = "documents long, failures long"


def plain_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é🙂",
        "#",
        "<&",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "a a a", "a a a a", "word " * 100_000]
    # Generate enough trigrams to cause 32-bit hash collisions.
    texts.append(" ".join(str(rng.random())[2:9] for _ in range(300_000)))
    actual = collect_by_id(
        with_quality_metrics(table(spark, enumerate(texts))), *COUNT_COLUMNS
    )
    assert actual == dict(enumerate(map(plain_counts, texts)))


def test_quality_rule_thresholds(spark):
    def make_unique_words(count, prefix="word"):
        return " ".join(f"{prefix}{i}" for i in range(count))

    half_repeated = f"{make_unique_words(25)} {make_unique_words(50, 'other')} {make_unique_words(25)}"
    expected_by_text = {
        make_unique_words(49): (True, True),
        make_unique_words(50): (False, False),
        half_repeated: (False, False),
        half_repeated.replace(" other0", ""): (True, True),
        make_unique_words(50, "#tag"): (False, True),
        make_unique_words(50, "interminable"): (False, True),
        make_unique_words(50).replace(" ", "\nmenu\n"): (False, True),
    }
    actual = collect_by_id(
        with_quality_metrics(table(spark, enumerate(expected_by_text))),
        "base_failed",
        "rule_failed",
    )
    assert actual == dict(enumerate(expected_by_text.values()))


def test_prior_fit_recovers_beta_distribution_of_host_failure_rates(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 60, 5000)
    failures = rng.binomial(doc_counts, rng.beta(2, 7, 5000))
    prior = BetaPrior.fit(
        table(
            spark,
            zip(doc_counts.tolist(), failures.tolist(), strict=True),
            HOST_STATS_SCHEMA,
        )
    )
    assert prior.mean == pytest.approx(2 / 9, abs=0.01)
    assert prior.correlation == pytest.approx(1 / 10, abs=0.01)


@pytest.mark.parametrize(
    ("hosts", "mean"),
    [
        ([], 0),
        ([(4, 1)], 0.25),
        ([(1, 1), (1, 0)], 0.5),
        ([(5, 5)] * 2, 1),
        ([(10, 2)] * 3, 0.2),
    ],
)
def test_hosts_without_overdispersion_are_pooled(spark, hosts, mean):
    assert BetaPrior.fit(table(spark, hosts, HOST_STATS_SCHEMA)) == BetaPrior(mean, 0)


def test_rejects_large_host_but_keeps_small_host_with_same_failure_rate(spark):
    host_counts = {"spam": (20, 40), "tiny": (1, 2), "hot": (290, 10)}
    host_counts |= {f"site{i}": (28, 2) for i in range(20)}
    records = [
        (generate_text(i, 60) if i < num_passing else "short", host)
        for host, (num_passing, num_failing) in host_counts.items()
        for i in range(num_passing + num_failing)
    ]
    docs = table(
        make_large_scale_session(spark),
        [(i, *record) for i, record in enumerate(records)],
        TEXT_SOURCE_SCHEMA,
    )
    evaluated_rows = apply_host_rules(with_quality_metrics(docs)).collect()
    assert len(evaluated_rows) == len(records)
    retained_counts = Counter(row.source for row in evaluated_rows if row.kept)
    assert retained_counts == {
        host: num_passing
        for host, (num_passing, _) in host_counts.items()
        if host != "spam"
    }


def test_handles_edge_case_rows(spark):
    records = [
        (1, generate_text(1), None),
        (2, None, None),
        (None, generate_text(2), "a"),
        (4, "", "a"),
    ]
    records += [(5, generate_text(3), "a")] * 2
    conflicting_columns = ("n_words", "kept", "host", "host_failure_rate")
    docs = with_conflicting_columns(
        table(spark, records, TEXT_SOURCE_SCHEMA), *conflicting_columns
    )
    evaluated_df = apply_host_rules(with_quality_metrics(docs))
    assert to_multiset(
        evaluated_df.select("doc_id", "host_failure_rate", "kept")
    ) == to_multiset(
        [(1, None, True), (2, None, False), (None, 0.25, True), (4, 0.25, False)]
        + [(5, 0.25, True)] * 2
    )
    assert column_values_preserved(evaluated_df)
    assert apply_host_rules(
        with_quality_metrics(table(spark, [], TEXT_SOURCE_SCHEMA))
    ).isEmpty()


def test_extracts_host_from_url(spark):
    expected_by_url = {
        "https://WWW.Example.org:8080/a?b": "example.org",
        "not a url": None,
        None: None,
    }
    result_df = table(spark, zip(expected_by_url), "url string").select(
        "url", extract_host(F.col("url"))
    )
    assert dict(rows(result_df)) == expected_by_url


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    assert to_multiset(host_rule_verdicts(spark, input_dir)) == to_multiset(
        run_reference_sql(input_dir, "host_rule_verdicts")
    )


def test_quality_metrics_use_no_python_udfs_or_shuffles(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(with_quality_metrics(docs))
    )
