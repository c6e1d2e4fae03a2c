"""Document-level quality rules and host-level filtering.

Uses only built-in Spark expressions. ``with_quality_metrics`` works row by row and
``apply_host_rules`` consumes its output, so callers that need only the filter flags can drop the
texts between the two steps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from tillbook.operators.skew import lookup
from tillbook.storage.publish import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds. The first two are base rules, which reject a document outright."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3, 10)


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates. ``correlation`` is 1 / (alpha + beta + 1).

    Unlike alpha and beta, the correlation stays finite when there is no variance between hosts.
    """

    mean: float
    correlation: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> BetaPrior:
        """Fit the prior to per-host ``failures`` and ``documents`` by the method of moments.

        See Kleinman, "Proportions with Extraneous Variance" (JASA 1973).
        """
        num_hosts, num_docs, num_failures, failure_squares, document_squares = (
            host_stats.agg(
                F.count("*"),
                F.sum("documents"),
                F.sum("failures"),
                F.sum(F.pow("failures", 2) / F.col("documents")),
                F.sum(F.pow("documents", 2)),
            ).first()
        )
        mean = num_failures / num_docs if num_hosts else 0.0
        if num_hosts in (0, 1, num_docs) or mean in (0, 1):
            return cls(mean, 0.0)
        overdispersion = (failure_squares - num_failures * mean) / (
            mean * (1 - mean)
        ) - (num_hosts - 1)
        max_overdispersion = num_docs - document_squares / num_docs - (num_hosts - 1)
        # Round so the result does not depend on floating-point summation order.
        return cls(
            mean, round(min(max(overdispersion / max_overdispersion, 0.0), 1.0), 10)
        )

    def shrink(self, num_failures: Column, num_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        host_weight = self.correlation
        prior_weight = 1 - self.correlation
        return (host_weight * num_failures + prior_weight * self.mean) / (
            host_weight * num_docs + prior_weight
        )


def with_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and the flags ``base_failed`` (base rules) and ``rule_failed`` (any rule).

    - ``n_words`` and ``word_chars``: the word count and total word length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines`` and ``n_dup_lines``: lines containing a word, and duplicates of earlier ones.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.

    A null text is treated as empty: all its counts are 0 and it fails. Texts are processed without
    truncation, in O(n log n) time. Every row is evaluated independently, including duplicates.
    """
    num_words = F.col("n_words")
    num_chars = F.col("word_chars")
    min_mean_length, max_mean_length = rules.mean_word_length
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * num_words
    base_failed = (num_words < rules.min_words) | is_repetitive
    rule_failed = (
        base_failed
        | (F.col("n_symbols") > rules.max_symbols_per_word * num_words)
        | (F.col("n_dup_lines") > rules.max_duplicate_line_share * F.col("n_lines"))
        | ~num_chars.between(min_mean_length * num_words, max_mean_length * num_words)
    )
    doc_metrics = with_struct_fields(docs, _text_counts(text_or_empty()))
    return doc_metrics.withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    )


def apply_host_rules(
    doc_metrics: DataFrame, host_col: str = "source", *, max_failure_rate: float = 0.5
) -> DataFrame:
    """Add ``host_failure_rate``, ``host_rejected`` and ``kept`` to documents with quality metrics.

    The rate is the fraction of a host's documents that fail a rule, shrunk towards the global rate
    so that a small host is not rejected for a few bad pages. A document is kept if it passes the
    base rules and its host's rate is at most ``max_failure_rate``.

    A document with a null host has a null rate and only the base rules apply. Duplicate rows are
    all counted and returned. Empty input produces an empty result.
    """
    docs = materialize(doc_metrics.drop("host_failure_rate"))
    host_stats = materialize(
        docs.filter(F.col(host_col).isNotNull())
        .groupBy(F.col(host_col).alias("host"))
        .agg(
            F.count("*").alias("documents"), F.count_if("rule_failed").alias("failures")
        )
    )
    failure_rate = BetaPrior.fit(host_stats).shrink(
        F.col("failures"), F.col("documents")
    )
    host_rates = host_stats.select(
        F.col("host").alias(host_col), failure_rate.alias("host_failure_rate")
    )
    is_rejected = F.coalesce(
        F.col("host_failure_rate") > max_failure_rate, F.lit(False)
    )
    flag_cols = {
        "host_rejected": is_rejected,
        "kept": ~F.col("base_failed") & ~is_rejected,
    }
    return lookup(docs, host_rates, host_col).withColumns(flag_cols)


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _text_counts(text: Column) -> Column:
    def build_counts_struct(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(
            lines_with_words, lambda lines: build_counts_struct(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorts n-grams by hash first, which is cheap, then sorts only those with matching hashes by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << 31) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    candidates = _items_with_duplicate_keys(
        F.transform(starts, pack_hash_and_start), lambda x: F.shiftright(x, 32)
    )
    duplicates = _items_with_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda x: x["words"]
    )
    covered_positions = F.transform(
        duplicates, lambda x: F.sequence(x["start"], x["start"] + WINDOW_WORDS - 1)
    )
    count = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. The key must be their primary sort key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)
