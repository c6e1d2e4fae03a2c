"""Mix sources using weights that vary over the course of training.

A schedule defines a source's weight at evenly spaced points from the start of training to its end,
with linear interpolation between them. Its integral determines the source's total word count, and
its cumulative integral determines when those words are used. Each source's documents are shuffled
with a seed, then positioned where the source's cumulative demand reaches their word offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.names import unique_column_name
from tillbook.llm.columns import let, text_or_empty, split_words
from tillbook.llm.ordering import with_offsets, with_stored_order
from tillbook.operators.skew import join_aggregated, lookup
from tillbook.storage.publish import materialize

_DOCUMENT_KEY = ("doc_id", "source", "text_hash")


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how often and at which positions each document appears in training.

    ``schedules`` has one row per ``source`` with an array of ``weights``; a single weight means a
    constant schedule. The budget, ``budget_fraction`` times the total word count, is allocated to
    sources in proportion to their mean weights. Each source is capped at ``max_epochs`` times its
    size, and any excess is redistributed to the other sources.

    Returns ``doc_id``, ``source``, ``text_hash``, the number of ``rows`` with that key, the text's
    ``size`` in words, ``source_size``, the source's ``target``, the words ``taken`` from each row
    across epochs, and the ``positions`` of the copies between 0 and 1. Documents are never split,
    so each source's total is within half a document of its target.

    A null source is treated as a regular source, and a source without a schedule has target 0. Null
    and empty texts have size 0 and are never selected. Different texts with the same id, including
    null, are separate documents. Duplicate rows each count and are scheduled together as one
    document. Empty input produces an empty plan, and other columns are ignored.
    """
    if budget_fraction < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    size = F.col("size")
    total_words = F.col("size") * F.col("rows")
    word_counts = docs.select(
        *_identity(), F.size(split_words(text_or_empty())).alias("size")
    )
    agg_exprs = F.max(size).cast("long").alias("size"), F.count("*").alias("rows")
    doc_sizes = materialize(word_counts.groupBy(*_DOCUMENT_KEY).agg(*agg_exprs))
    sort_keys = [
        "source",
        F.xxhash64("doc_id", "text_hash", F.lit(seed)),
        "doc_id",
        "text_hash",
    ]
    doc_offsets = materialize(
        with_offsets(doc_sizes, sort_keys, total_words).withColumn(
            "key", _source_join_key()
        )
    )

    source_sizes = doc_offsets.groupBy("key").agg(
        F.sum(total_words).alias("source_size"), F.min("offset").alias("source_start")
    )
    sources = materialize(
        join_aggregated(source_sizes, _integrate_schedules(schedules), "key").fillna(
            {"weight": 0.0}
        )
    )
    targets = sources.withColumn(
        "target", _target_word_count(sources, budget_fraction, max_epochs)
    )

    midpoint = F.col("offset") - F.col("source_start") + total_words / 2
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    midpoints = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + midpoint
    )
    selected = F.filter(
        midpoints, lambda offset: (offset < F.col("target")) & (size > 0)
    )
    return lookup(doc_offsets, targets, "key", "inner").select(
        *_DOCUMENT_KEY,
        "rows",
        "size",
        "source_size",
        "target",
        (F.size(selected) * size).alias("taken"),
        F.transform(
            selected, lambda offset: _inverse_schedule_cdf(offset / F.col("target"))
        ).alias("positions"),
    )


def apply_curriculum(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return documents in training order, one row per copy with its ``epoch`` and ``position``.

    Uses a range-partitioned sort, breaking ties by source and id.
    """
    key_col = unique_column_name(docs, "key")
    positions_col = unique_column_name(docs, "positions")
    doc_positions = plan.select(
        F.struct(*_DOCUMENT_KEY).alias(key_col), F.col("positions").alias(positions_col)
    )
    copies = F.posexplode(positions_col).alias("epoch", "position")
    keyed = docs.drop("epoch", "position").withColumn(key_col, F.struct(*_identity()))
    mixed = (
        join_aggregated(keyed, doc_positions, key_col, "inner")
        .select("*", copies)
        .drop(key_col, positions_col)
    )
    return mixed.orderBy("position", "source", "doc_id")


def audit_curriculum(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return ``plan`` with ``taken`` and ``positions`` recomputed from the sorted output.

    ``sequences`` holds each copy's zero-based index in training order. Duplicate rows are adjacent
    and use the index of the first. The sorted output is materialized without its texts.
    """
    key = F.struct(*_DOCUMENT_KEY).alias("key")
    mixed = apply_curriculum(docs.select(*_identity(), "text"), plan).drop("text")
    copies = with_stored_order(materialize(mixed)).groupBy(
        *_DOCUMENT_KEY, "epoch", "position"
    )
    epoch_stats = copies.agg(
        F.count("*").alias("copies"), F.min("sequence").alias("sequence")
    )
    observed = epoch_stats.groupBy(key).agg(
        F.sum("copies").alias("copies"),
        F.sort_array(F.collect_list("position")).alias("positions"),
        F.sort_array(F.collect_list("sequence")).alias("sequences"),
    )
    audit_cols = {
        name: F.coalesce(name, F.array()) for name in ("positions", "sequences")
    }
    audit_cols["taken"] = (F.zeroifnull("copies") / F.col("rows")).cast("long") * F.col(
        "size"
    )
    planned = plan.drop("taken", "positions").select("*", key)
    return (
        join_aggregated(planned, observed, "key")
        .withColumns(audit_cols)
        .select(*plan.columns, "sequences")
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` to sources round-robin, in code point order with null last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_offsets(sources, [F.col("source").asc_nulls_last()], F.lit(1))
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return ranked.select(
        "source", schedule_array[F.col("offset") % len(schedules)].alias("weights")
    )


def _identity() -> list[Column]:
    return [
        F.col("doc_id"),
        F.col("source"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def _source_join_key() -> Column:
    """Return a null-safe join key for the source."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``weights``, mean ``weight`` and cumulative trapezoidal ``areas``."""
    raw_weights = F.first(F.col("weights").cast("array<double>"))
    is_valid = F.forall(
        raw_weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    error_message = (
        "a source needs one schedule of finite weights that are not negative"
    )
    validated_weights = F.when(
        is_valid & (F.size(raw_weights) > 0) & (F.count("*") == 1),
        F.when(F.size(raw_weights) == 1, F.concat(raw_weights, raw_weights)).otherwise(
            raw_weights
        ),
    ).otherwise(F.raise_error(error_message))

    weights = F.col("weights")
    num_segments = F.size(weights) - 1
    areas = F.aggregate(
        F.sequence(F.lit(1), num_segments),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    return (
        schedules.groupBy(_source_join_key().alias("key"))
        .agg(validated_weights.alias("weights"))
        .withColumn("areas", areas)
        .withColumn("weight", F.element_at("areas", -1) / num_segments)
    )


def _target_word_count(
    sources: DataFrame, budget_fraction: float, max_epochs: int
) -> Column:
    """Allocate the word budget across sources by water-filling.

    Increases the words per unit of weight until no further source reaches its cap.
    """
    weight = F.col("weight")
    cap = max_epochs * F.col("source_size")
    level = 0.0
    while True:
        is_capped = level * weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            # Decimal sums are order-independent, which keeps reruns deterministic.
            F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))).cast("double"),
        ).first()
        next_level = (
            (budget_fraction * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return F.least(level * weight, cap.cast("double"))
        level = next_level


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Return the training position at which a source reaches ``fraction`` of its target."""
    weights, areas = F.col("weights"), F.col("areas")
    num_segments = F.size(weights) - 1
    target_area = fraction * F.element_at(areas, -1)

    def solve_in_segment(segment: Column) -> Column:
        remaining = target_area - areas[segment]
        weight = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        # Solve weight * x + slope * x^2 / 2 = remaining in a form that also holds for zero slope.
        end_weight = F.sqrt(
            F.greatest(weight * weight + 2 * slope * remaining, F.lit(0.0))
        )
        return (
            segment
            + F.coalesce(F.try_divide(2 * remaining, weight + end_weight), F.lit(0.0))
        ) / num_segments

    return let(
        F.size(
            F.filter(F.slice(areas, 1, num_segments), lambda area: area <= target_area)
        )
        - 1,
        solve_in_segment,
    )
