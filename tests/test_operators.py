"""Tests comparing the skew-aware operators with naive reference implementations."""

import itertools
import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_large_scale_session,
    to_multiset,
    day,
    get_physical_plan,
    rows,
)
from tillbook.operators import ranking
from tillbook.operators.components import find_connected_components
from tillbook.operators.intervals import count_open_intervals_per_day
from tillbook.operators.sequences import SkewAwareWindow, explode_count
from tillbook.operators.skew import (
    hot_keys_from_counts,
    estimate_hot_keys,
    is_broadcastable,
    lookup,
    salted_join,
)


@pytest.fixture(scope="module")
def large(spark):
    session = make_large_scale_session(spark, hot_key_rows=1_000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def make_skewed_df(session, hot_key):
    """Build a 30,000-row DataFrame where a third of the rows are duplicates of ``hot_key``."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key).cast("long")).otherwise(
        F.col("id")
    )
    return session.range(30_000, numPartitions=32).select(key.alias("key"))


def largest_task_share(df) -> float:
    partition_sizes = [
        count for _, count in rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_frequent_keys_are_hot(large):
    assert list(estimate_hot_keys(make_skewed_df(large, 2), "key")) == [2]
    assert estimate_hot_keys(large.range(30_000), "id") == {}
    assert estimate_hot_keys(large.range(0), "id") == {}


def test_all_oversized_keys_are_salted_with_many_shuffle_partitions(spark):
    session = make_large_scale_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    counts_df = session.range(1_500, numPartitions=1).withColumn("count", F.lit(10**6))
    assert hot_keys_from_counts(counts_df, "id") == dict.fromkeys(range(1_500), 3)


def test_projections_of_same_column_share_cached_hot_keys(large):
    facts_df = make_skewed_df(large, 2)
    projected_df = facts_df.select(F.lit("more"), F.col("key").alias("renamed"))
    assert estimate_hot_keys(projected_df, "renamed") is estimate_hot_keys(
        facts_df, "key"
    )
    assert estimate_hot_keys(facts_df.filter("key != 2"), "key") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(large, how):
    facts_df = make_skewed_df(large, 2)
    lookup_df = large.range(0, 20_000, 2).select(
        F.col("id").alias("key"), F.explode(F.lit([1, 2]))
    )
    assert to_multiset(lookup(facts_df, lookup_df, "key", how)) == to_multiset(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [2, None])
def test_lookup_distributes_duplicates_and_nulls_across_partitions(large, hot_key):
    facts_df = make_skewed_df(large, hot_key)
    lookup_df = large.range(20_000).toDF("key")
    assert largest_task_share(facts_df.join(lookup_df, "key", "left")) > 0.33
    assert largest_task_share(lookup(facts_df, lookup_df, "key")) < 0.15


def test_salted_lookup_recovers_from_lost_shuffle_output(large):
    start_shuffle_id = large.sparkContext._jsc.sc().newShuffleId()
    joined_df = lookup(
        make_skewed_df(large, 2), large.range(20_000).toDF("key"), "key", "inner"
    )
    counts_df = joined_df.groupBy(F.col("key") % 7).count()
    expected = to_multiset(counts_df)

    tracker = large._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffles = tracker.shuffleStatuses().iterator()
    lost_output_count = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        if shuffle._1() > start_shuffle_id:
            for map_index, map_status in list(enumerate(shuffle._2().mapStatuses()))[
                ::2
            ]:
                tracker.unregisterMapOutput(
                    shuffle._1(), map_index, map_status.location()
                )
                lost_output_count += 1
    assert lost_output_count
    assert to_multiset(counts_df) == expected


def test_broadcasts_only_tables_of_known_small_size(spark):
    small_df = spark.range(100)
    huge_df = spark.range(10**12)
    assert is_broadcastable(small_df)
    assert not is_broadcastable(huge_df.filter("id < 5"))
    assert not is_broadcastable(spark.createDataFrame([(1,)], "id long"))
    assert "BroadcastHashJoin" in get_physical_plan(lookup(huge_df, small_df, "id"))


def test_salted_join_rejects_join_types_that_preserve_replicated_side(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), "id", "full", {0: 2})


def test_salted_sort_distributes_ties_across_partitions(large):
    sorted_df = ranking.sort_with_salt(make_skewed_df(large, 2), ["key"])
    partition_sizes = Counter(rows(sorted_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) / 30_000 < 0.15
    assert rows(sorted_df) == sorted(rows(sorted_df))


@pytest.mark.parametrize("hot", [[], [0], [0, 1, 99, None]])
def test_skew_aware_window_result_is_independent_of_hot_keys(spark, hot):
    rng = random.Random(3)
    records = [
        (rng.choice([0, 0, 0, 1, 2, 3]), step, rng.choice([None, None, -1, 5]))
        for step in range(80)
    ]
    expected = []
    for _, group in itertools.groupby(sorted(records), key=lambda record: record[0]):
        group = list(group)
        values = [None, *(value for _, _, value in group), None]
        for position, record in enumerate(group, start=1):
            non_null_values = [
                value for value in values[: position + 1] if value is not None
            ]
            running_total = sum(non_null_values) if non_null_values else None
            expected.append(
                (*record, running_total, values[position - 1], values[position + 1])
            )
    window = SkewAwareWindow(
        "key",
        ["step"],
        totals={"total": "value"},
        previous={"before": "value"},
        following={"after": "value"},
    )
    df = spark.createDataFrame(records, "key long, step long, value long")
    assert to_multiset(window.apply(df, hot)) == to_multiset(expected)


def test_explode_count_has_no_gaps_across_blocks(spark):
    counts = {1: 0, 2: 1, 3: 4, 4: 5, 5: 13}
    df = spark.createDataFrame(list(counts.items()), "key long, n long")
    expected = [(key, i + 1) for key, count in counts.items() for i in range(count)]
    assert to_multiset(explode_count(df, "n", block=4)) == to_multiset(expected)


def test_global_rank_handles_ties_across_score_buckets(spark):
    rng = random.Random(4)
    scores = [Decimal(rng.randint(-300_000, 900_000)) / 100 for _ in range(150)]
    scores += [Decimal(0)] * 100 + [
        Decimal(1_000),
        Decimal("999.99"),
        Decimal(-1_000),
    ] * 2
    df = make_large_scale_session(spark).createDataFrame(
        [(s,) for s in scores], "score decimal(22,2)"
    )
    expected = [(score, 1 + sum(other > score for other in scores)) for score in scores]
    assert to_multiset(ranking.with_global_rank(df, "score", "rank")) == to_multiset(
        expected
    )


def test_dense_top_k_keeps_all_ties_and_null_groups(spark):
    records = [("a", 9)] * 20 + [
        ("a", 7),
        ("a", 1),
        (None, 3),
        (None, None),
        ("null", 5),
    ]
    df = make_large_scale_session(spark).createDataFrame(
        records, "team string, score long"
    )
    expected = [("a", 9, 1)] * 20 + [
        ("a", 7, 2),
        (None, 3, 1),
        (None, None, 2),
        ("null", 5, 1),
    ]
    assert to_multiset(
        ranking.dense_top_k_per_group(df, "team", "score", 2, "rank")
    ) == to_multiset(expected)


def test_max_row_per_key_orders_nulls_lowest_and_strings_by_code_point(spark):
    records = [(1, None, "z"), (1, -5, None), (2, 0, "～"), (2, 0, "🎧"), (2, 0, "a")]
    df = spark.createDataFrame(records, "key long, number long, text string")
    assert to_multiset(ranking.max_row_per_key(df, ["key"])) == to_multiset(
        [(1, -5, None), (2, 0, "🎧")]
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = random.Random(5)
    chain = rng.sample(range(100), 100)
    star = range(200, 260)
    edges = [
        *itertools.pairwise(chain),
        *((node, 259) for node in star),
        (300, 300),
        (401, 400),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in star[1:]
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert to_multiset(components_df) == to_multiset([*expected, (401, 400)])


def test_open_interval_counts_match_naive_daily_count(spark):
    rng = random.Random(6)
    days = [day("2021-01-01") + timedelta(offset) for offset in range(60)]
    records = [
        (
            rng.choice(days[10:50:13]),
            rng.choice([*days, None]),
            rng.choice([*days, None]),
        )
        for _ in range(25)
    ]
    expected = [
        (
            date,
            sum(
                bool(start and start <= date and not (end and end <= date))
                for _, start, end in records
            ),
        )
        for date in days[10:50]
    ]
    df = spark.createDataFrame(records, "day date, start date, end date")
    assert to_multiset(
        count_open_intervals_per_day(df, "day", {"n": (F.col("start"), F.col("end"))})
    ) == to_multiset(expected)
