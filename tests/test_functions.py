"""Tests that compare column expressions with plain Python reference results."""

import math
import random
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import day, rows
from tillbook.functions.dates import WEEKDAYS, month_boundaries_between, period_start
from tillbook.functions.predicates import like_any
from tillbook.functions.products import (
    BRANDS_ANY_CASE,
    BRANDS_BY_PREFIX,
    brand,
    clean_product_name,
)
from tillbook.functions.ratios import percent, ratio


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return float(Fraction(units if value >= 0 else -units, 10**places))


@pytest.mark.parametrize("places", [2, 3, 4])
def test_ratio_rounding_matches_exact_arithmetic(spark, places):
    rng = random.Random(places)
    pairs = [
        (
            Decimal(rng.randint(-(10**7), 10**7)) / 100,
            rng.choice([-8, 2, 3, 8, 40, 7919]),
        )
        for _ in range(500)
    ]
    # At each scale, this ratio is below the rounding midpoint by less than Spark's division can resolve.
    pairs += [(Decimal(5 * 10 ** (17 - places)) - Decimal("0.01"), 10**18)]
    df = spark.createDataFrame(pairs, "top decimal(38,2), bottom long")
    actual = rows(df.select(ratio(F.col("top"), F.col("bottom"), places)))
    assert actual == [
        (round_half_away_from_zero(Fraction(a) / b, places),) for a, b in pairs
    ]


def test_ratio_is_null_for_zero_denominator_or_null_input(spark):
    df = spark.createDataFrame([(1, 0), (None, 2), (1, None)], "top long, bottom long")
    numerator = F.col("top")
    denominator = F.col("bottom")
    result_df = df.select(
        ratio(numerator, denominator),
        ratio(numerator, denominator, 2),
        percent(numerator, denominator, 2),
    )
    assert rows(result_df) == [(None, None, None)] * 3


def test_weeks_start_on_configured_weekday(spark):
    dates = [day("2020-12-25") + timedelta(offset) for offset in range(15)]
    df = spark.createDataFrame([(date,) for date in dates], "day date")
    actual = rows(
        df.select(*(period_start("day", "week", week_start) for week_start in WEEKDAYS))
    )
    assert actual == [
        tuple(
            date - timedelta((date.weekday() - week_start) % 7)
            for week_start in range(7)
        )
        for date in dates
    ]


def test_period_start_rejects_unknown_grain_or_weekday():
    with pytest.raises(ValueError, match="grain"):
        period_start("day", "fortnight")
    with pytest.raises(ValueError, match="week_start"):
        period_start("day", "week", "someday")


def test_month_difference_counts_boundaries_not_elapsed_time(spark):
    date_ranges = [
        ("2021-01-31", "2021-02-01"),
        ("2021-01-01", "2021-01-31"),
        ("2021-03-01", "2019-12-31"),
    ]
    df = spark.createDataFrame(
        [(day(start), day(end)) for start, end in date_ranges], "start date, end date"
    )
    assert rows(df.select(month_boundaries_between("start", "end"))) == [
        (1,),
        (0,),
        (-15,),
    ]


def test_brand_rule_sets_differ_in_case_sensitivity_and_match_position(spark):
    expected = [
        ("APPLE iPhone", "Apple", "Unknown"),
        ("Macbook Air Laptop", "Apple", "Apple"),
        ("Macbook Pro", "unknown", "Apple"),
        ("Bose Soundbar", "Bose", "Unknown"),
        ("bose earbuds", "Bose", "Bose"),
        ("Samsung dock for ThinkPad", "ThinkPad", "Samsung"),
        (" Apple iPhone", "unknown", "Unknown"),
        (None, "unknown", "Unknown"),
    ]
    df = spark.createDataFrame([row[:1] for row in expected], "product_name string")
    assert (
        rows(df.select("*", brand(BRANDS_ANY_CASE), brand(BRANDS_BY_PREFIX)))
        == expected
    )


def test_clean_product_name_replaces_only_exact_matches(spark):
    # The second name is a synthetic corrupt variant.
    names = ['27in"" 4k gaming monitor', '27in"" 4K gaming monitor', None]
    df = spark.createDataFrame([(name,) for name in names], "product_name string")
    assert rows(df.select(clean_product_name())) == [
        ("27in 4K gaming monitor",),
        (names[1],),
        (None,),
    ]
    assert rows(df.select(clean_product_name({}))) == [(name,) for name in names]


def test_like_any_accepts_single_pattern_or_empty_list(spark):
    text = F.lit("abc")
    assert rows(spark.range(1).select(like_any(text, "x%"), like_any(text, []))) == [
        (False, False)
    ]
