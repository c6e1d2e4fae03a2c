"""Deterministic means and rates that do not depend on Spark's summation order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_DECIMAL = "decimal(38,2)"


def ratio(numerator: Column, denominator: Column, scale: int | None = None) -> Column:
    """Return the quotient as a double, rounded to ``scale`` if given; null on division by zero."""
    if scale is None:
        return F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return decimal_ratio(numerator, denominator, scale).cast("double")


def percent(part: Column, total: Column, scale: int) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return ratio(part.cast(_WIDE_DECIMAL) * 100, total, scale)


def decimal_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide counts or monetary sums with exact decimal arithmetic, rounding half away from zero.

    Spark's division already rounds its result, and double rounding can be off by a cent.
    To avoid this, the quotient is truncated to ``scale + 1`` decimal places and rounded once.
    """
    scaled = numerator.cast(_WIDE_DECIMAL) * 10 ** (scale + 1)
    quotient = F.when(
        denominator != 0,
        F.call_function("div", scaled, denominator.cast(_WIDE_DECIMAL)),
    )
    return F.round(quotient * F.lit(Decimal(1).scaleb(-scale - 1)), scale)
