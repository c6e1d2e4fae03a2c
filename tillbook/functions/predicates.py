"""Filter predicates built from analysis parameters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; an empty input evaluates to false."""
    return reduce(or_, conditions, F.lit(False))


def like_any(text: Column, patterns: str | Sequence[str]) -> Column:
    """Return whether ``text`` matches any of the case-sensitive SQL ``LIKE`` patterns."""
    return any_of(text.like(pattern) for pattern in _as_list(patterns))


def is_in(column: str, values: str | Sequence[str]) -> Column:
    """Return whether ``column`` equals one of ``values``."""
    return F.col(column).isin(_as_list(values))


def price_between(lower_bound: float | None, upper_bound: float | None) -> Column:
    """Return whether ``usd_price`` is strictly between the bounds; ``None`` means unbounded.

    The bounds are compared as decimals to allow Parquet predicate pushdown.
    """
    predicate = F.lit(True)
    if lower_bound is not None:
        predicate &= F.col("usd_price") > Decimal(str(lower_bound))
    if upper_bound is not None:
        predicate &= F.col("usd_price") < Decimal(str(upper_bound))
    return predicate


def all_not_null(*columns: str) -> Column:
    """Return whether all ``columns`` are non-null.

    Unlike ``dropna``, this predicate is pushed down to the Parquet scan.
    """
    return ~any_of(F.col(name).isNull() for name in columns)


def is_delete() -> Column:
    """Return whether a change feed row is a delete. Any other ``op`` is an upsert."""
    return F.col("op").eqNullSafe("delete")


def _as_list(values: str | Sequence[str]) -> list[str]:
    return [values] if isinstance(values, str) else list(values)
