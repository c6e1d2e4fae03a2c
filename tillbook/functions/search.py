"""Binary search over sorted bucket boundaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_index(value: Column, bounds: Column, num_bounds: int) -> Column:
    """Return the number of ``bounds`` less than or equal to ``value``, or 0 if ``value`` is null.

    ``bounds`` must be a sorted array of length ``num_bounds``. Uses binary search, so it scales
    to large arrays.
    """

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= value, index + step).otherwise(
            index
        )

    steps = [1 << bit for bit in reversed(range(max(num_bounds, 1).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
