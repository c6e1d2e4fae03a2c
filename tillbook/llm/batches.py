"""Split Arrow batches into slices to limit how much data a task processes at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def iter_slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``values`` without splitting any text or list.

    Excluding its last element, each slice has fewer than ``slice_size`` bytes or list items.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy()
    slice_ids = (lengths.cumsum(dtype=np.int64) - lengths) // slice_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    for start, end in pairwise(boundaries):
        yield values[start:end]


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    slice_size: int,
) -> Column:
    """Apply ``func`` per slice in an Arrow UDF, yielding each result before computing the next."""

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_size))

    # Mark as nondeterministic so Spark does not inline the call into every expression that uses it.
    return apply_to_slices.asNondeterministic()(values)
