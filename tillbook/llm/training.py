"""Shared training utilities for small models: bounded deterministic sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SAMPLE_HASH_RANGE = 1 << 52
_MAX_LR_HALVINGS = 6


def sample_ids(
    docs: DataFrame, size: int, seed: int, by: str | None = None
) -> DataFrame:
    """Sample at most ``size`` distinct ``doc_id``s, stratified by ``by`` with equal quotas.

    The ids with the smallest hashes are selected, so the sample is independent of partitioning and
    row order. Rows with a null in either column are excluded.
    """
    stratum = F.col(by) if by else F.lit("all")
    ids = docs.select("doc_id", stratum.alias("stratum")).dropna()
    counts = dict(ids.groupBy("stratum").count().take(size + 1))
    if len(counts) > size:
        raise ValueError(f"{by} has more values than a sample of {size} rows can hold")
    if not counts:
        return ids.select("doc_id").limit(0)
    quota = size // len(counts)
    stratum_size = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("stratum")
    ]
    sample_key = (
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
    )
    # Pre-filter to about twice the quota to keep the sort small regardless of stratum size.
    candidates_df = ids.filter(sample_key * stratum_size < 2 * quota + 20).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("stratum").orderBy(sample_key, "doc_id")
    )
    sampled_df = candidates_df.withColumn("place", row_number).filter(
        F.col("place") <= quota
    )
    return sampled_df.select("doc_id").distinct()


def train_until_converged(
    parameters: Sequence[np.ndarray],
    compute_loss_and_gradients: Callable[[], tuple[float, Sequence[np.ndarray]]],
    *,
    rate: float,
    tolerance: float,
    round_steps: int,
) -> int:
    """Optimise ``parameters`` in place until the loss converges and return the step count.

    The learning rate is halved after each round whose mean loss fails to improve on the best by
    more than ``tolerance``. Training stops when even a small learning rate gives no improvement,
    which is guaranteed to happen if the loss is bounded below.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be above 0")
    optimiser = Adam(parameters)
    best_loss = np.inf
    halvings = 0
    while halvings < _MAX_LR_HALVINGS:
        mean_loss = 0.0
        for _ in range(round_steps):
            loss, gradients = compute_loss_and_gradients()
            optimiser.step(gradients, rate / 2**halvings)
            mean_loss += float(loss) / round_steps
        if mean_loss < best_loss - tolerance:
            best_loss = mean_loss
        else:
            halvings += 1
    return optimiser.steps


class Adam:
    """Adam optimiser that updates parameters in place; see Kingma and Ba, "Adam" (ICLR 2015)."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self.steps += 1
        rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
