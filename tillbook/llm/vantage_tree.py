"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces"
(SODA 1993). Queries traverse the tree in batches, so every step is vectorized.

Over all 64 bits, distances concentrate around 32, and a query with a search radius of 4 must visit
both branches two thirds of the time. The search is therefore split across several trees. Each
measures distance on its own subset of the bits, where a search radius of 1 or 0 is sufficient, and
together they still find every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ALL_BITS = np.uint64(2**64 - 1)
_VANTAGE_TRIALS = 4
# A split with a smaller fraction on either side is too unbalanced to justify a tree level.
_MIN_SPLIT_FRACTION = 0.1


class HammingBall(NamedTuple):
    """The fingerprints within Hamming distance ``reach`` of a query on the bits in ``mask``."""

    mask: np.uint64
    reach: int


class _Branch(NamedTuple):
    """An internal node. Points within ``radius`` of ``vantage`` belong to the ``inner`` subtree.

    A leaf is represented by its index.
    """

    ball: HammingBall
    vantage: np.uint64
    radius: int
    inner: _Branch | int
    outer: _Branch | int


def covering_balls(max_distance: int) -> list[HammingBall]:
    """Return balls on disjoint bit masks that together cover all points within ``max_distance``."""
    num_balls = max_distance // 2 + 1
    masks = (
        np.uint64(sum(1 << bit for bit in range(i, 64, num_balls)))
        for i in range(num_balls)
    )
    return [
        HammingBall(mask, min(1, max_distance - 2 * i)) for i, mask in enumerate(masks)
    ]


class VantageTree:
    """Partitions the fingerprint space into leaves of at most ``leaf_size`` distinct ``points``.

    A search is guaranteed to find any point within ``max_distance`` of a query and inside its
    ``ball``. Nodes fall back to all 64 bits when the ball's mask no longer separates the points.
    """

    def __init__(
        self, points: np.ndarray, leaf_size: int, max_distance: int, ball: HammingBall
    ):
        self.points = points
        self.reach = max_distance
        self.ball = ball
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(np.arange(len(points)), leaf_size)

    def visit(
        self, queries: np.ndarray, overlap: bool = True
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf index with the indices of the queries that may have a match in it.

        By the triangle inequality, the distances from a vantage point to a query and to its match
        differ by at most the search radius. If ``overlap`` is false, each query is routed only to
        the leaf that contains it.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_ids = stack.pop()
            if not query_ids.size:
                continue
            if isinstance(node, int):
                yield node, query_ids
                continue
            distances = np.bitwise_count(
                (queries[query_ids] ^ node.vantage) & node.ball.mask
            )
            search_radius = node.ball.reach if overlap else 0
            stack.append(
                (node.outer, query_ids[distances > node.radius - search_radius])
            )
            stack.append(
                (node.inner, query_ids[distances <= node.radius + search_radius])
            )

    def pairs(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per leaf, the query and point indices of pairs within the maximum distance."""
        for leaf_id, query_ids in self.visit(queries):
            point_ids = self.leaves[leaf_id]
            is_match = (
                np.bitwise_count(self.points[point_ids, None] ^ queries[query_ids])
                <= self.reach
            )
            point_pos, query_pos = np.divmod(np.flatnonzero(is_match), len(query_ids))
            if query_pos.size:
                yield query_ids[query_pos], point_ids[point_pos]

    def _grow(self, point_ids: np.ndarray, leaf_size: int) -> _Branch | int:
        if len(point_ids) <= leaf_size:
            self.leaves.append(point_ids)
            return len(self.leaves) - 1
        for ball in (self.ball, HammingBall(_ALL_BITS, self.reach)):
            vantage, radius, is_inner = _split(self.points[point_ids], ball.mask)
            if _MIN_SPLIT_FRACTION <= is_inner.mean() <= 1 - _MIN_SPLIT_FRACTION:
                break
        inner, outer = (
            self._grow(point_ids[side], leaf_size) for side in (is_inner, ~is_inner)
        )
        return _Branch(ball, vantage, radius, inner, outer)


def _split(points: np.ndarray, mask: np.uint64) -> tuple[np.uint64, int, np.ndarray]:
    """Return a vantage point, the most balanced split radius, and a mask of the inner points."""
    candidates = points[np.linspace(0, len(points) - 1, _VANTAGE_TRIALS).astype(int)]
    distances = np.bitwise_count((candidates[:, None] ^ points) & mask)
    # Higher distance variance means fewer queries fall near the split boundary.
    best = distances.var(axis=1).argmax()
    cumulative_counts = np.bincount(distances[best]).cumsum()
    radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
    return candidates[best], radius, distances[best] <= radius
