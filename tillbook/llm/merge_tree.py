"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a text piece.

Each leaf holds ``rank * width + position`` for the pair starting at that position, and each internal
node holds the minimum of its children, so the root identifies the leftmost lowest-rank pair. Tokens
form a doubly linked list. A merge updates the leaves of the merged, removed and preceding tokens.

Both merge functions take rows of token ids that begin and end with ``REMOVED_TOKEN`` and whose width
is a power of two. They merge in place, replacing each pair's right token with ``REMOVED_TOKEN``.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd

REMOVED_TOKEN = -1

_NO_RANK = (1 << 31) - 1


class PairRanks:
    """Lookup from a pair of token ids to the rank of their concatenation. Ranks are token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        # Missing pairs get index -1, which selects the trailing _NO_RANK sentinel.
        self._ranks = np.array([*pair_ranks.values(), _NO_RANK])

    def of(self, left: int, right: int) -> int:
        return self._by_pair.get(left << 32 | right, _NO_RANK)

    def of_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        return self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    @cached_property
    def _by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks[:-1].tolist(), strict=True))


def merge_piece(row: np.ndarray, ranks: PairRanks) -> None:
    """Apply BPE merges to one piece of any length in O(n log n) time."""
    width = len(row)
    arrays = (
        row,
        _build_trees(row[None], ranks),
        np.arange(-1, width - 1),
        np.arange(1, width + 1),
    )
    # Memoryviews are zero-copy and yield Python ints, which are faster than numpy scalars.
    ids, tree, prev_pos, next_pos = map(memoryview, arrays)
    while tree[1] < _NO_RANK * width:
        rank, merge_pos = divmod(tree[1], width)
        left = prev_pos[merge_pos]
        removed = next_pos[merge_pos]
        right = next_pos[removed]
        ids[merge_pos], ids[removed], next_pos[merge_pos], prev_pos[right] = (
            rank,
            REMOVED_TOKEN,
            right,
            merge_pos,
        )
        for position, pair_rank in (
            (left, ranks.of(ids[left], rank)),
            (merge_pos, ranks.of(rank, ids[right])),
            (removed, _NO_RANK),
        ):
            node = width + position
            min_value = pair_rank * width + position
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1


def merge_pieces(rows: np.ndarray, ranks: PairRanks) -> None:
    """Apply vectorized BPE merges to a batch, one merge per unfinished piece per iteration."""
    num_rows, width = rows.shape
    ids = rows.reshape(-1)
    tree = _build_trees(rows, ranks)
    prev_pos = np.arange(-1, rows.size - 1)
    next_pos = np.arange(1, rows.size + 1)
    # Offset of each piece in ``ids``; its tree starts at twice that offset.
    offsets = np.arange(num_rows) * width
    while (offsets := offsets[tree[2 * offsets + 1] < _NO_RANK * width]).size:
        tree_offsets = 2 * offsets
        rank, merge_pos = np.divmod(tree[tree_offsets + 1], width)
        merge_pos += offsets
        left = prev_pos[merge_pos]
        removed = next_pos[merge_pos]
        right = next_pos[removed]
        ids[merge_pos], ids[removed], next_pos[merge_pos], prev_pos[right] = (
            rank,
            REMOVED_TOKEN,
            right,
            merge_pos,
        )
        for flat_index, pair_rank in (
            (left, ranks.of_all(ids[left], rank)),
            (merge_pos, ranks.of_all(rank, ids[right])),
            (removed, _NO_RANK),
        ):
            position = flat_index - offsets
            node = width + position
            min_value = pair_rank * width + position
            for _ in range(width.bit_length()):
                tree_index = tree_offsets + node
                tree[tree_index] = min_value
                min_value = np.minimum(min_value, tree[tree_index ^ 1])
                node >>= 1


def _build_trees(rows: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Build and concatenate one segment tree per row. The children of node i are 2i and 2i + 1."""
    num_rows, width = rows.shape
    trees = np.zeros((num_rows, 2 * width), np.int64)
    trees[:, width:] = ranks.of_all(
        rows, np.roll(rows, -1, axis=1)
    ) * width + np.arange(width)
    while width > 1:
        level = trees[:, width : 2 * width]
        trees[:, width // 2 : width] = np.minimum(level[:, ::2], level[:, 1::2])
        width //= 2
    return trees.reshape(-1)
