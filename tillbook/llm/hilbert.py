"""Hilbert curve indexing in any number of dimensions.

See Skilling, "Programming the Hilbert Curve" (AIP Conference Proceedings 707, 2004).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return each point's Hilbert index, given an array of ``bits``-bit coordinates per axis."""
    axes = np.array(coordinates, np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    # Undo each sub-cube's reflections and axis swaps, from the coarsest level to the finest.
    for level in levels:
        for axis in axes:
            is_upper = axis & level != 0
            swap_mask = np.where(is_upper, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_upper, level - 1, swap_mask)
            axis ^= swap_mask

    # Interleaving the bits of the axes gives the Gray code of the index; decode it.
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index
