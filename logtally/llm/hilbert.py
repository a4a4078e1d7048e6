"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates.

    Each coordinate has `bits` bits, and a row may use at most 63 bits in total.
    """
    if cells.shape[1] * bits > 63:
        raise ValueError("a key has at most 63 bits")
    axes = np.array(cells.T, np.int64, order="C")
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]

    # From the coarsest level down, undo the reflection or rotation of each point's sub-cube.
    for level in levels:
        for axis in axes:
            is_upper = (axis & level) != 0
            swap_mask = np.where(is_upper, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_upper, level - 1, swap_mask)
            axis ^= swap_mask

    # The bits, interleaved level by level, now form the Gray code of the index.
    keys = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            parity ^= (axis >> bit) & 1
            keys = (keys << 1) | parity
    return keys
