"""Hilbert curve positions for batches of grid points, with numpy."""

from __future__ import annotations

import numpy as np


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each grid cell along a Hilbert curve, as unsigned 64-bit keys.

    ``cells`` has one row per point and one column per dimension, with integers below
    ``2 ** bits``; dimensions times bits must not exceed 63. The coordinates are turned into
    the curve's transposed form by undoing, from the highest bit down, the exchanges and
    inversions that the curve applies inside each sub-cube, and then Gray-decoded.
    """
    n_dims = cells.shape[1]
    if n_dims * bits > 63:
        raise ValueError(f"{n_dims} dimensions of {bits} bits do not fit a 63-bit key")
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        high, low = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for d in range(n_dims):
            set_here = (x[d] & high) != 0
            swapped = np.where(set_here, np.uint64(0), (x[0] ^ x[d]) & low)
            x[0] = np.where(set_here, x[0] ^ low, x[0] ^ swapped)
            x[d] ^= swapped
    for d in range(1, n_dims):
        x[d] ^= x[d - 1]
    flips = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & np.uint64(1 << bit), np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= flips
    keys = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for d in range(n_dims):
            keys = (keys << one) | ((x[d] >> np.uint64(bit)) & one)
    return keys
