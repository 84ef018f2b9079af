"""Compute Hilbert curve indices using Skilling's transform (2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index for each row of grid coordinates, which must all be below ``2 ** bits``.

    Consecutive indices map to adjacent cells. The number of dimensions times ``bits`` must be at most 63.
    """
    axes = coords.astype(np.int64).T.copy()
    if len(axes) * bits > 63:
        raise ValueError("a Hilbert key has at most 63 bits")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    gray = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | (axis >> level) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray
