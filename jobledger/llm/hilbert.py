"""Shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# A key has AXES * BITS bits and must fit a signed 64-bit integer.
AXES = 10
BITS = 6

# Drop directions below this fraction of the largest spread: rounding error would decide their bins.
_MIN_SPREAD = 1e-4


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of grid coordinates.

    Based on Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coords.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    gray = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


@dataclass(frozen=True)
class HilbertCurve:
    """Projects vectors onto a few directions, bins each by its `edges`, and shifts the grid."""

    directions: np.ndarray
    edges: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> Self:
        """Fit random directions, biased toward high sample variance, and their quantile bins.

        The bins cover half of each axis, at a random offset. Neighbours separated by a coarse
        boundary on one curve are therefore unlikely to be separated on the next.
        """
        rng = np.random.default_rng(seed)
        n_bins = 1 << BITS - 1
        scaled = sample / np.abs(sample).max()
        sketch = (scaled - scaled.mean(axis=0)).T @ rng.standard_normal(
            (len(sample), AXES)
        )
        directions, r_factor = np.linalg.qr(sketch)
        spreads = np.abs(r_factor.diagonal())
        directions = directions[:, spreads >= _MIN_SPREAD * spreads.max()]
        edges = np.quantile(
            sample @ directions, np.arange(1, n_bins) / n_bins, axis=0
        ).T
        return cls(directions, edges, rng.integers(0, n_bins, len(edges)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector."""
        projected = zip(self.edges, (vectors @ self.directions).T, strict=True)
        coords = np.stack(
            [np.searchsorted(edges, values) for edges, values in projected]
        )
        return hilbert_keys(coords + self.shifts[:, None], BITS)
