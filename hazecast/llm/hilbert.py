"""Shifted Hilbert curves over random projections of unit vectors."""

from dataclasses import dataclass

import numpy as np

_AXES, _BITS = 10, 6
# Shift each curve's grid by up to this fraction of its width so that cell boundaries differ.
_SHIFT = 0.2


@dataclass(frozen=True)
class Curves:
    """Projection direction, mean, standard deviation and grid shift for each curve and axis."""

    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> "Curves":
        """Fit ``n_curves`` curves with grids centred on a sample of unit vectors."""
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((sample.shape[1], n_curves * _AXES))
        projected = sample @ directions
        stds = np.maximum(projected.std(axis=0), 1e-9)
        return cls(
            directions, projected.mean(axis=0), stds, rng.random(n_curves * _AXES)
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index on each curve."""
        # The logistic function maps near-normal projections roughly uniformly onto the cells.
        uniform = (
            1
            + np.tanh(
                0.85 * (unit_vectors @ self.directions - self.centres) / self.spreads
            )
        ) / 2
        cells = ((1 - _SHIFT) * uniform + _SHIFT * self.shifts) * (2**_BITS - 1e-9)
        index = hilbert_index(cells.astype(np.uint8).reshape(-1, _AXES), _BITS)
        return index.reshape(len(unit_vectors), len(self.shifts) // _AXES)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            # If this bit is set, invert the first axis's low bits; else swap them with this axis's.
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask ^ swap_mask
            axis ^= swap_mask
    index, parity = np.zeros((2, len(cells)), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> bit & 1
            index = index << 1 | parity
    return index
