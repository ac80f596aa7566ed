"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each register takes the minimum of an exponentially distributed hash over the set and stores its
truncated logarithm in one byte. Sketches are merged by element-wise maximum. Similar sets match in
many registers, so the registers support both LSH banding and Jaccard similarity estimation.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh32_intdigest

NUM_REGISTERS = 256

_BASE, _RATE, _TOP = 1.1, 20.0, 255
_ELEMENT_BATCH_SIZE = 512
_MULTIPLIERS = np.array(
    [xxh32_intdigest(b"", seed) | 1 for seed in range(NUM_REGISTERS)], np.uint32
)


def sketch(elements: np.ndarray) -> np.ndarray:
    """Compute the registers for a set of well-mixed 64-bit hashes. An empty set gives all zeros."""
    odd_hashes = elements.astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(NUM_REGISTERS, 2**32 - 1, np.uint32)
    for start in range(0, len(odd_hashes), _ELEMENT_BATCH_SIZE):
        permuted = odd_hashes[start : start + _ELEMENT_BATCH_SIZE, None] * _MULTIPLIERS
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    exponential = -np.log1p(-(min_hashes + 0.5) / 2**32) / _RATE
    return (
        np.floor(1 - np.log(exponential) / np.log(_BASE)).clip(0, _TOP).astype(np.uint8)
    )


def merge(registers: np.ndarray, other_registers: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(registers, other_registers)


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest band with a false negative rate at most ``miss_rate`` at ``similarity``."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (n for n in widths if (1 - similarity**n) ** (NUM_REGISTERS // n) <= miss_rate),
        default=1,
    )


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of set pairs, with one pair per input row.

    Uses the set sizes and the number of registers in which each sketch exceeds the other.
    """

    def __init__(
        self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ):
        self._counts = np.stack(
            [(a > b).sum(axis=1), (a < b).sum(axis=1), (a == b).sum(axis=1)]
        )
        self._shares = np.stack([size_a, size_b]) / (size_a + size_b)
        self._highest = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return each pair's log-likelihood at the given similarity."""
        exclusive_fractions = self._shares - self._shares[::-1] * similarity
        prob_greater = -np.log1p(-exclusive_fractions * (_BASE - 1) / _BASE) / np.log(
            _BASE
        )
        probabilities = np.vstack([prob_greater, 1 - prob_greater.sum(axis=0)])
        return (self._counts * np.log(np.maximum(probabilities, 1e-12))).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Find each pair's maximum-likelihood similarity by bisecting the concave log-likelihood."""
        low = np.zeros_like(self._highest)
        high = self._highest
        for _ in range(16):
            mid = (low + high) / 2
            is_increasing = self.log_likelihood(mid + 1e-7) > self.log_likelihood(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def may_reach(self, similarity: float, miss_rate: float) -> np.ndarray:
        """Return a mask of pairs that a likelihood-ratio test can't reject as below ``similarity``."""
        capped_mle = np.minimum(self.estimate(), similarity)
        return self.log_likelihood(similarity) - self.log_likelihood(
            capped_mle
        ) >= np.log(miss_rate)
