"""SetSketch (Ertl 2021): MinHash minima quantized to exponentially spaced levels.

Register ``i`` of a set is the maximum over its elements of ``floor(1 - log(x_i) / log(BASE))``, where each ``x_i`` is
an exponentially distributed hash. The sketch of a union is the element-wise maximum of the registers. A register's
collision probability is at least the sets' Jaccard similarity, which can be estimated by comparing their registers.
"""

import math
from dataclasses import dataclass

import numpy as np

from signalmill.llm.words import mix64

# With this base and exponential rate, 16-bit registers support sets of up to 1e18 elements.
BASE, RATE = 1.001, 20
REGISTER_TYPE = np.dtype("<u2")
REGISTER_BUDGET = 200
# Maximum probability that a pair exactly at the threshold shares no band. It falls steeply above the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-6
# Reject a pair if the threshold is less likely than the estimate by this log-likelihood ratio (six sigma).
REJECTION_LOG_RATIO = 18
SEARCH_STEPS = 24


@dataclass(frozen=True)
class Banding:
    """LSH banding: sketches are a candidate pair if all ``width`` registers match in any of their ``bands``."""

    bands: int
    width: int

    @property
    def registers(self) -> int:
        return self.bands * self.width

    @classmethod
    def for_threshold(cls, threshold: float) -> "Banding":
        """Return the most selective banding within the register budget that meets ``MAX_FALSE_NEGATIVE_RATE``."""

        def build_banding(width: int) -> Banding:
            collision_prob = min(threshold**width, 1 - MAX_FALSE_NEGATIVE_RATE)
            return cls(
                math.ceil(
                    math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-collision_prob)
                ),
                width,
            )

        width = 1
        while build_banding(width + 1).registers <= REGISTER_BUDGET:
            width += 1
        return build_banding(width)


def build_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Build one row of registers per set of well-mixed 64-bit hashes. Empty sets produce all zeros."""
    multipliers = (
        mix64(np.arange(1, num_registers + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    keys = (elements >> 32).astype(np.uint32) | 1
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    permuted = np.empty_like(keys)
    minima = np.empty((num_registers, len(starts)), np.uint32)
    for multiplier, register_minima in zip(multipliers, minima):
        np.minimum.reduceat(
            np.multiply(keys, multiplier, out=permuted), starts, out=register_minima
        )
    # Both transforms are monotonic, so apply them to the minima rather than to every element.
    exponentials = -np.log1p(minima.T / -(2.0**32)) / RATE
    levels = np.zeros((len(is_nonempty), num_registers), REGISTER_TYPE)
    levels[is_nonempty] = np.clip(
        np.floor(1 - np.log(exponentials) / math.log(BASE)),
        0,
        np.iinfo(REGISTER_TYPE).max,
    )
    return levels


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each union."""
    return np.maximum(left, right)


class JointEstimate:
    """Maximum-likelihood Jaccard similarity estimates for pairs of sketches with known set sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._counts = [
            comparison.sum(axis=1)
            for comparison in (left > right, left < right, left == right)
        ]
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._highest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )
        low = np.zeros_like(self._highest)
        high = self._highest
        # The log-likelihood is concave, so ternary search converges to its maximum.
        for _ in range(SEARCH_STEPS):
            third = (high - low) / 3
            is_increasing = self._log_likelihood(low + third) < self._log_likelihood(
                high - third
            )
            low = np.where(is_increasing, low + third, low)
            high = np.where(is_increasing, high, high - third)
        self.similarity = (low + high) / 2

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask of the pairs that may meet ``threshold``, based on set sizes and a likelihood-ratio test."""
        log_ratio = self._log_likelihood(self.similarity) - self._log_likelihood(
            np.minimum(threshold, self._highest)
        )
        return (self._highest >= threshold) & (
            (self.similarity >= threshold) | (log_ratio < REJECTION_LOG_RATIO)
        )

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        left = self._left_share
        right = 1 - self._left_share
        only_left = left - right * similarity
        only_right = right - left * similarity
        p_high, p_low = (
            -np.log1p(-ratio * (BASE - 1) / BASE) / math.log(BASE)
            for ratio in (only_left, only_right)
        )
        probabilities = (p_high, p_low, 1 - p_high - p_low)
        return sum(
            count * np.log(np.maximum(prob, 1e-12))
            for count, prob in zip(self._counts, probabilities)
        )
