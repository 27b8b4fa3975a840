"""Golomb-Rice coding of sorted integers distributed uniformly over a known range."""

import math

import numpy as np


def _remainder_bits(count: int, span: int) -> int:
    """Return the Rice parameter: the rounded log2 of the optimal divisor, about ln 2 times the mean geometric gap."""
    return max(0, round(math.log2(math.log(2) * span / max(count, 1))))


def encode(values: np.ndarray, span: int) -> bytes:
    """Encode ascending values below ``span`` in about ``log2(span / count) + 1.5`` bits each.

    The output contains all gap remainders in binary, followed by all quotients in unary.
    """
    bit_width = _remainder_bits(len(values), span)
    gaps = np.diff(values.astype(np.int64), prepend=0)
    remainders = (gaps[:, None] >> np.arange(bit_width) & 1).astype(np.uint8)
    unary_lengths = (gaps >> bit_width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[np.cumsum(unary_lengths) - 1] = 1
    return np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()


def decode(encoded: bytes, count: int, span: int) -> np.ndarray:
    """Decode ``count`` values from the output of :func:`encode`."""
    bit_width = _remainder_bits(count, span)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8))
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
