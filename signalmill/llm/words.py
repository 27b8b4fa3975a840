"""Vectorized word splitting and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from signalmill.llm.ragged import from_blobs

# Byte translation tables for split_words.
LOWER_CASE = bytes(range(256)).lower()
LOWER_CASE_WITHOUT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWER_CASE
)

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood 2014). All are odd.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Hashing is vectorized for words up to this many bytes; longer words are hashed individually.
SHORT_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(FIRST_MIXER)
    values = (values ^ (values >> 27)) * np.uint64(SECOND_MIXER)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. ``offsets`` delimits texts in words, ``text_offsets`` in bytes."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_block = uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(
            first_block ^ lengths.astype(np.uint64) * np.uint64(GOLDEN_RATIO)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_block = (
                uint64_view[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_block)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 32) | (data - np.uint8(9) <= 4)


def split_words(texts: pa.Array, translation_table: bytes | None = None) -> Words:
    """Split each text into words after applying an optional byte translation table. Null texts have no words.

    A trailing space is appended to each text in the returned ``data``.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    data, text_offsets = from_blobs(padded, np.uint8)
    if translation_table:
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = GOLDEN_RATIO
) -> np.ndarray:
    """Compute Rabin-Karp hashes of ``hashes[start:end]`` modulo 2**64, each in constant time. ``base`` must be odd.

    A span's polynomial is the difference of two prefix sums, divided by the power of ``base`` at its start.
    """
    powers, inverses = (
        np.cumprod(np.full(len(hashes), factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])
