"""Hashed character n-grams within words. A word is a lowercased run of letters with a boundary marker at each end."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from signalmill.llm.ragged import (
    lengths_to_offsets,
    offsets_to_list_indices,
    run_offsets,
)
from signalmill.llm.workers import bounded_slices

# Odd 32-bit multipliers from xxHash with good bit mixing.
EXTEND = np.uint32(0x9E3779B1)
SPREAD = np.uint32(0x85EBCA77)
WORD_BOUNDARY = ord(" ")
# Sentinel bucket for positions where an n-gram would cross a word boundary.
NO_NGRAM = 0
# Small enough for a slice's working set to fit in the CPU cache.
SLICE_BYTES = 2**17


class Counts(NamedTuple):
    """Sparse n-gram counts: each text's distinct ``buckets`` in ascending order and their ``counts``."""

    buckets: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to ``WORD_BOUNDARY``."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.char.isalpha(characters)
    table = np.full(len(characters), WORD_BOUNDARY, np.uint32)
    table[is_letter] = np.char.lower(characters[is_letter]).astype("U1").view(np.uint32)
    return table


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised code points and text offsets. Each text starts with a boundary marker, so none is empty."""
    strings = texts.fill_null("").to_pylist()
    code_points = np.frombuffer(f" {' '.join(strings)}".encode("utf-32-le"), np.uint32)
    return _build_lowercase_table().take(code_points), lengths_to_offsets(
        [len(text) + 1 for text in strings]
    )


@dataclass(frozen=True)
class NgramHasher:
    """Hashes all n-grams from ``shortest`` to ``longest`` characters into ``2**bits`` buckets."""

    shortest: int
    longest: int
    bits: int

    @property
    def size(self) -> int:
        return 2**self.bits

    def slices(self, texts: pa.Array) -> Iterator[slice]:
        """Split ``texts`` into slices within the row and byte limits of :meth:`buckets` and :meth:`count`."""
        return bounded_slices(texts, SLICE_BYTES, 2 ** (32 - self.bits))

    def buckets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a bucket matrix (one row per n-gram length, one column per position) and each text's offsets."""
        letters, offsets = _extract_letters(texts)
        n_positions = len(letters)
        letters = np.append(letters, np.full(self.longest, WORD_BOUNDARY, np.uint32))
        is_letter = letters != WORD_BOUNDARY
        buckets = np.empty((self.longest - self.shortest + 1, n_positions), np.uint32)
        hashes = np.zeros(n_positions, np.uint32)
        is_within_word = np.ones(n_positions, bool)
        for length in range(1, self.longest + 1):
            end_positions = slice(length - 1, length - 1 + n_positions)
            hashes = (hashes + letters[end_positions]) * EXTEND
            if length >= self.shortest:
                is_ngram = (
                    is_within_word
                    if length > 2
                    else is_letter[:n_positions] | is_letter[end_positions]
                )
                bucket_ids = (hashes ^ hashes >> 15) * SPREAD >> 32 - self.bits
                np.multiply(
                    np.maximum(bucket_ids, 1),
                    is_ngram,
                    out=buckets[length - self.shortest],
                )
            if length > 1:
                is_within_word &= is_letter[end_positions]
        return buckets, offsets

    def count(self, texts: pa.Array) -> Counts:
        """Count the n-grams per bucket for each text. Texts without letters have no entries."""
        buckets, offsets = self.buckets(texts)
        keys = np.sort(
            (buckets | offsets_to_list_indices(offsets, np.uint32) << self.bits).ravel()
        )
        runs = run_offsets(keys)
        keys, counts = keys[runs[:-1]], np.diff(runs)
        is_ngram = keys % self.size != NO_NGRAM
        keys = keys[is_ngram]
        counts = counts[is_ngram].astype(np.float32)
        return Counts(
            keys % self.size,
            counts,
            np.searchsorted(keys >> self.bits, np.arange(len(texts) + 1)),
        )
