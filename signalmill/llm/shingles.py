"""Word shingling and exact comparison of shingle sets."""

from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from signalmill.llm.ragged import lengths_to_offsets, ranges
from signalmill.llm.words import LOWER_CASE, span_hashes, split_words

# Number of shared shingles per chunk when multiplying the incidence matrices of two blocks.
SHINGLES_PER_CHUNK = 2048

Counts = TypeVar("Counts", Column, np.ndarray)


def meets_ratio_threshold(
    numerator: Counts, denominator: Counts, threshold: float
) -> Counts:
    """Check ``numerator / denominator >= threshold`` using integer arithmetic."""
    min_ratio = Fraction(threshold).limit_denominator(10**6)
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated 64-bit shingle hashes and their offsets. ASCII letters are lowercased.

    A text with fewer than ``shingle_words`` words produces one shingle of all its words, or none if it has no words.
    """
    words = split_words(texts, LOWER_CASE)
    word_counts = np.diff(words.offsets)
    widths = np.minimum(word_counts, shingle_words)
    counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = ranges(words.offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    hashes = span_hashes(words.hashes(), starts, starts + np.repeat(widths, counts))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute all pairwise intersection sizes between two blocks of sets by multiplying their incidence matrices."""
    common = pc.unique(left.flatten().filter(pc.is_in(left.flatten(), right.flatten())))

    def iter_incidence_chunks(sets: pa.Array):
        columns = pc.index_in(sets.flatten(), common).fill_null(-1).to_numpy()
        order = np.argsort(columns)
        rows = pc.list_parent_indices(sets).to_numpy()[order]
        columns = columns[order]
        for first_column in range(0, len(common), SHINGLES_PER_CHUNK):
            start, end = np.searchsorted(
                columns, [first_column, first_column + SHINGLES_PER_CHUNK]
            )
            chunk = np.zeros(
                (len(sets), min(SHINGLES_PER_CHUNK, len(common) - first_column)),
                np.float32,
            )
            chunk[rows[start:end], columns[start:end] - first_column] = 1
            yield chunk

    sizes = np.zeros((len(left), len(right)), np.int64)
    for left_chunk, right_chunk in zip(
        iter_incidence_chunks(left), iter_incidence_chunks(right)
    ):
        sizes += (left_chunk @ right_chunk.T).astype(np.int64)
    return sizes
