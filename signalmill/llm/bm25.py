"""A sharded BM25 inverted index that retrieves each document at most once.

Each shard holds the postings of its own documents. Inverse document frequency (IDF) and average document length are
computed over the whole corpus, so scores are consistent across shards. Terms are identified by their full 64-bit hash,
and the vocabulary is never collected on a single node.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from signalmill.llm.ragged import (
    from_blobs,
    lengths_to_offsets,
    offsets_to_list_indices,
    ranges,
    run_offsets,
    to_blobs,
)
from signalmill.llm.words import LOWER_CASE_WITHOUT_PUNCTUATION, split_words
from signalmill.llm.workers import Columns, bounded_slices, map_shards

# Standard BM25 parameters k1 and b (Robertson and Zaragoza 2009).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Number of top-weighted terms in a document's initial query. These terms have short posting lists.
KEY_TERMS = 32
# Term counts are aggregated in hash buckets, with one bucket per this many corpus words.
BUCKET_WORDS = 2**22
# Chunk sizes for tokenizing text and scoring postings, chosen to fit in the CPU cache.
STEP_BYTES, STEP_ENTRIES = 2**18, 2**15
# Number of histogram bins used to prune weights that cannot be in a document's top k.
GRADES = 64
COUNT_SCHEMA = "shard LONG, bucket INT, terms BINARY, counts BINARY"


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted hashes and their original indices.

    Sorting with the indices packed into the low bits is much faster than argsort.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.min_scalar_type(len(hashes)))
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    hashes = hashes.take(order)
    # Hashes that differ only in the low bits are still in input order, so re-sort those runs.
    for prefix in np.unique(
        hashes[np.flatnonzero(hashes[1:] < hashes[:-1])] & ~index_mask
    ):
        run = slice(
            np.searchsorted(hashes, prefix),
            np.searchsorted(hashes, prefix | index_mask, "right"),
        )
        run_order = np.argsort(hashes[run], kind="stable")
        hashes[run], order[run] = hashes[run][run_order], order[run][run_order]
    return hashes, order


class Postings(NamedTuple):
    """Posting lists for a batch of texts.

    ``terms`` holds the sorted term hashes, ``sizes`` the entries per term, and ``lengths`` the words per text.
    """

    terms: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Postings":
        """Build postings from texts. Terms are lowercased words, split on punctuation."""
        hashes, lengths = [], []
        for chunk in bounded_slices(texts, STEP_BYTES):
            words = split_words(texts[chunk], LOWER_CASE_WITHOUT_PUNCTUATION)
            hashes.append(words.hashes())
            lengths.append(np.diff(words.offsets))
        (hashes, order), lengths = sort_hashes(np.concatenate(hashes)), np.concatenate(
            lengths
        )
        docs = offsets_to_list_indices(
            lengths_to_offsets(lengths), np.min_scalar_type(len(texts))
        ).take(order)
        is_term_start, is_entry_start = np.ones((2, len(hashes) + 1), bool)
        is_term_start[1:-1] = hashes[1:] != hashes[:-1]
        is_entry_start[1:-1] = is_term_start[1:-1] | (docs[1:] != docs[:-1])
        entries = np.flatnonzero(is_entry_start)
        terms = np.flatnonzero(is_term_start.take(entries))
        return cls(
            hashes[entries[terms[:-1]]],
            np.diff(terms),
            docs.take(entries[:-1]),
            np.diff(entries),
            lengths,
        )

    @classmethod
    def of_pieces(
        cls, distinct: pa.Array, indices: np.ndarray, offsets: np.ndarray
    ) -> "Postings":
        """Build postings from dictionary-encoded texts, given as ``indices`` into ``distinct`` pieces.

        The texts must be split at term boundaries. Each distinct piece is tokenized and hashed only once.
        """
        words = split_words(distinct.view(pa.string()), LOWER_CASE_WITHOUT_PUNCTUATION)
        hashes, order = sort_hashes(words.hashes())
        runs = run_offsets(hashes)
        counts = np.diff(words.offsets)
        doc_bits = (len(offsets) - 1).bit_length()
        # Each key packs a term index above a document index. One past the last term is the sentinel for no term.
        key_dtype = np.min_scalar_type(len(runs) << doc_bits)
        sentinel = (len(runs) - 1) << doc_bits
        term_keys = np.full(len(hashes) + 1, sentinel, key_dtype)
        docs = offsets_to_list_indices(offsets, key_dtype)
        term_keys[order] = offsets_to_list_indices(runs, key_dtype) << doc_bits
        first_keys = (
            term_keys[np.where(counts > 0, words.offsets[:-1], -1)].take(indices) | docs
        )
        multiword = np.flatnonzero((counts > 1).take(indices))
        starts = words.offsets[indices[multiword]] + 1
        remaining = counts[indices[multiword]] - 1
        keys = np.concatenate(
            [
                first_keys,
                term_keys.take(ranges(starts, remaining))
                | docs[multiword].repeat(remaining),
            ]
        )
        keys.sort()
        entries = run_offsets(keys[: np.searchsorted(keys, term_keys[-1])])
        keys = keys.take(entries[:-1])
        frequencies = np.diff(entries)
        docs = (keys & (2**doc_bits - 1)).astype(np.min_scalar_type(len(offsets) - 1))
        lengths = np.bincount(docs, frequencies, len(offsets) - 1).astype(np.int64)
        return cls(
            hashes[runs[:-1]],
            np.diff(run_offsets(keys >> doc_bits)),
            docs,
            frequencies,
            lengths,
        )

    def steps(self) -> Iterator[tuple[slice, slice, "Postings"]]:
        """Yield ``(term slice, entry slice, postings)`` chunks of about ``STEP_ENTRIES`` entries, keeping lists whole."""
        offsets = lengths_to_offsets(self.sizes)
        bounds = np.unique(
            np.searchsorted(
                offsets, np.append(np.arange(0, offsets[-1], STEP_ENTRIES), offsets[-1])
            )
        )
        for start, end in pairwise(bounds.tolist()):
            terms = slice(start, end)
            entries = slice(offsets[start], offsets[end])
            arrays = (
                self.terms[terms],
                self.sizes[terms],
                self.docs[entries],
                self.frequencies[entries],
            )
            yield terms, entries, Postings(*arrays, self.lengths)


class CorpusStatistics(NamedTuple):
    """Corpus-wide document and word counts."""

    documents: int
    words: int

    @property
    def mean_words(self) -> float:
        return self.words / max(self.documents, 1)

    @property
    def buckets(self) -> int:
        return self.words // BUCKET_WORDS + 1

    def rarity(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the IDF of terms with the given document frequencies."""
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def saturated(self, postings: Postings) -> np.ndarray:
        """Return each posting's saturated term frequency, which is its BM25 weight before applying IDF."""
        length_norms = SATURATION * (
            1
            - LENGTH_WEIGHT
            + LENGTH_WEIGHT * postings.lengths / (self.mean_words or 1)
        )
        divisors = length_norms.take(postings.docs, mode="wrap")
        divisors += postings.frequencies
        return np.divide(
            postings.frequencies * (SATURATION + 1), divisors, out=divisors
        )

    def weights(self, postings: Postings, doc_freqs: np.ndarray) -> np.ndarray:
        """Return each posting's contribution to its document's BM25 score when the query contains its term."""
        return np.repeat(self.rarity(doc_freqs), postings.sizes) * self.saturated(
            postings
        )


def count_shard_terms(
    shard: int, terms: np.ndarray, sizes: np.ndarray, num_buckets: int
) -> Columns:
    """Return a shard's sorted terms and local document frequencies, as one row per hash bucket."""
    bucket_ids = ((terms >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)
    runs = run_offsets(bucket_ids)
    counts = to_blobs(sizes.astype(np.uint32), runs)
    return [
        np.full(len(runs) - 1, shard),
        bucket_ids[runs[:-1]],
        to_blobs(terms, runs),
        counts,
    ]


def compute_document_frequencies(
    shard_counts: DataFrame, num_buckets: int
) -> DataFrame:
    """Return corpus-wide document frequencies, as ``having``, for every shard's :func:`count_shard_terms` rows.

    A term has one entry per shard regardless of its frequency, so hot terms do not skew their buckets.
    """

    def sum_counts(batch: pa.RecordBatch) -> Columns:
        terms, offsets = from_blobs(batch["terms"], np.uint64)
        term_ids = pa.array(terms).dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            term_ids, from_blobs(batch["counts"], np.uint32)[0]
        ).astype(np.int64)
        return [batch["shard"], batch["bucket"], to_blobs(totals[term_ids], offsets)]

    return map_shards(
        shard_counts,
        "bucket",
        num_buckets,
        sum_counts,
        "shard LONG, bucket INT, having BINARY",
    )


def having_of(frequency_rows: pa.Table) -> np.ndarray:
    """Flatten one shard's :func:`compute_document_frequencies` rows into an array in term order."""
    return from_blobs(
        frequency_rows.sort_by("bucket")["having"].combine_chunks(), np.int64
    )[0]


class DocumentFrequencyLookup(NamedTuple):
    """A lookup from a sorted subset of ``terms`` to their corpus-wide document frequencies (``having``).

    A large lookup covers most of a document's terms, so each document only stores frequencies for the few it misses.
    """

    terms: np.ndarray = np.zeros(0, np.uint64)
    having: np.ndarray = np.zeros(0, np.int64)

    def _look_up(self, postings: Postings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document frequencies (0 if missing), missing term indices grouped by document, and group offsets."""
        indices = np.searchsorted(self.terms, postings.terms)
        is_found = np.append(self.terms, np.uint64(0)).take(indices) == postings.terms
        doc_freqs = np.append(self.having, 0).take(indices) * is_found
        missing_terms = np.flatnonzero(doc_freqs == 0)
        sizes = postings.sizes.take(missing_terms).astype(np.intp)
        docs = postings.docs.take(
            ranges(lengths_to_offsets(postings.sizes).take(missing_terms), sizes)
        )
        missing_by_doc = missing_terms.repeat(sizes).take(
            np.argsort(docs, kind="stable")
        )
        offsets = lengths_to_offsets(np.bincount(docs, minlength=len(postings.lengths)))
        return doc_freqs, missing_by_doc, offsets

    def unlisted(self, postings: Postings, doc_freqs: np.ndarray) -> pa.Array:
        """Serialize the document frequencies of terms missing from the lookup, as one binary value per document."""
        _, missing_terms, offsets = self._look_up(postings)
        return to_blobs(
            pa.array(doc_freqs.take(missing_terms)).cast(pa.uint32()).to_numpy(),
            offsets,
        )

    def having_of(self, postings: Postings, missing_freqs: pa.Array) -> np.ndarray:
        """Return each term's corpus-wide document frequency, filling lookup misses from ``missing_freqs``."""
        doc_freqs, missing_terms, _ = self._look_up(postings)
        doc_freqs[missing_terms] = from_blobs(missing_freqs, np.uint32)[0]
        return doc_freqs


def top_k_indices(weights: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest weights, highest first, breaking ties by lowest index."""
    if len(weights) <= k:
        return (-weights).argsort(kind="stable")
    (indices,) = (weights >= np.partition(weights, -k)[-k]).nonzero()
    return indices[(-weights[indices]).argsort(kind="stable")[:k]]


def _select_candidate_terms(
    postings: Postings, idf: np.ndarray, corpus_stats: CorpusStatistics
) -> np.ndarray:
    """Return indices of positive-weight postings whose document has fewer than ``KEY_TERMS`` in higher weight bins."""
    num_docs = len(postings.lengths)
    scale = (GRADES - 2) / (SATURATION + 1) / (idf.max(initial=0) or 1)
    bins = np.empty(len(postings.docs), np.uint8)
    histogram = np.zeros(GRADES * num_docs, np.int32)
    for terms, entries, chunk in postings.steps():
        weights = corpus_stats.saturated(chunk)
        weights *= np.repeat(idf[terms], chunk.sizes)
        weights *= scale
        bins[entries] = chunk_bins = np.ceil(weights, out=weights).astype(np.int32)
        np.add.at(histogram, chunk_bins * np.intp(num_docs) + chunk.docs, np.int32(1))
    cumulative_counts = np.zeros(num_docs, np.int32)
    min_bins = np.ones(num_docs, np.uint8)
    for bin_counts in histogram.reshape(GRADES, num_docs)[:1:-1]:
        cumulative_counts += bin_counts
        min_bins += cumulative_counts >= KEY_TERMS
    is_candidate = np.empty(len(bins), bool)
    for _, entries, chunk in postings.steps():
        is_candidate[entries] = bins[entries] >= min_bins.take(chunk.docs)
    return np.flatnonzero(is_candidate)


def select_key_terms(
    postings: Postings, doc_freqs: np.ndarray, corpus_stats: CorpusStatistics
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's top ``KEY_TERMS`` terms by weight, among those that also occur in another document.

    Returns term indices and per-document offsets. Terms are ordered by descending weight, then by index.
    """
    idf = corpus_stats.rarity(doc_freqs) * (doc_freqs > 1)
    entries = _select_candidate_terms(postings, idf, corpus_stats)
    terms = offsets_to_list_indices(lengths_to_offsets(postings.sizes), np.int32).take(
        entries
    )
    docs = postings.docs.take(entries)
    weights = corpus_stats.saturated(
        postings._replace(docs=docs, frequencies=postings.frequencies.take(entries))
    )
    weights *= idf.take(terms)
    # Positive floats sort in the same order as their bit patterns.
    order = sort_hashes(~weights.view(np.uint64))[1]
    order = order.take(np.argsort(docs.take(order), kind="stable"))
    counts = np.bincount(docs, minlength=len(postings.lengths))
    key_counts = np.minimum(counts, KEY_TERMS)
    is_key = np.arange(len(order)) < np.repeat(
        lengths_to_offsets(counts)[:-1] + key_counts, counts
    )
    return terms.take(order[is_key]), lengths_to_offsets(key_counts)


class ShardIndex:
    """An in-memory BM25 index for one shard. Documents are identified by their position in the shard."""

    def __init__(
        self, postings: Postings, doc_freqs: np.ndarray, corpus_stats: CorpusStatistics
    ):
        num_docs = len(postings.lengths)
        self._docs = postings.docs
        self._sizes = postings.sizes
        self._starts = lengths_to_offsets(postings.sizes)
        self._terms = offsets_to_list_indices(self._starts, np.int32)
        self._weights = corpus_stats.weights(postings, doc_freqs)
        self._all_terms, self._all_weights = self._terms, self._weights
        self._by_doc = np.argsort(self._docs, kind="stable")
        self._doc_offsets = lengths_to_offsets(
            np.bincount(self._docs, minlength=num_docs)
        ).tolist()
        # A term that occurs in only one document cannot match any other.
        self._is_shared = doc_freqs > 1
        key_terms, offsets = select_key_terms(postings, doc_freqs, corpus_stats)
        self._keys = key_terms.astype(np.intp)
        self._key_offsets = offsets.tolist()
        self._is_unused = np.ones(num_docs, bool)
        self._listed = num_docs

    def _drop_used(self) -> None:
        """Compact the posting lists once more than half of their documents have been consumed."""
        if 2 * (num_unused := np.count_nonzero(self._is_unused)) < self._listed:
            active = np.flatnonzero(self._is_unused.take(self._docs))
            self._docs, self._terms, self._weights = (
                self._docs[active],
                self._terms[active],
                self._weights[active],
            )
            self._sizes = np.bincount(self._terms, minlength=len(self._sizes))
            self._starts, self._listed = lengths_to_offsets(self._sizes), num_unused

    def _queries(self, seed: int) -> Iterator[np.ndarray]:
        """Yield the seed's key terms, then its remaining shared terms, each in descending weight order."""
        yield self._keys[self._key_offsets[seed] : self._key_offsets[seed + 1]]
        entries = self._by_doc[self._doc_offsets[seed] : self._doc_offsets[seed + 1]]
        terms = self._all_terms.take(entries)
        is_shared = self._is_shared.take(terms)
        yield terms[is_shared].take(
            top_k_indices(self._all_weights.take(entries[is_shared]), len(entries))[
                KEY_TERMS:
            ]
        )

    def take_first(self) -> int | None:
        """Consume and return the first unused document, or return None if none remain."""
        doc = int(self._is_unused.argmax())
        was_unused, self._is_unused[doc] = self._is_unused[doc], False
        return doc if was_unused else None

    def take_neighbours(self, seed: int) -> Iterator[int]:
        """Consume and yield unused documents, best match first, breaking ties by lowest index.

        Documents matching one of the seed's key terms come first, then those matching any of its terms, then the rest.
        """
        self._drop_used()
        for query in self._queries(seed):
            entries = ranges(self._starts[query], self._sizes[query])
            docs = self._docs.take(entries, mode="wrap")
            weights = self._weights.take(entries, mode="wrap")
            scores = np.bincount(docs, weights, len(self._is_unused))
            scores *= self._is_unused
            while scores[best_doc := int(scores.argmax())] > 0:
                scores[best_doc], self._is_unused[best_doc] = 0, False
                yield best_doc
        yield from iter(self.take_first, None)
