"""Per-task BM25 top-k search: score a block of queries against all documents, a few shards at a time.

Rare terms are scored from their posting lists, which touches only the documents that contain them. Common terms are
first scored with one-byte upper bounds, then rescored exactly only where the bound reaches the query's current top-k
threshold. This pruning is lossless.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from signalmill.llm.bm25 import (
    KEY_TERMS,
    SATURATION,
    STEP_ENTRIES,
    CorpusStatistics,
    Postings,
)
from signalmill.llm.ragged import (
    from_blobs,
    lengths_to_offsets,
    offsets_to_list_indices,
    ranges,
    run_offsets,
)
from signalmill.llm.workers import SLICE_ROWS, Columns

# Fixed-point scale for scores. Integer arithmetic makes sums independent of term order.
SCORE_UNITS = 2**16
# Quantization step for upper bounds, in fixed-point score units.
LEVEL_UNITS = 3 * 2**13
# Batch sizes for cells, postings and queries, chosen to fit in the CPU cache.
STEP_CELLS = 2**16
STEP_POSTINGS = 2**14
STEP_QUERIES = 2**10
# Document frequency ratio above which a term is common, and the maximum number of common terms per block.
COMMON_SHARE, COMMON_TERMS = 1 / 64, 2**10
# Each pass over the queries has a fixed overhead, so shards are merged up to this many documents or postings.
JOINED_DOCUMENTS = 3 * 2**12
JOINED_POSTINGS = 2**22
# Postings per bundle. Copying a whole bundle is almost as fast as copying a single posting.
BUNDLE = 4
# Bit widths of the score and document index in the packed (query index, score, document index) sort key.
SCORE_BITS, PLACE_BITS = 28, 14

# (cells, scores). A cell packs a query index into the high bits and a shard-local document index into the low bits.
MatchArrays = tuple[np.ndarray, np.ndarray]


class Block(NamedTuple):
    """A block of document ``ids``, each with ``KEY_TERMS`` sorted ``keys`` that index ``terms`` and ``rarities``.

    Terms are ordered most frequent first. Documents with fewer keys are padded with the sentinel ``len(terms)``.
    """

    ids: np.ndarray
    keys: np.ndarray
    terms: np.ndarray
    rarities: np.ndarray

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> "Block":
        """Build a block from ``(doc_id, keys, rarities)`` rows, where the keys are term hashes."""
        ids = bytearray()
        counts = bytearray()
        hashes = bytearray()
        idfs = bytearray()
        for batch in batches:
            keys, offsets = from_blobs(batch["keys"], np.uint64)
            ids += batch["doc_id"].to_numpy().tobytes()
            counts += np.diff(offsets).tobytes()
            hashes += keys.tobytes()
            idfs += from_blobs(batch["rarities"], np.float64)[0].tobytes()
        hashes = np.frombuffer(hashes, np.uint64)
        counts = np.frombuffer(counts, np.int64)
        order = np.argsort(hashes)
        hashes.sort()
        runs = run_offsets(hashes)
        hashes = hashes[runs[:-1]]
        idfs = np.frombuffer(idfs)[order[runs[:-1]]]
        idf_order = np.argsort(idfs, kind="stable")
        term_indices = np.empty(len(order), np.int32)
        term_indices[order] = np.repeat(
            np.argsort(idf_order).astype(np.int32), np.diff(runs)
        )
        keys = np.full((len(counts), KEY_TERMS), len(hashes), np.int32)
        keys[np.arange(KEY_TERMS) < counts[:, None]] = term_indices
        keys.sort(axis=1)
        return cls(
            np.frombuffer(ids, np.int64),
            keys.ravel(),
            hashes[idf_order],
            idfs[idf_order],
        )


class _Queries:
    """A block's deduplicated queries. ``query_of`` maps documents to queries, and term ids follow hash order.

    Queries are sorted by how many ``common_terms`` they contain, descending. ``common_keys`` has one column per query
    with common terms, holding ``common_counts`` indices into ``common_terms``, padded with ``len(common_terms)``.
    ``rare_keys`` has one row per query, with the sentinel id (one past the last term) for common or missing keys.
    """

    def __init__(self, block: Block):
        hash_order, keys = np.argsort(block.terms), block.keys.reshape(-1, KEY_TERMS)
        self._hashes = block.terms[hash_order]
        self.rarities = np.append(block.rarities[hash_order], 0)
        self._slot_shift = 64 - len(hash_order).bit_length()
        slots = np.bincount(
            (self._hashes >> self._slot_shift).view(np.int64),
            minlength=2 ** (64 - self._slot_shift),
        )
        self._slot_starts = lengths_to_offsets(slots).astype(np.int32)

        num_common = min(
            int(np.searchsorted(block.rarities, -np.log(COMMON_SHARE))), COMMON_TERMS
        )
        term_ids = np.full(len(hash_order) + 1, len(hash_order), np.int32)
        term_ids[hash_order] = np.arange(len(hash_order))
        self.common_terms, term_ids[:num_common] = block.terms[:num_common].copy(), len(
            hash_order
        )
        self.common_numbers = np.searchsorted(self._hashes, self.common_terms)
        first, query_of = np.unique(
            block.keys.view(f"V{keys[0].nbytes}"),
            return_index=True,
            return_inverse=True,
        )[1:]
        common_counts = (keys < num_common).sum(axis=1)[first]
        order = np.argsort(-common_counts, kind="stable")
        keys, self.query_of = keys[first[order]], np.argsort(order)[query_of]
        self.rare_keys = term_ids[keys]
        self.common_counts = common_counts[order[: np.count_nonzero(common_counts)]]
        self.common_keys = np.minimum(
            keys[: len(self.common_counts)], num_common
        ).T.astype(np.int16, "C")

        max_levels = (
            block.rarities[:num_common] * (SATURATION + 1) * SCORE_UNITS // LEVEL_UNITS
            + 1
        ).tolist()
        self.byte_groups = [
            _group_keys_for_uint8_sum(row[:count].tolist(), max_levels)
            for row, count in zip(keys, self.common_counts)
        ]
        self._memory = np.zeros(0, np.uint8)

    def empty_tables(
        self, num_postings: int, documents: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return zeroed postings, excess and levels arrays, reusing the last shard's buffer to avoid page faults."""
        num_cells = (len(self.common_terms) + 1) * documents
        ends = np.cumsum([8 * num_postings, 2 * num_cells, num_cells])
        if len(self._memory) < ends[-1]:
            self._memory = np.empty(ends[-1] * 5 // 4, np.uint8)
        self._memory[: ends[-1]].fill(0)
        entries, excess, levels, _ = np.split(self._memory, ends)
        return entries.view(np.int64), excess.view(np.uint16), levels

    def numbers_of(self, terms: np.ndarray) -> np.ndarray:
        """Map term hashes to term ids, using the sentinel id for terms that appear in no query."""
        term_ids = self._slot_starts.take((terms >> self._slot_shift).view(np.int64))
        unresolved = np.flatnonzero(self._hashes.take(term_ids, mode="clip") < terms)
        term_ids[unresolved] += 1
        unresolved = unresolved[
            self._hashes.take(term_ids.take(unresolved), mode="clip")
            < terms.take(unresolved)
        ]
        term_ids[unresolved] = np.searchsorted(self._hashes, terms.take(unresolved))
        return np.maximum(
            term_ids,
            (self._hashes.take(term_ids, mode="clip") != terms)
            * np.int32(len(self._hashes)),
        )


def _group_keys_for_uint8_sum(
    keys: list[int], max_levels: list[float]
) -> list[list[int]]:
    """Split common keys into consecutive groups whose ``max_levels`` can be summed without overflowing a uint8."""
    groups, capacity = [], 0
    for key in keys:
        if max_levels[key] > capacity:
            groups.append([])
            capacity = 255
        groups[-1].append(key)
        capacity -= max_levels[key]
    return groups


class _Part(NamedTuple):
    """An index shard remapped to a block's term ids. ``places`` locates its ``common`` terms in ``postings.terms``."""

    ids: np.ndarray
    postings: Postings
    common: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, queries: _Queries, ids: np.ndarray, postings: Postings) -> "_Part":
        """Build a part from a shard with at least one term, keeping no reference to the source batch."""
        positions = np.searchsorted(postings.terms, queries.common_terms)
        common = np.flatnonzero(
            postings.terms.take(positions, mode="clip") == queries.common_terms
        )
        downcast = (
            values.astype(np.min_scalar_type(values.max())) for values in postings[1:]
        )
        return cls(
            ids.copy(),
            Postings(queries.numbers_of(postings.terms), *downcast),
            common,
            positions[common],
        )


class _Shard:
    """Term weights of merged parts: a posting list per rare term and a dense row per common term.

    Documents are indexed in ``ids`` order. Each posting is an int64 with the document index in the high 32 bits and
    the weight in the low 32 bits. The last bundle of each list is padded with zero-weight postings.
    """

    def __init__(self, queries: _Queries, parts: list[_Part], corpus: CorpusStatistics):
        self._queries = queries
        self.ids = np.sort(np.concatenate([part.ids for part in parts]))
        self._count = len(self.ids)
        sizes = np.zeros(len(queries.rarities), np.int32)
        for part in parts:
            np.add.at(sizes, part.postings.terms, part.postings.sizes.astype(np.int32))
        excluded_terms = np.append(queries.common_numbers, len(sizes) - 1)
        sizes[excluded_terms] = 0
        self._offsets = lengths_to_offsets((sizes + (BUNDLE - 1)) // BUNDLE).astype(
            np.int32
        )
        write_offsets = self._offsets[:-1] * BUNDLE
        end = int(self._offsets[-1]) * BUNDLE
        self._entries, self._excess, self._levels = queries.empty_tables(
            end + self._count, self._count
        )
        self._bundles = self._entries[:end].reshape(-1, BUNDLE)
        for part in parts:
            # Writing unneeded posting lists to scratch space at the end is cheaper than filtering them out.
            write_offsets[excluded_terms] = end
            self._add(part, write_offsets, corpus)

    def _add(
        self, part: _Part, write_offsets: np.ndarray, corpus: CorpusStatistics
    ) -> None:
        """Append a part's postings at ``write_offsets`` and write quantized common-term weights to their dense rows.

        Weights are rounded up to levels, and ``_excess`` stores the rounding error. The last row stays zero.
        """
        postings = part.postings
        doc_indices = np.searchsorted(self.ids, part.ids)
        entries = np.empty(len(postings.docs), np.int64)
        doc_bits = doc_indices << 32
        for _, span, chunk in postings.steps():
            terms, sizes, docs = (values.astype(np.intp) for values in chunk[:3])
            weights = corpus.saturated(chunk._replace(docs=docs))
            weights *= np.repeat(
                self._queries.rarities.take(terms) * SCORE_UNITS, sizes
            )
            entries[span] = np.ceil(weights, out=weights).astype(np.int32)
            entries[span] |= doc_bits.take(docs, mode="wrap")
            starts = write_offsets.take(terms)
            self._entries[ranges(starts, sizes)], write_offsets[terms] = (
                entries[span],
                starts + sizes,
            )
            # Terms that appear in no query share the sentinel id. Reset its offset to stay within the scratch space.
            write_offsets[-1] = self._bundles.size
        starts = lengths_to_offsets(postings.sizes).take(part.places)
        sizes = postings.sizes.take(part.places).astype(np.intp)
        for first, end in pairwise(
            run_offsets(np.cumsum(sizes) // STEP_ENTRIES).tolist()
        ):
            common_entries = entries.take(
                ranges(starts[first:end], sizes[first:end]), mode="wrap"
            )
            cells = np.repeat(
                part.common[first:end] * self._count, sizes[first:end]
            ) + (common_entries >> 32)
            weights = common_entries.astype(np.int32)
            levels = (weights + (LEVEL_UNITS - 1)) // LEVEL_UNITS
            self._levels[cells] = levels.astype(np.uint8)
            self._excess[cells] = (levels * LEVEL_UNITS - weights).astype(np.uint16)

    def _rare_postings(
        self, first: int, end: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield rare-term postings per query batch as (first query index, documents, weights, query offsets)."""
        indices = np.arange(
            (STEP_POSTINGS + KEY_TERMS * (self._count + BUNDLE)) // BUNDLE + 1
        )
        for start in range(first, end, STEP_QUERIES):
            keys = (
                self._queries.rare_keys[start : min(start + STEP_QUERIES, end)]
                .ravel()
                .astype(np.intp)
            )
            starts = self._offsets.take(keys, mode="wrap")
            sizes = self._offsets[1:].take(keys, mode="wrap") - starts
            hits = np.flatnonzero(sizes != 0)
            sizes = sizes.take(hits).astype(np.intp)
            bounds = np.searchsorted(hits, np.arange(0, len(keys) + 1, KEY_TERMS))
            list_offsets = lengths_to_offsets(sizes)
            offsets = list_offsets[bounds]
            shifts = starts.take(hits) - list_offsets[:-1]
            for low, high in pairwise(
                run_offsets(offsets[:-1] * BUNDLE // STEP_POSTINGS).tolist()
            ):
                span = slice(bounds[low], bounds[high])
                bundles = (shifts[span] + offsets[low]).repeat(sizes[span])
                bundles += indices[: len(bundles)]
                entries = self._bundles.take(bundles, axis=0, mode="wrap").ravel()
                weights = entries.astype(np.int32)
                entries >>= 32
                yield start + low, entries, weights, (
                    offsets[low : high + 1] - offsets[low]
                ) * BUNDLE

    def _floor(self, query: int, scores: np.ndarray, top_k: int) -> int:
        """Return an initial threshold: the minimum exact score among the ``top_k`` best per-chunk upper bounds."""
        chunk_size = max(self._count // (8 * top_k), 1)
        docs = (
            scores[: self._count // chunk_size * chunk_size]
            .reshape(-1, chunk_size)
            .argmax(axis=1)
        )
        docs += np.arange(len(docs)) * chunk_size
        docs = docs[scores[docs].argsort()[-top_k:]]
        cells = self._queries.common_keys[:, query, None] * np.int64(self._count) + docs
        return max(
            int(
                (
                    scores[docs] - self._excess.take(cells).sum(axis=0, dtype=np.int32)
                ).min()
            ),
            1,
        )

    def _with_common_keys(
        self, thresholds: list[int], top_k: int
    ) -> Iterator[MatchArrays]:
        """Yield candidates for queries with common terms. These match most documents, so every document is scored."""
        rows = list(self._levels.reshape(-1, self._count))
        groups = self._queries.byte_groups
        levels = np.empty(self._count, np.uint8)
        scores = np.empty(self._count, np.int32)
        # The mask is sparse, so bytearray.find scans it several times faster than NumPy.
        mask, score_view = np.frombuffer(
            mask_bytes := bytearray(self._count), bool
        ), memoryview(scores)
        cells, cell_scores = [], []
        for start, docs, weights, offsets in self._rare_postings(0, len(groups)):
            for query, (low, high) in enumerate(pairwise(offsets.tolist()), start):
                for group, keys in enumerate(groups[query]):
                    total = rows[keys[0]]
                    for key in keys[1:]:
                        total = np.add(total, rows[key], levels)
                    scores[:] = scores + total if group else total
                scores *= LEVEL_UNITS
                np.add.at(scores, docs[low:high], weights[low:high])
                is_unset = thresholds[query] == 1 and self._count > top_k
                np.greater_equal(
                    scores,
                    (
                        self._floor(query, scores, top_k)
                        if is_unset
                        else thresholds[query]
                    ),
                    mask,
                )
                query_bits, doc = query << PLACE_BITS, -1
                while (doc := mask_bytes.find(1, doc + 1)) >= 0:
                    cells.append(query_bits + doc)
                    cell_scores.append(score_view[doc])
                if len(cells) >= SLICE_ROWS:
                    yield np.array(cells, np.int64), np.array(cell_scores, np.int32)
                    cells, cell_scores = [], []
        yield np.array(cells, np.int64), np.array(cell_scores, np.int32)

    def _with_rare_keys_only(self, thresholds: np.ndarray) -> Iterator[MatchArrays]:
        """Yield candidates for queries without common terms, scoring only the documents in their posting lists."""
        step = max(STEP_CELLS // self._count, 1)
        sums = np.zeros(step * self._count, np.int32)
        row_starts = np.arange(STEP_QUERIES) % step * self._count
        for start, docs, scores, offsets in self._rare_postings(
            len(self._queries.byte_groups), len(thresholds)
        ):
            sizes = offsets[1:] - offsets[:-1]
            cells = row_starts[: len(sizes)].repeat(sizes)
            cells += docs
            # Subtracting the previous sums is faster than resetting the accumulators. Integer overflow is harmless.
            previous_sums = np.empty_like(scores)
            for low, high in pairwise([*offsets[:-1:step].tolist(), len(cells)]):
                chunk_cells = cells[low:high]
                chunk_scores = scores[low:high]
                sums.take(chunk_cells, out=previous_sums[low:high], mode="wrap")
                np.add.at(sums, chunk_cells, chunk_scores)
                sums.take(chunk_cells, out=chunk_scores, mode="wrap")
            scores -= previous_sums
            (hits,) = (
                scores >= thresholds[start : start + len(sizes)].repeat(sizes)
            ).nonzero()
            yield (
                offsets.searchsorted(hits, "right") + (start - 1)
            ) << PLACE_BITS | docs[hits], scores[hits]

    def candidates(self, thresholds: np.ndarray, top_k: int) -> Iterator[MatchArrays]:
        """Yield the cells whose upper-bound score (common terms rounded up) meets the threshold, in query order.

        A threshold is the minimum score that can still enter a query's ``top_k``, or 1 if not yet known. All cells of
        a query are yielded together and may include duplicates.
        """
        yield from self._with_common_keys(
            thresholds[: len(self._queries.byte_groups)].tolist(), top_k
        )
        yield from self._with_rare_keys_only(thresholds)

    def exact(
        self, cells: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rescore and deduplicate :meth:`candidates` into (queries, documents, exact scores), best first per query."""
        queries = cells >> PLACE_BITS
        docs = cells & (2**PLACE_BITS - 1)
        max_score = 2**SCORE_BITS - 1
        counts = self._queries.common_counts[
            queries[: np.searchsorted(queries, len(self._queries.common_counts))]
        ]
        ends = np.searchsorted(-counts, -np.arange(counts.max(initial=0))).tolist()
        inverted_scores = max_score - scores
        for keys, end in zip(self._queries.common_keys, ends):
            inverted_scores[:end] += self._excess.take(
                keys.take(queries[:end]) * np.int64(self._count) + docs[:end]
            )
        packed = np.sort((queries << SCORE_BITS | inverted_scores) << PLACE_BITS | docs)
        packed = packed[run_offsets(packed)[:-1]]
        scores = max_score - (packed >> PLACE_BITS & max_score).astype(np.int32)
        return packed >> (SCORE_BITS + PLACE_BITS), packed & (2**PLACE_BITS - 1), scores


def _coalesce_parts(parts: Iterator[MatchArrays]) -> Iterator[MatchArrays]:
    """Concatenate small parts into larger batches to amortize per-call overhead."""
    pending, size = [], 0
    for part in parts:
        pending.append(part)
        size += len(part[0])
        if size >= SLICE_ROWS:
            yield tuple(map(np.concatenate, zip(*pending)))
            pending, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*pending)))


class BlockSearch:
    """Track the running ``top_k`` matches for each document in a block that has at least one term.

    Documents with identical keys share a query. Each query keeps one extra match, since a document may match itself.
    """

    def __init__(self, block: Block, top_k: int):
        self._ids = block.ids.copy()
        self._queries = _Queries(block)
        shape = len(self._queries.rare_keys), top_k + 1
        self._scores = np.zeros(shape, np.int32)
        self._matches = np.zeros(shape, np.int64)
        self._waiting, self._corpus = [], None

    def ask(
        self, ids: np.ndarray, postings: Postings, corpus: CorpusStatistics
    ) -> None:
        """Buffer a shard. Buffered shards are searched together when the buffer is full or results are requested."""
        if len(ids) > 2**PLACE_BITS:
            raise ValueError(f"A shard may have at most {2**PLACE_BITS} documents.")
        if len(postings.terms) == 0:
            return
        num_docs = len(ids) + sum(len(part.ids) for part in self._waiting)
        num_postings = len(postings.docs) + sum(
            len(part.postings.docs) for part in self._waiting
        )
        if num_docs > JOINED_DOCUMENTS or num_postings > JOINED_POSTINGS:
            self._search_waiting()
        self._waiting.append(_Part.of(self._queries, ids, postings))
        self._corpus = corpus

    def _search_waiting(self) -> None:
        """Search the buffered shards, merge their matches into the top-k and clear the buffer."""
        if not self._waiting:
            return
        shard, self._waiting = _Shard(self._queries, self._waiting, self._corpus), []
        thresholds = np.maximum(
            self._scores[:, -1] + (self._matches[:, -1] < shard.ids[0]), 1
        )
        for candidates in _coalesce_parts(
            shard.candidates(thresholds, self._scores.shape[1])
        ):
            queries, docs, scores = shard.exact(*candidates)
            hits = np.flatnonzero(scores >= thresholds[queries])
            self._merge(queries[hits], shard.ids[docs[hits]], scores[hits])

    def _merge(
        self, queries: np.ndarray, matches: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge new matches into each query's top-k. Both are sorted by score descending, then by id ascending."""
        width = self._scores.shape[1]
        is_top_k = np.ones(len(queries), bool)
        is_top_k[width:] = queries[width:] != queries[:-width]
        queries = queries[is_top_k]
        matches = matches[is_top_k]
        scores = scores[is_top_k]
        old_scores = self._scores.take(queries, axis=0)
        old_matches = self._matches.take(queries, axis=0)
        outranks_new = old_scores + (old_matches < matches[:, None]) > scores[:, None]
        ranks = outranks_new.argmin(axis=1)
        inserts = np.flatnonzero(~outranks_new[:, -1])
        runs = run_offsets(queries[inserts])
        rows = offsets_to_list_indices(runs)
        changed = inserts[runs[:-1]]
        ranks = ranks[inserts] + np.arange(len(inserts)) - runs[rows]
        in_bounds = ranks < width
        is_new = np.zeros((len(changed), width), bool)
        cells = rows[in_bounds] * width + ranks[in_bounds]
        is_new.ravel()[cells] = True
        is_retained = (
            np.arange(width)
            < width - np.bincount(rows[in_bounds], minlength=len(changed))[:, None]
        )
        for target, old_values, values in (
            (self._scores, old_scores, scores),
            (self._matches, old_matches, matches),
        ):
            merged = old_values.take(changed, axis=0)
            merged[~is_new], merged.ravel()[cells] = (
                merged[is_retained],
                values[inserts[in_bounds]],
            )
            target[queries[changed]] = merged

    def results(self) -> Iterator[Columns]:
        """Yield ``(doc_id, match, score)`` columns for all documents in the block, excluding self-matches."""
        self._search_waiting()
        for start in range(0, len(self._ids), SLICE_ROWS):
            ids = self._ids[start : start + SLICE_ROWS]
            queries = self._queries.query_of[start : start + SLICE_ROWS]
            scores = self._scores[queries]
            matches = self._matches[queries]
            is_valid = (scores > 0) & (matches != ids[:, None])
            hits = np.nonzero(is_valid & (is_valid.cumsum(axis=1) < scores.shape[1]))
            yield [ids[hits[0]], matches[hits], scores[hits] / SCORE_UNITS]
