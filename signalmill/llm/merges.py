"""Vectorised byte-level BPE for batches of plain words, avoiding one ``tokenizers`` call per word.

A plain word is a run of letters or of ASCII digits, optionally preceded by one space or line feed. The byte-level
pre-tokenizer splits it only after that line feed, so its token ids depend only on the merge list.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from signalmill.llm.ragged import from_blobs, lengths_to_offsets, ranges, to_blobs
from signalmill.llm.words import GOLDEN_RATIO

# Letters present in every Unicode version since 3.2: Latin, Greek, Cyrillic, Hebrew, Arabic, Kana and Han.
LETTERS = "A-Za-zÀ-ÖØ-öø-ȠḀ-ẛẠ-ỹ" "Α-ΡΣ-ώЀ-ҁא-תء-غف-ي" "ぁ-ゖァ-ヺ一-龥"
PLAIN_WORD = f"^[ \n]?(?:[{LETTERS}]*|[0-9]+)$"
# Encoding time is quadratic in word length, so longer words are not treated as plain.
PLAIN_WORD_BYTES = 32
# Token id pairs hash to PAIR_BITS-bit slots. Slots with collisions are marked CROWDED and fall back to binary search.
PAIR_BITS, CROWDED = 20, -1


def _build_byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    non_printable = [*range(33), *range(127, 161), 173]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def is_plain(words: pa.Array) -> pa.Array:
    """Return a boolean mask of the words that :class:`ByteMerges` can encode."""
    is_short = pc.less_equal(pc.binary_length(words), PLAIN_WORD_BYTES)
    return pc.and_(
        is_short, pc.match_substring_regex(words.view(pa.string()), PLAIN_WORD)
    )


class ByteMerges:
    """BPE merges in rank order, with a hash table mapping token id pairs to merge ranks."""

    def __init__(self, ids: dict[str, int], merges: list[list[str]]):
        pair_to_id = {
            (ids[left], ids[right]): ids[left + right]
            for left, right in reversed(merges)
        }
        self._byte_ids = np.array(
            [ids[char] for char in _build_byte_alphabet()], np.int32
        )
        self._merged = np.array(list(pair_to_id.values())[::-1], np.int32)
        hashes, slots = self._hashed(
            *np.array(list(pair_to_id)[::-1], np.int32).reshape(-1, 2).T
        )
        # One past the last rank is the sentinel for "no merge".
        self._hashes = np.append(hashes, np.uint64(0))
        self._by_hash = np.append(np.argsort(hashes), len(hashes))
        self._sorted = np.sort(hashes)
        self._ranks = np.full(2**PAIR_BITS, len(hashes), np.int32)
        self._ranks[slots] = np.where(
            np.bincount(slots)[slots] > 1, CROWDED, np.arange(len(hashes))
        )

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "ByteMerges | None":
        """Build the merge table from a tokenizer, or return ``None`` if it applies other processing to plain words."""
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        added_tokens = pa.array(
            [token["content"] for token in config["added_tokens"]], pa.string()
        )
        is_supported = (
            model["type"] == "BPE"
            and not any(map(model.get, unsupported_options))
            and config["normalizer"] is None
            and [*map(pre_tokenizer.get, ("type", "add_prefix_space", "use_regex"))]
            == ["ByteLevel", False, True]
            and is_plain(added_tokens).true_count == 0
            and all(char in model["vocab"] for char in _build_byte_alphabet())
            and all(isinstance(merge, list) for merge in model["merges"])
        )
        return cls(model["vocab"], model["merges"]) if is_supported else None

    @staticmethod
    def _hashed(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a collision-free 64-bit hash and a table slot for each token id pair."""
        hashes = (left.astype(np.int64) << 32 | right).view(np.uint64) * np.uint64(
            GOLDEN_RATIO
        )
        return hashes, (hashes >> (64 - PAIR_BITS)).view(np.int64)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes, slots = self._hashed(left.ravel(), right.ravel())
        ranks = self._ranks.take(slots)
        collisions = np.flatnonzero(ranks == CROWDED)
        ranks[collisions] = self._by_hash[
            np.searchsorted(self._sorted, hashes[collisions])
        ]
        return np.where(
            self._hashes.take(ranks) == hashes, ranks, len(self._merged)
        ).reshape(left.shape)

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray, best_merges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one merge per column. Each entry of ``best_merges`` packs a rank and a position into one integer."""
        (length, num_words), (rank, position) = ranks.shape, np.divmod(
            best_merges, PLAIN_WORD_BYTES
        )
        is_after = np.arange(length, dtype=np.int32)[:, None] > position
        flat_indices = position * np.int64(num_words) + np.arange(num_words)
        ids = ids[:-1] + is_after * (ids[1:] - ids[:-1])
        ranks = ranks[:-1] + is_after[:-1] * (ranks[1:] - ranks[:-1])
        ids.put(flat_indices, self._merged.take(rank))
        for pair_indices in (
            flat_indices[position > 0] - num_words,
            flat_indices[position < length - 1],
        ):
            ranks.ravel()[pair_indices] = self._ranks_of(
                ids.take(pair_indices), ids.take(pair_indices + num_words)
            )
        return ids, ranks

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode plain words as a binary column of token ids. The lowest-rank merge applies first, leftmost on ties.

        Each word is one column in a matrix of token ids, starting with the longest words. Every merge step shortens
        the active columns by one, and words of that length are then added to the matrix.
        """
        data, offsets = from_blobs(words, np.uint8)
        result = self._byte_ids.take(data)
        counts = np.diff(offsets)
        has_newline = pc.starts_with(words, "\n").to_numpy(zero_copy_only=False)
        starts = offsets[:-1] + has_newline
        lengths = (counts - has_newline).astype(np.uint8)
        max_length = int(lengths.max(initial=1))
        active = np.zeros(0, np.int64)
        ids = np.zeros((max_length, 0), np.int32)
        ranks = np.zeros((max_length - 1, 0), np.int32)
        for length in range(max_length, 1, -1):
            positions = np.arange(length, dtype=np.int32)[:, None]
            new_words = np.flatnonzero(lengths == length)
            new_ids = result.take(starts[new_words] + positions)
            active = np.append(active, new_words)
            ids = np.hstack([ids, new_ids])
            ranks = np.hstack([ranks, self._ranks_of(new_ids[:-1], new_ids[1:])])
            best_merges = (ranks * PLAIN_WORD_BYTES + positions[:-1]).min(axis=0)
            can_merge = best_merges < len(self._merged) * PLAIN_WORD_BYTES
            done = np.flatnonzero(~can_merge)
            pending = np.flatnonzero(can_merge)
            result[starts[active[done]] + positions], lengths[active[done]] = (
                ids.take(done, axis=1),
                length,
            )
            ids, ranks = self._merge_once(
                ids.take(pending, axis=1),
                ranks.take(pending, axis=1),
                best_merges[pending],
            )
            active = active[pending]
        result[starts[active]], lengths[active] = ids[0], 1
        counts = lengths.astype(np.int64) + has_newline
        return to_blobs(
            result.take(ranges(offsets[:-1], counts)), lengths_to_offsets(counts)
        ).cast(pa.binary())
