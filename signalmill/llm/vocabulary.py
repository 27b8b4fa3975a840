"""Executor-side batch encoding and decoding from a tokenizer file, matching the ``tokenizers`` library exactly."""

import os
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from signalmill.llm.merges import ByteMerges, is_plain
from signalmill.llm.ragged import from_blobs, lengths_to_offsets, to_blobs
from signalmill.llm.words import Words, is_whitespace

# These three limits cap the word token cache at about 55 MB for words of typical length.
REMEMBERED_WORDS = 2**20
REMEMBERED_WORD_BYTES = 32
WORD_SLOTS = 2**22
WORDS_PER_CALL = 512
# Punctuation that ends a word when it follows a letter. Excludes apostrophes and the brackets used in special tokens.
CLOSING_MARKS = '!"#$%&()*+,-./:;?'
# Covers every type of boundary that _word_offsets splits on, to check whether a tokenizer splits there too.
PROBE = "It's one, two.  Three\n\nfour \n five.com\t6,7 é.\u00a0  (and more...) e.g., that's all. \r\n"
PROBE += "".join(f"so{mark} so{mark}on so{mark * 3}" for mark in CLOSING_MARKS)
IS_CLOSING_MARK = np.isin(np.arange(256), list(CLOSING_MARKS.encode()))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` JSON file for use with :func:`load_vocabulary`."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word boundaries, splitting before whitespace runs and between an ASCII letter and closing punctuation."""
    is_space = is_whitespace(data)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes. Whitespace runs must not be split.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) > 2
    after_letters = np.flatnonzero(is_letter[:-1] & ~(is_letter[1:] | is_space[1:])) + 1
    is_boundary[after_letters[IS_CLOSING_MARK[data[after_letters]]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class CutTexts(NamedTuple):
    """Dictionary-encoded words: ``places`` holds each word's index in ``distinct``; ``offsets`` delimits the texts."""

    distinct: pa.Array
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "CutTexts":
        """Split non-null texts into words, only before ASCII whitespace or punctuation. All bytes are preserved."""
        data, text_offsets = from_blobs(texts, np.uint8)
        word_offsets = _word_offsets(data, text_offsets)
        words = to_blobs(data, word_offsets).dictionary_encode()
        offsets = np.searchsorted(word_offsets, text_offsets)
        return cls(
            words.dictionary.cast(pa.binary()), words.indices.to_numpy(), offsets
        )


class WordTokenCache:
    """A cache of token ids by word, stored as two binary columns with a hash table of row indices."""

    def __init__(self):
        # Empty slots point to row 0, a sentinel whose empty word never matches.
        self._words = self._ids = pa.array([b""])
        self._rows = np.zeros(WORD_SLOTS, np.int32)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Look up the token ids of distinct words by exact byte match, calling ``encode`` for cache misses."""
        data, offsets = from_blobs(words, np.uint8)
        slots = (
            Words(
                data, offsets, offsets[:-1], offsets[1:], np.arange(len(offsets))
            ).hashes()
            % WORD_SLOTS
        )
        rows = self._rows[slots]
        ids = self._ids.take(rows)
        is_miss = pc.not_equal(self._words.take(rows), words)
        misses = pc.indices_nonzero(is_miss).to_numpy()
        if len(misses) == 0:
            return ids
        new_ids = encode(words.take(misses))
        is_cacheable = (rows[misses] == 0) & (
            np.diff(offsets)[misses] <= REMEMBERED_WORD_BYTES
        )
        self._remember(
            slots[misses[is_cacheable]],
            words.take(misses[is_cacheable]),
            new_ids.filter(is_cacheable),
        )
        return pc.replace_with_mask(ids, is_miss, new_ids)

    def _remember(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        """Insert entries. A full cache first evicts its newest quarter, since frequent words are cached early."""
        num_retained = len(self._words)
        if num_retained >= REMEMBERED_WORDS:
            num_retained = REMEMBERED_WORDS * 3 // 4
            self._rows[self._rows >= num_retained] = 0
        self._rows[slots] = num_retained + np.arange(len(slots))
        self._words = pa.concat_arrays([self._words[:num_retained], words])
        self._ids = pa.concat_arrays([self._ids[:num_retained], ids])


class Vocabulary:
    """Encodes without special tokens, truncation or padding, and decodes without skipping any token.

    Most tokenizers never merge across word boundaries. For those, each distinct word is encoded once and cached.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory, self._merges = WordTokenCache(), ByteMerges.of(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([PROBE, *added_tokens, PROBE])
        per_word_ids = self._encode_by_words(CutTexts.of(pa.array([probe])))[0]
        self._splits_words = np.array_equal(per_word_ids, self.encode(probe))

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode_all(
        self, texts: pa.Array, cut: CutTexts | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into flat token ids and per-text offsets. Pass ``cut`` to reuse a word split."""
        if self._splits_words:
            return self._encode_by_words(cut or CutTexts.of(texts))
        encoded = [self.encode(text) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def decode_all(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids. Unknown ids are skipped, and a null list decodes to an empty string."""
        token_ids = token_ids.fill_null([])
        if self._tokenizer.decoder is not None:
            return pa.array(
                [self._tokenizer.decode(ids, False) for ids in token_ids.to_pylist()],
                pa.string(),
            )
        vocab_ids, vocab_tokens = self._tokens
        indices = pc.index_in(token_ids.flatten(), vocab_ids)
        offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        offsets -= np.searchsorted(
            pc.indices_nonzero(indices.is_null()).to_numpy(), offsets
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, vocab_tokens.take(indices.drop_null())),
            " ",
        )

    @cached_property
    def _tokens(self) -> tuple[pa.Array, pa.Array]:
        token_to_id = self._tokenizer.get_vocab()
        return pa.array(token_to_id.values(), pa.int32()), pa.array(
            token_to_id.keys(), pa.string()
        )

    def _encode_by_words(self, cut: CutTexts) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._memory.ids_of(cut.distinct, self._encode_words)
        ids, offsets = from_blobs(encoded.take(cut.places), np.int32)
        return ids, offsets[cut.offsets]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._merges is None:
            return self._encode_by_library(words)
        needs_fallback = pc.invert(is_plain(words))
        ids = self._merges.encode(pc.if_else(needs_fallback, b"", words))
        if needs_fallback.true_count == 0:
            return ids
        return pc.replace_with_mask(
            ids, needs_fallback, self._encode_by_library(words.filter(needs_fallback))
        )

    def _encode_by_library(self, words: pa.Array) -> pa.Array:
        encoded = []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = (
                words[start : start + WORDS_PER_CALL]
                .view(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            encoded.append(to_blobs(np.array(encoding.ids, np.int32), offsets))
        return pa.concat_arrays(encoded).cast(pa.binary())


@lru_cache(maxsize=1)
def load_vocabulary(definition: str) -> Vocabulary:
    """Load the vocabulary for a tokenizer definition, cached per worker across tasks."""
    return Vocabulary(definition)
