"""Distributed byte-pair encoding (BPE) by tree merge, and decoding.

A long text is recursively split at its midpoint, regardless of token boundaries, and the leaves are encoded in separate
tasks. Siblings are then merged level by level. Tokens next to a split may be wrong, so a window around the boundary is
re-encoded, doubling in size until it matches both sides exactly. A BPE sequence is valid if every adjacent token pair
is valid (Berglund and van der Merwe 2023), so tokens beyond the matching region do not need re-encoding.
"""

import unicodedata
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.llm.corpus import get_document_texts
from signalmill.llm.ragged import to_lists
from signalmill.llm.vocabulary import load_vocabulary, broadcast_tokenizer
from signalmill.llm.workers import Columns, map_groups, map_texts, ship_package
from signalmill.session import materialize

LEAF_CHARS = 2**15
ENCODE_BATCH_BYTES = 4 * 2**20
# Initial window size in characters on each side of a boundary, longer than any special token.
INITIAL_BOUNDARY_CONTEXT = 64
MIN_MATCHING_TOKENS = 4
# At each depth, a text's nodes are numbered left to right; the children of node n are 2n and 2n + 1.
LEAF_SCHEMA = "doc_id LONG, depth INT, node LONG, text STRING"
NODE_SCHEMA = "doc_id LONG, node LONG, text STRING, token_ids ARRAY<INT>"


class EncodedText(NamedTuple):
    """A text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def concatenate(
    left: EncodedText, right: EncodedText, encode: Callable[[str], np.ndarray]
) -> EncodedText:
    """Concatenate two encoded texts, re-encoding only as much as needed around the boundary."""
    context_chars = INITIAL_BOUNDARY_CONTEXT
    while True:
        tail = left.text[-context_chars:]
        head = right.text[:context_chars]
        tail_ids = encode(tail)
        window_ids = encode(tail + head)
        head_ids = encode(head)
        prefix_len = _common_prefix_length(tail_ids, window_ids)
        suffix_len = _common_prefix_length(
            head_ids[::-1], window_ids[prefix_len:][::-1]
        )
        stale_left = len(tail_ids) - prefix_len
        stale_right = len(head_ids) - suffix_len
        left_matches = (
            _common_prefix_length(left.ids[::-1], tail_ids[::-1])
            >= stale_left + MIN_MATCHING_TOKENS
        )
        right_matches = (
            _common_prefix_length(right.ids, head_ids)
            >= stale_right + MIN_MATCHING_TOKENS
        )
        if (left_matches or context_chars >= len(left.text)) and (
            right_matches or context_chars >= len(right.text)
        ):
            boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
            ids = np.concatenate(
                [
                    left.ids[: len(left.ids) - stale_left],
                    boundary_ids,
                    right.ids[stale_right:],
                ]
            )
            return EncodedText(left.text + right.text, ids)
        context_chars *= 2


def split_in_half(text: str) -> tuple[str, str]:
    """Split at the midpoint, but never before a combining mark, since normalization can move marks arbitrarily far."""
    middle = len(text) // 2
    while middle < len(text) and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    return text[:middle], text[middle:]


def _split_into_leaves(leaf_chars: int, batch: pa.RecordBatch) -> Columns:
    rows = []
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        leaves, depth = split_in_half(text), 1
        while len(text) > leaf_chars << depth:
            leaves, depth = [
                half for leaf in leaves for half in split_in_half(leaf)
            ], depth + 1
        rows += [(doc_id, depth, node, leaf) for node, leaf in enumerate(leaves)]
    return [list(column) for column in zip(*rows)]


class _TokenizerTasks:
    """Executor-side operations for one tokenizer. :meth:`_result` formats both unsplit texts and merged roots."""

    def __init__(self, tokenizer_broadcast: Broadcast, with_decoded: bool):
        self._definition = tokenizer_broadcast
        self._with_decoded = with_decoded
        self.result_schema = "doc_id LONG, token_ids ARRAY<INT>" + (
            ", decoded STRING" if with_decoded else ""
        )

    def encode_whole(self, batch: pa.RecordBatch) -> Columns:
        return self._result(batch["doc_id"], self._encode(batch))

    def encode_leaves(self, batch: pa.RecordBatch) -> Columns:
        return [batch["doc_id"], batch["node"], batch["text"], self._encode(batch)]

    def join(self, pair: pa.RecordBatch) -> Columns:
        pair = pair.sort_by("node")
        children = (
            EncodedText(text.as_py(), ids.values.to_numpy())
            for text, ids in zip(pair["text"], pair["token_ids"])
        )
        text, ids = concatenate(
            *children, load_vocabulary(self._definition.value).encode
        )
        return [pair["doc_id"][:1], pair["parent"][:1], [text], pa.array([ids])]

    def join_root(self, pair: pa.RecordBatch) -> Columns:
        doc_id, _, _, token_ids = self.join(pair)
        return self._result(doc_id, token_ids)

    def _encode(self, batch: pa.RecordBatch) -> pa.Array:
        return to_lists(
            *load_vocabulary(self._definition.value).encode_all(batch["text"])
        )

    def _result(self, doc_ids: pa.Array, token_ids: pa.Array) -> Columns:
        if self._with_decoded:
            return [
                doc_ids,
                token_ids,
                load_vocabulary(self._definition.value).decode_all(token_ids),
            ]
        return [doc_ids, token_ids]


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = LEAF_CHARS,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each document with a ``tokenizers`` JSON file, adding no special tokens.

    Returns ``doc_id`` and ``token_ids``, which do not depend on ``leaf_chars``. With ``with_decoded``, the same pass
    adds ``decoded``, the round-tripped text. A text that fits in one leaf is never shuffled.

    Null and empty texts have no tokens, and long texts are never truncated. Rows with a null id and all other columns
    are ignored, and rows are deduplicated by id (see :func:`get_document_texts`). Empty input gives an empty result.
    """
    tasks = _TokenizerTasks(
        broadcast_tokenizer(docs.sparkSession, tokenizer_path), with_decoded
    )
    texts = get_document_texts(docs)
    is_long = F.octet_length("text") > leaf_chars
    encoded_short = map_texts(
        texts.filter(~is_long),
        tasks.encode_whole,
        tasks.result_schema,
        ENCODE_BATCH_BYTES,
    )
    leaves = materialize(
        map_texts(
            texts.filter(is_long), partial(_split_into_leaves, leaf_chars), LEAF_SCHEMA
        )
    )
    merged = None
    for depth in range(leaves.agg(F.max("depth")).first()[0] or 0, 0, -1):
        level_leaves = leaves.filter(F.col("depth") == depth).repartition(
            "doc_id", "node"
        )
        nodes = map_texts(
            level_leaves, tasks.encode_leaves, NODE_SCHEMA, ENCODE_BATCH_BYTES
        )
        if merged is not None:
            nodes = nodes.unionByName(merged)
        merge_fn, schema = (
            (tasks.join, NODE_SCHEMA)
            if depth > 1
            else (tasks.join_root, tasks.result_schema)
        )
        merged = map_groups(
            nodes.withColumn("parent", F.shiftright("node", 1)),
            ["doc_id", "parent"],
            merge_fn,
            schema,
        )
    return encoded_short if merged is None else encoded_short.unionByName(merged)


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, into the ``decoded`` column.

    Null and empty lists decode to an empty string, and null or unknown ids are skipped. All other columns pass through.
    """
    ship_package(encoded_docs.sparkSession)
    tokenizer_broadcast = broadcast_tokenizer(encoded_docs.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return load_vocabulary(tokenizer_broadcast.value).decode_all(token_ids)

    non_negative_ids = F.filter(
        F.col("token_ids").cast("array<int>"), lambda token_id: token_id >= 0
    )
    return encoded_docs.withColumn("decoded", decode(non_negative_ids))
