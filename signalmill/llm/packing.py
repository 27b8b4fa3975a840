"""Retrieval-based sequence packing that places related documents in the same training context (Zhao et al. 2024).

Each document is queried against a corpus-wide BM25 index and assigned with its top matches to fixed-size shards, so
neither a hot source nor a large group of duplicates causes skew. Within a shard, each window starts with a seed
document and is filled with its highest-scoring unused neighbours. The document that overflows is split and seeds the
next window, so only the last sequence of a shard needs padding.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.llm.bm25 import CorpusStatistics, Postings, ShardIndex
from signalmill.llm.corpus import get_document_texts
from signalmill.llm.dealing import assign_shards
from signalmill.llm.ragged import lengths_to_offsets, ranges, to_blobs
from signalmill.llm.vocabulary import CutTexts, load_vocabulary, broadcast_tokenizer
from signalmill.llm.workers import Columns, map_cogroups, map_shards

SHARD_BYTES = 4 * 2**20
TOKEN_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id LONG, start LONG, length LONG, doc_tokens LONG, sequence_id LONG, offset LONG, token_ids BINARY"


def compute_retrieval_order(
    index: ShardIndex, lengths: list[int], window: int
) -> list[int]:
    """Return the greedy packing order of a shard's documents, given their token counts."""
    order = [index.take_first()]
    window_tokens = lengths[order[0]]
    while len(order) < len(lengths):
        window_tokens %= window
        for neighbour in index.take_neighbours(seed=order[-1]):
            order.append(neighbour)
            window_tokens += lengths[neighbour]
            if window_tokens >= window:
                break
    return order


def _pack_shard(
    definition: Broadcast,
    corpus: CorpusStatistics,
    glossary: Broadcast | None,
    window: int,
    end_id: int,
    shard: pa.RecordBatch,
    carried: pa.Table | None = None,
) -> Columns:
    shard = shard.sort_by("doc_id")
    pretokenised = CutTexts.of(shard["text"])
    token_ids, offsets = load_vocabulary(definition.value).encode_all(
        shard["text"], pretokenised
    )
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype(TOKEN_TYPE)
    lengths = np.diff(offsets) + 1
    postings = Postings.of_pieces(*pretokenised)
    if carried is None:
        doc_freqs = postings.sizes
    else:
        doc_freqs = glossary.value.having_of(
            postings, carried.sort_by("doc_id")["unlisted"].combine_chunks()
        )
    index = ShardIndex(postings, doc_freqs, corpus)
    order = compute_retrieval_order(index, lengths.tolist(), window)
    doc_starts = np.empty_like(lengths)
    doc_starts[order] = lengths_to_offsets(lengths[order])[:-1]
    doc_ends = doc_starts + lengths

    chunk_counts = (doc_ends - 1) // window - doc_starts // window + 1
    doc_idx = np.repeat(np.arange(len(shard)), chunk_counts)
    sequence_idx = ranges(doc_starts // window, chunk_counts)
    chunk_starts = np.maximum(doc_starts[doc_idx], sequence_idx * window)
    chunk_lengths = (
        np.minimum(doc_ends[doc_idx], (sequence_idx + 1) * window) - chunk_starts
    )
    return [
        shard["doc_id"].take(doc_idx),
        chunk_starts - doc_starts[doc_idx],
        chunk_lengths,
        lengths[doc_idx],
        (shard["shard"][0].as_py() << 32) + sequence_idx,
        chunk_starts % window,
        to_blobs(token_ids, lengths_to_offsets(chunk_lengths)),
    ]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and pack them into sequences of at most ``window`` tokens.

    Returns one row per chunk: ``doc_id``, the chunk's ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``sequence_id`` and ``offset`` in that sequence, and its ``token_ids`` as little-endian uint32. Every
    token belongs to exactly one chunk, and the result is independent of input partitioning.

    Null or empty texts produce only the ``end_id`` token, and long texts span as many sequences as needed. Score ties
    are broken by smallest id. Null ids and extra columns are ignored, and rows are deduplicated by id (see
    :func:`get_document_texts`). Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("A sequence needs room for at least one token.")
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    sharded, n_shards, (corpus, frequency_lookup, unlisted_freqs) = assign_shards(
        get_document_texts(docs), shard_bytes
    )
    pack = partial(_pack_shard, definition, corpus, frequency_lookup, window, end_id)
    if unlisted_freqs is None:
        return map_shards(sharded, "shard", n_shards, pack, PIECE_SCHEMA)
    return map_cogroups(sharded, unlisted_freqs, "shard", pack, PIECE_SCHEMA, n_shards)


def assemble_sequences(
    chunks: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Combine chunks into one row per ``sequence_id`` with ordered ``doc_ids``, ``n_tokens`` and ``token_ids``.

    Short sequences are padded to ``window`` unless their length is a power of two, which already batches efficiently.
    ``n_tokens`` excludes padding.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
    )
    tokens = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padded = F.rpad(
        tokens,
        length * TOKEN_TYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        "n_tokens",
        padded.alias("token_ids"),
    )
