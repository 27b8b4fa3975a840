"""Substring deduplication using Rabin-Karp hashes of sliding word windows.

Each window is identified by two independent hashes: a partition hash selects its bucket, and a 64-bit hash detects
duplicates within that bucket. Bucket size stays constant as the corpus grows, so the per-window collision probability
stays near 1e-13 at any scale. Windows are shuffled in packed columns and deduplicated map-side to limit skew: even a
passage that appears in a third of all documents adds only one entry per batch to its bucket.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.llm.corpus import (
    join_by_id,
    deduplicate_by_doc_id,
    estimate_text_bytes,
    get_document_texts,
)
from signalmill.llm.ragged import from_blobs, ranges, run_offsets, to_blobs
from signalmill.llm.words import FIRST_MIXER, mix64, span_hashes, split_words
from signalmill.llm.workers import (
    Columns,
    bounded_slices,
    map_shards,
    map_texts,
    shuffle_partitions,
)
from signalmill.operators.joins import Lookup

BUCKET_TEXT_BYTES = 6 * 2**20
SENDER_TEXT_BYTES = 4 * 2**20
# `settled` marks windows already identified as duplicates map-side. They are forwarded without being rechecked.
WINDOW_SCHEMA = (
    "bucket LONG, settled BOOLEAN, hashes BINARY, doc_ids BINARY, starts BINARY"
)
# Duplicates are repartitioned by `home`: the hash of the document id modulo the number of buckets.
REPEAT_SCHEMA = "home LONG, doc_ids BINARY, starts BINARY"
INTERVALS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def _is_duplicate_window(
    hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs at an earlier ``(doc_id, start)`` position."""
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    candidates = np.flatnonzero(
        pc.is_in(hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    )
    candidates = candidates[
        np.lexsort((starts[candidates], doc_ids[candidates], hashes[candidates]))
    ]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[candidates[1:]] = hashes[candidates[1:]] == hashes[candidates[:-1]]
    return is_duplicate


def _pack_by_target(
    partition_ids: np.ndarray, num_partitions: int, *columns: np.ndarray
) -> Columns:
    """Return one row per non-empty target partition, packing its values from each column into a binary blob."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(num_partitions)), kind="stable"
    )
    offsets = run_offsets(partition_ids[order])
    return [
        partition_ids[order[offsets[:-1]]],
        *(to_blobs(values[order], offsets) for values in columns),
    ]


def _unpack_positions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        from_blobs(batch["doc_ids"], np.int64)[0],
        from_blobs(batch["starts"], np.int32)[0],
    )


def _partition_windows_by_hash(
    window: int, buckets: int, batch: pa.RecordBatch
) -> Columns:
    words = split_words(batch["text"])
    counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    batch_starts = ranges(words.offsets[:-1], counts)
    word_hashes = words.hashes()
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
    starts = (batch_starts - np.repeat(words.offsets[:-1], counts)).astype(np.int32)
    hashes = span_hashes(word_hashes, batch_starts, batch_starts + window)
    partition_keys = span_hashes(
        word_hashes, batch_starts, batch_starts + window, base=FIRST_MIXER
    )
    is_duplicate = _is_duplicate_window(hashes, doc_ids, starts)
    partition_keys[is_duplicate], hashes[is_duplicate] = (
        mix64(doc_ids[is_duplicate].view(np.uint64)),
        0,
    )
    targets, *packed = _pack_by_target(
        partition_keys % buckets * 2 + is_duplicate,
        2 * buckets,
        hashes,
        doc_ids,
        starts,
    )
    return [targets // 2, targets % 2 == 1, *packed]


def _partition_duplicates_by_document(buckets: int, bucket: pa.RecordBatch) -> Columns:
    hashes, offsets = from_blobs(bucket["hashes"], np.uint64)
    doc_ids, starts = _unpack_positions(bucket)
    is_duplicate = np.repeat(
        bucket["settled"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    needs_check = ~is_duplicate
    is_duplicate[needs_check] = _is_duplicate_window(
        hashes[needs_check], doc_ids[needs_check], starts[needs_check]
    )
    doc_ids = doc_ids[is_duplicate]
    starts = starts[is_duplicate]
    return _pack_by_target(
        mix64(doc_ids.view(np.uint64)) % buckets, buckets, doc_ids, starts
    )


def _merge_windows(window: int, home: pa.RecordBatch) -> Columns:
    """Merge each document's overlapping or adjacent duplicate windows into maximal intervals."""
    doc_ids, starts = _unpack_positions(home)
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts = doc_ids[order], starts[order]
    breaks = np.flatnonzero((doc_ids[1:] != doc_ids[:-1]) | (np.diff(starts) > window))
    first = np.append(0, breaks + 1)
    last = np.append(breaks, len(starts) - 1)
    intervals = pa.StructArray.from_arrays(
        [starts[first], starts[last] + window], ["start", "end"]
    )
    doc_offsets = run_offsets(doc_ids[first])
    return [
        doc_ids[first[doc_offsets[:-1]]],
        pa.ListArray.from_arrays(doc_offsets, intervals),
    ]


def _find_duplicate_intervals(texts: DataFrame, window: int) -> DataFrame:
    buckets = max(
        shuffle_partitions(texts.sparkSession),
        math.ceil(estimate_text_bytes(texts) / BUCKET_TEXT_BYTES),
    )
    # Batches must be deterministic across task retries, since they determine which windows are marked `settled`.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    windows = map_texts(
        sorted_texts,
        partial(_partition_windows_by_hash, window, buckets),
        WINDOW_SCHEMA,
        SENDER_TEXT_BYTES,
    )
    duplicates = map_shards(
        windows,
        "bucket",
        buckets,
        partial(_partition_duplicates_by_document, buckets),
        REPEAT_SCHEMA,
    )
    merge = partial(_merge_windows, window)
    return map_shards(
        duplicates, "home", buckets, merge, f"doc_id LONG, intervals {INTERVALS_TYPE}"
    )


def _remove_intervals(texts: pa.Array, intervals: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    rows = np.repeat(np.arange(len(texts)), intervals.value_lengths().to_numpy())
    word_starts, word_ends = (
        words.offsets[rows] + bound.to_numpy()
        for bound in intervals.flatten().flatten()
    )
    separator_offsets = words.text_offsets[1:] - 1
    byte_starts = words.starts[word_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[word_ends], separator_offsets[rows]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[separator_offsets] = keep_mask[
        ranges(byte_starts, byte_ends - byte_starts)
    ] = False
    offsets = words.text_offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), words.text_offsets
    )
    cleaned = (
        to_blobs(words.data[keep_mask], offsets)
        .view(pa.large_string())
        .cast(pa.string())
    )
    n_removed = np.bincount(rows, word_ends - word_starts, len(texts)).astype(np.int64)
    return pa.StructArray.from_arrays(
        [cleaned, np.diff(words.offsets), n_removed], ["text", "n_words", "n_removed"]
    )


def _with_passage_removals(texts: DataFrame, window: int) -> DataFrame:
    """Add the removed ``intervals`` and the ``cut`` result struct. Requires ``text`` and a unique ``doc_id``."""
    if window < 1:
        raise ValueError("A window needs at least one word.")

    @F.arrow_udf("text STRING, n_words LONG, n_removed LONG")
    def remove_passages(text: pa.Array, intervals: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_intervals(text[span], intervals[span])
                for span in bounded_slices(text)
            ]
        )

    interval_lookup = Lookup(
        _find_duplicate_intervals(texts.select("doc_id", "text"), window)
    )
    return (
        join_by_id(texts, interval_lookup, "left")
        .withColumn(
            "intervals", F.coalesce("intervals", F.array().cast(INTERVALS_TYPE))
        )
        .withColumn("cut", remove_passages("text", "intervals"))
    )


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start position, and all windows are evaluated on the original input.
    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed``, and
    the removed word ``intervals`` as half-open ``[start, end)`` ranges. Each word is removed with its trailing
    whitespace; all other whitespace is preserved.

    Null text becomes an empty string, texts shorter than the window are unchanged, and long texts are searched in full.
    Rows with a null id and all other columns are ignored, and rows are deduplicated by id (see
    :func:`get_document_texts`). Empty input produces an empty result.
    """
    return _with_passage_removals(get_document_texts(docs), window).select(
        "doc_id", "cut.*", "intervals"
    )


def strip_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeated_passages`, preserving all other columns."""
    unique_docs = deduplicate_by_doc_id(docs).select(
        F.col("doc_id").cast("long"), "text", F.struct("*").alias("row")
    )
    updated_row = F.col("row").withField("text", F.col("cut.text"))
    return (
        _with_passage_removals(unique_docs, window)
        .select(updated_row.alias("row"))
        .select("row.*")
    )
