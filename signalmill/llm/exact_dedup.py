"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders, Schlag and Müller 2013).

Most documents are unique, and a few bytes each are enough to prove it. Fingerprints are range-partitioned, with one
owner per range. Each input partition sends its sorted, compressed fingerprints to their owners and receives a bitmap
marking the duplicates. Only those candidates are grouped by text and compared byte by byte, so a fingerprint collision
never removes a document.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.llm import golomb
from signalmill.llm.corpus import collapse_white_space, join_by_id, get_document_texts
from signalmill.llm.ragged import lengths_to_offsets, run_offsets, to_lists
from signalmill.llm.workers import (
    Columns,
    map_groups,
    map_partitions,
    shuffle_partitions,
)
from signalmill.operators.joins import Lookup, salted_join
from signalmill.session import materialize

FINGERPRINTS_PER_OWNER = 2**21
# Maximum number of Arrow batches a partition buffers before sending its fingerprints.
BATCHES_PER_SENDER = 100
MESSAGE_SCHEMA = "sender LONG, owner LONG, n_sent INT, code BINARY, doc_ids ARRAY<LONG>, local_copies ARRAY<LONG>"
REPLY_SCHEMA = "sender LONG, owner LONG, bitmap ARRAY<TINYINT>"


def _build_fingerprint_messages(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one message per owner for each group of buffered batches, deduplicating fingerprints within the group."""
    while buffered := list(islice(batches, BATCHES_PER_SENDER)):
        table = pa.Table.from_batches(buffered).sort_by("fingerprint")
        doc_ids = table["doc_id"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy()
        runs = run_offsets(fingerprints)
        is_duplicate = np.repeat(np.diff(runs) > 1, np.diff(runs))
        fingerprint_owners, values = np.divmod(fingerprints[runs[:-1]], span)
        offsets = run_offsets(fingerprint_owners)
        owners = fingerprint_owners[offsets[:-1]]
        duplicate_offsets = np.append(
            np.searchsorted(fingerprints[is_duplicate], owners * span),
            is_duplicate.sum(),
        )
        yield [
            np.repeat(doc_ids[:1], len(owners)),
            owners,
            np.diff(offsets),
            [
                golomb.encode(values[start:end], span)
                for start, end in pairwise(offsets)
            ],
            to_lists(doc_ids[runs[:-1]], offsets),
            to_lists(doc_ids[is_duplicate], duplicate_offsets),
        ]


def _build_duplicate_bitmaps(span: int, messages: pa.RecordBatch) -> Columns:
    """Build a bitmap for each of one owner's messages, marking fingerprints that also occur in another message."""
    counts = messages["n_sent"].to_pylist()
    values = [
        golomb.decode(encoded, count, span)
        for encoded, count in zip(messages["code"].to_pylist(), counts)
    ]
    _, inverse, sender_counts = np.unique(
        np.concatenate(values), return_inverse=True, return_counts=True
    )
    masks = np.split(sender_counts[inverse] > 1, lengths_to_offsets(counts)[1:-1])
    bitmaps = [
        np.packbits(is_duplicate, bitorder="little").view(np.int8)
        for is_duplicate in masks
    ]
    return [messages["sender"], messages["owner"], bitmaps]


def find_duplicate_candidates(digests: DataFrame, spare_bits: int) -> DataFrame:
    """Return the ``doc_id`` of every row with a duplicate ``text_sha256``.

    About one in ``2**spare_bits`` unique rows is also returned as a false positive.
    """
    num_rows = digests.count()
    num_owners = max(
        shuffle_partitions(digests.sparkSession),
        math.ceil(num_rows / FINGERPRINTS_PER_OWNER),
    )
    span = max(1, math.ceil(num_rows / num_owners)) << spare_bits
    fingerprint = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long") % (
        num_owners * span
    )
    fingerprints = digests.select("doc_id", fingerprint.alias("fingerprint"))
    messages = materialize(
        map_partitions(
            fingerprints, partial(_build_fingerprint_messages, span), MESSAGE_SCHEMA
        )
    )
    replies = map_groups(
        messages.drop("doc_ids", "local_copies"),
        ["owner"],
        partial(_build_duplicate_bitmaps, span),
        REPLY_SCHEMA,
    )
    flagged_ids = F.filter(
        "doc_ids",
        lambda _, i: F.getbit(F.get("bitmap", F.shiftright(i, 3)), i % 8) == 1,
    )
    return messages.join(replies, ["sender", "owner"]).select(
        F.explode(F.array_union(flagged_ids, "local_copies")).alias("doc_id")
    )


def find_exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of whitespace to a single space.

    Returns one row per document with ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``, ``kept``
    and the ``text_sha256`` of the normalised text. ``spare_bits`` trades fingerprint size against false-positive
    comparisons and never changes the result.

    Null and empty texts form one group, and texts are never truncated. Rows with a null id and all other columns are
    ignored. Rows with the same id count once (see :func:`get_document_texts`). Empty input produces empty output.
    """
    texts = get_document_texts(docs)
    normalised = collapse_white_space(F.col("text"))
    digests = materialize(
        texts.select("doc_id", F.sha2(normalised, 256).alias("text_sha256"))
    )
    candidate_ids = Lookup(find_duplicate_candidates(digests, spare_bits))
    candidates = materialize(
        join_by_id(texts, candidate_ids, "left_semi").withColumn("text", normalised)
    )
    groups = candidates.groupBy("text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicates = salted_join(
        candidates, materialize(groups.filter(F.col("group_size") > 1)), ["text"]
    ).drop("text")
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
