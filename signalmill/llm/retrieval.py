"""Corpus-wide top-k BM25 retrieval for every document.

The index has one row per shard, so the postings of a hot term are distributed across shards. Each task holds a block of
query documents, searches every shard for their key terms, and keeps a running top k. The result is exact.
Both the queries and the postings for a term grow with the corpus, so the cost is quadratic in the number of documents.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.llm.bm25 import (
    COUNT_SCHEMA,
    CorpusStatistics,
    DocumentFrequencyLookup,
    Postings,
    select_key_terms,
    compute_document_frequencies,
    having_of,
    count_shard_terms,
)
from signalmill.llm.ragged import from_blobs, lengths_to_offsets, to_blobs, to_lists
from signalmill.llm.scoring import Block, BlockSearch
from signalmill.llm.workers import Columns, bounded_slices, map_cogroups, map_partitions
from signalmill.session import materialize

# Maximum text bytes and documents per index shard, which bounds memory use during search.
INDEX_BYTES, INDEX_DOCUMENTS = 10 * 2**20, 2**12
# Every block scans the full index, so use narrow types. Term frequencies that saturate uint8 go in ``high_frequencies``.
STORED_TYPES = Postings(np.uint64, np.uint16, np.uint16, np.uint8, np.int64)
HIGH_FREQUENCY = 255
INDEX_SCHEMA = (
    "shard LONG, words LONG, doc_ids ARRAY<LONG>, text_bytes ARRAY<LONG>, "
    "terms BINARY, sizes BINARY, docs BINARY, frequencies BINARY, lengths BINARY, high_frequencies BINARY"
)
KEY_SCHEMA = "doc_id LONG, keys BINARY, rarities BINARY, unlisted BINARY"
# Approximate maximum query documents per task. Every block scans the full index, so prefer a few large blocks.
BLOCK_DOCUMENTS = 2**17
BLOCK_TYPES = Block(np.int64, np.int32, np.uint64, np.float64)
BLOCK_SCHEMA = "ids BINARY, keys BINARY, terms BINARY, rarities BINARY"


def build_index(texts: DataFrame) -> DataFrame:
    """Index non-null ``(doc_id, text)`` rows without a shuffle. Each ``shard`` is identified by its smallest id."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard_slice in bounded_slices(
                batch["text"], INDEX_BYTES, INDEX_DOCUMENTS
            ):
                shard = batch[shard_slice].sort_by("doc_id")
                postings = Postings.of(shard["text"])
                ids = shard["doc_id"].to_numpy()
                sizes = pc.binary_length(shard["text"]).to_numpy()
                offsets = lengths_to_offsets([len(ids)])
                high_freqs = postings.frequencies[
                    postings.frequencies >= HIGH_FREQUENCY
                ].astype(np.uint32)
                clipped = postings._replace(
                    frequencies=np.minimum(postings.frequencies, HIGH_FREQUENCY)
                )
                arrays = [*map(np.ndarray.astype, clipped, STORED_TYPES), high_freqs]
                blobs = [
                    to_blobs(values, lengths_to_offsets([len(values)]))
                    for values in arrays
                ]
                yield [
                    ids[:1],
                    [postings.lengths.sum()],
                    to_lists(ids, offsets),
                    to_lists(sizes, offsets),
                    *blobs,
                ]

    return map_partitions(texts.select("doc_id", "text"), index_partition, INDEX_SCHEMA)


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _decode_postings(row: pa.RecordBatch) -> Postings:
    clipped = Postings(
        *(
            from_blobs(row[name], dtype)[0]
            for name, dtype in STORED_TYPES._asdict().items()
        )
    )
    frequencies = clipped.frequencies.astype(np.uint32)
    frequencies[clipped.frequencies == HIGH_FREQUENCY] = from_blobs(
        row["high_frequencies"], np.uint32
    )[0]
    return clipped._replace(frequencies=frequencies)


def _block(row: pa.StructArray) -> Block:
    return Block(
        *(
            from_blobs(row.field(name), dtype)[0]
            for name, dtype in BLOCK_TYPES._asdict().items()
        )
    )


def compute_corpus_statistics(index: DataFrame) -> CorpusStatistics:
    """Count the documents and words across all shards."""
    n_documents, n_words = index.agg(F.sum(F.size("doc_ids")), F.sum("words")).first()
    return CorpusStatistics(n_documents or 0, n_words or 0)


def compute_shard_frequencies(index: DataFrame, corpus: CorpusStatistics) -> DataFrame:
    """Compute corpus-wide document frequencies for each shard's terms (see :func:`compute_document_frequencies`)."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in _iter_single_row_batches(batches):
            terms, sizes = (
                from_blobs(row[name], getattr(STORED_TYPES, name))[0]
                for name in ("terms", "sizes")
            )
            yield count_shard_terms(
                row["shard"][0].as_py(), terms, sizes, corpus.buckets
            )

    counts = map_partitions(
        index.select("shard", "terms", "sizes"), count_terms, COUNT_SCHEMA
    )
    return compute_document_frequencies(counts, corpus.buckets)


def build_frequency_lookup(
    index: DataFrame, frequencies: DataFrame
) -> DocumentFrequencyLookup:
    """Build a lookup from the shard with the most words, skipping single-document shards as their size is unbounded."""
    shard = (
        index.filter(F.size("doc_ids") > 1).agg(F.max_by("shard", "words")).first()[0]
    )
    if shard is None:
        return DocumentFrequencyLookup()
    [(terms,)] = index.filter(F.col("shard") == shard).select("terms").collect()
    freq_rows = sorted(
        frequencies.filter(F.col("shard") == shard).select("bucket", "having").collect()
    )
    return DocumentFrequencyLookup(
        np.frombuffer(terms, np.uint64),
        np.frombuffer(b"".join(row.having for row in freq_rows), np.int64),
    )


def extract_key_terms(
    index: DataFrame,
    corpus: CorpusStatistics,
    frequencies: DataFrame | None = None,
    frequency_lookup: Broadcast | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its highest-weighted terms as ``keys`` and their IDF weights as ``rarities``.

    Only terms that also occur in another document are selected. ``unlisted`` holds the document frequencies of the
    document's terms that are missing from the :class:`DocumentFrequencyLookup`. If ``frequencies`` is not provided, it
    is computed with :func:`compute_shard_frequencies`.
    """

    def extract_shard_terms(row: pa.RecordBatch, freq_rows: pa.Table) -> Columns:
        postings = _decode_postings(row)
        doc_freqs = having_of(freq_rows)
        keys, offsets = select_key_terms(postings, doc_freqs, corpus)
        hashes = to_blobs(postings.terms[keys], offsets)
        idfs = to_blobs(corpus.rarity(doc_freqs[keys]), offsets)
        unlisted_freqs = (
            frequency_lookup.value if frequency_lookup else DocumentFrequencyLookup()
        ).unlisted(postings, doc_freqs)
        return [row["doc_ids"].flatten(), hashes, idfs, unlisted_freqs]

    frequencies = (
        compute_shard_frequencies(index, corpus) if frequencies is None else frequencies
    )
    return map_cogroups(index, frequencies, "shard", extract_shard_terms, KEY_SCHEMA)


def find_top_matches(
    index: DataFrame,
    corpus: CorpusStatistics,
    k: int,
    key_terms: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` other documents for each ``doc_id``, ranked on its key terms, as ``match`` and ``score``.

    Ties are broken by smallest id, and documents containing none of the key terms are excluded. If ``key_terms`` is not
    provided, it is computed with :func:`extract_key_terms`.
    """

    def build_query_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if len((block := Block.of(batches)).terms):
            yield [
                to_blobs(values, lengths_to_offsets([len(values), 0]))
                for values in block
            ]

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        searcher = None
        for row in _iter_single_row_batches(batches):
            searcher = searcher or BlockSearch(_block(row["block"]), k)
            searcher.ask(
                row["doc_ids"].flatten().to_numpy(), _decode_postings(row), corpus
            )
        if searcher:
            yield from searcher.results()

    n_cores = index.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * max(math.ceil(corpus.documents / BLOCK_DOCUMENTS / n_cores), 1)
    key_terms = (
        extract_key_terms(index, corpus) if key_terms is None else key_terms
    ).drop("unlisted")
    queries = key_terms.repartitionById(
        n_tasks, F.pmod(F.xxhash64("doc_id"), F.lit(n_tasks)).cast("int")
    )
    blocks = map_partitions(queries, build_query_block, BLOCK_SCHEMA).select(
        F.struct("*").alias("block")
    )
    # Each task streams the full stored index, which avoids replicating it in a shuffle or holding it in memory.
    shards = (
        index.drop("text_bytes")
        .coalesce(1)
        .withColumn("is_first", F.monotonically_increasing_id() == 0)
    )
    # A block is larger than a shard, so join it to the first shard only. The rest join its empty placeholder row.
    is_empty = F.octet_length("block.ids") == 0
    pairs = shards.join(
        materialize(blocks).hint("shuffle_replicate_nl"), F.col("is_first") != is_empty
    )
    return map_partitions(pairs, search_shards, "doc_id LONG, match LONG, score DOUBLE")
