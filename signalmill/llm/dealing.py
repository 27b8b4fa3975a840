"""Partition documents into balanced shards, co-locating each with its top BM25 matches from the whole corpus.

Each document is merged with its best match, then each cluster with its best-matching cluster, as in affinity
clustering (Bateni et al. 2017), until every cluster fills a shard or has no external matches.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.llm.bm25 import CorpusStatistics
from signalmill.llm.components import connected_components, spanning_links
from signalmill.llm.corpus import join_by_id
from signalmill.llm.retrieval import (
    find_top_matches,
    build_index,
    compute_corpus_statistics,
    build_frequency_lookup,
    extract_key_terms,
    compute_shard_frequencies,
)
from signalmill.llm.workers import SLICE_BYTES, Columns, map_partitions
from signalmill.operators.joins import Lookup
from signalmill.operators.ordered import split_into_blocks, with_running_total
from signalmill.session import materialize, scratch_folder, settings
from signalmill.sources.storage import OutputFolder, escape_glob

# Overhead added to each document's text size, which caps the number of short documents in a shard.
DOCUMENT_OVERHEAD_BYTES = 256
# Number of top matches per document used as clustering edges.
MATCHES_PER_DOCUMENT = 10
# Approximate number of edges each task reduces locally before the global connected components step.
LINKS_PER_TASK = 2**19


class CorpusCounts(NamedTuple):
    """The ``corpus`` statistics and document frequencies a shard needs to compute corpus-wide BM25 scores.

    ``glossary`` is the broadcast document frequency lookup, and ``carried`` holds the frequencies missing from it as
    ``(doc_id, unlisted, shard)`` rows. Both are None when the corpus fits in a single shard.
    """

    corpus: CorpusStatistics
    glossary: Broadcast | None = None
    carried: DataFrame | None = None


@contextmanager
def _scratch_tables(
    spark: SparkSession,
) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
    """Yield a function that writes a named scratch table and reads it back. The tables are cleaned up on exit."""
    folder = OutputFolder(spark, scratch_folder(spark, "bm25"))

    def checkpoint(name: str, df: DataFrame) -> DataFrame:
        # Postings are unique, so Parquet would build a dictionary only to discard it.
        writer = df.write.option("parquet.enable.dictionary", "false")
        table_dir = folder.write_once(
            name, lambda path: writer.parquet(path, compression="zstd")
        )
        return spark.read.schema(df.schema).parquet(
            escape_glob(folder.path_of(table_dir))
        )

    try:
        yield checkpoint
    finally:
        for name in folder.finished_writes():
            folder.release(name)


def _reduce_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_batches := list(batches):
        yield spanning_links(
            *(column.to_numpy() for column in pa.concat_batches(edge_batches).columns)
        )


def _cluster_documents(
    docs: DataFrame, matches: DataFrame, shard_bytes: int
) -> DataFrame:
    """Add a ``path`` of cluster ids to each ``(doc_id, weight)`` row, from its top-level cluster down to its own id."""
    docs = docs.withColumns({"group": F.col("doc_id"), "path": F.array("doc_id")})
    edges = matches.toDF("group", "other", "score")
    while True:
        small_groups = (
            docs.groupBy("group")
            .agg(F.sum("weight").alias("weight"))
            .filter(F.col("weight") < shard_bytes)
        )
        best_matches = edges.groupBy("group").agg(
            F.min(F.struct(-F.col("score"), "other"))["other"].alias("other")
        )
        links = materialize(best_matches.join(small_groups, "group", "left_semi"))
        if (num_links := links.count()) == 0:
            return docs.drop("group")
        reduced_links = map_partitions(
            links.coalesce(math.ceil(num_links / LINKS_PER_TASK)),
            _reduce_links,
            "node LONG, root LONG",
        )
        components = Lookup(connected_components(reduced_links))
        docs = _remap_group_ids(docs, "group", components)
        docs = materialize(docs.withColumn("path", F.concat(F.array("group"), "path")))
        edges = _remap_group_ids(
            _remap_group_ids(edges, "group", components), "other", components
        ).filter(F.col("group") != F.col("other"))
        edges = materialize(
            edges.groupBy("group", "other").agg(F.max("score").alias("score"))
        )


def _remap_group_ids(df: DataFrame, column: str, components: Lookup) -> DataFrame:
    """Replace each group id in ``column`` with the id of the group it was merged into, if any."""
    joined = components.join(df.withColumnRenamed(column, "node"), ["node"], "left")
    return joined.withColumn(column, F.coalesce("component", "node")).drop(
        "node", "component"
    )


def assign_shards(
    texts: DataFrame, shard_bytes: int
) -> tuple[DataFrame, int, CorpusCounts]:
    """Assign each ``(doc_id, text)`` row to a ``shard`` of about ``shard_bytes``. The input must not contain nulls.

    Documents are ordered by cluster and split into equal shards by cumulative size, so a large cluster spans as many
    shards as it needs. Returns the sharded rows, the number of shards and the corpus counts.
    """
    texts = texts.select("doc_id", "text")
    with _scratch_tables(texts.sparkSession) as checkpoint:
        index = checkpoint("index", build_index(texts))
        corpus_stats = compute_corpus_statistics(index)
        docs = index.select(
            F.inline(F.arrays_zip("doc_ids", "text_bytes")).alias("doc_id", "weight")
        )
        docs = docs.withColumn("weight", F.col("weight") + DOCUMENT_OVERHEAD_BYTES)
        total_bytes = docs.agg(F.sum("weight")).first()[0] or 0
        num_shards = max(1, math.ceil(total_bytes / shard_bytes))
        if num_shards == 1:
            return (
                texts.withColumn("shard", F.pmod("doc_id", F.lit(num_shards))),
                num_shards,
                CorpusCounts(corpus_stats),
            )
        # Each index row holds an entire shard, so cap the Arrow batch size to send workers one row at a time.
        with settings(
            texts.sparkSession,
            {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)},
        ):
            frequencies = checkpoint(
                "frequencies", compute_shard_frequencies(index, corpus_stats)
            )
            freq_lookup = texts.sparkSession.sparkContext.broadcast(
                build_frequency_lookup(index, frequencies)
            )
            key_terms = materialize(
                extract_key_terms(index, corpus_stats, frequencies, freq_lookup)
            )
            matches = checkpoint(
                "matches",
                find_top_matches(index, corpus_stats, MATCHES_PER_DOCUMENT, key_terms),
            )
        # From here on, rows are narrow and re-read in every iteration, so use fewer tasks than for the index.
        num_tasks = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            math.ceil(corpus_stats.documents / LINKS_PER_TASK),
        )
        cluster_paths = _cluster_documents(
            docs.coalesce(num_tasks), matches, shard_bytes
        )
        order_cols = ["path", "doc_id"]
        blocks = split_into_blocks(
            cluster_paths.withColumn("line", F.lit(0)), ["line"], order_cols
        )
        running_totals = with_running_total(
            blocks, ["line"], order_cols, F.col("weight")
        )
        shard = F.floor(F.col("weight_before") / math.ceil(total_bytes / num_shards))
        shard_lookup = Lookup(running_totals.select("doc_id", shard.alias("shard")))
        missing_freqs = join_by_id(
            key_terms.select("doc_id", "unlisted"), shard_lookup, "inner"
        )
        return (
            join_by_id(texts, shard_lookup, "inner"),
            num_shards,
            CorpusCounts(corpus_stats, freq_lookup, missing_freqs),
        )
