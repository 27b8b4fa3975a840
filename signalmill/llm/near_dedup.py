"""Near-duplicate clustering with SetSketch: LSH banding, likelihood filtering and exact Jaccard verification.

Buckets are never capped, collected or expanded into all pairs. Documents with identical shingle sets are deduplicated
first. Each bucket member is then compared only with the bucket's smallest id, its *pivot*, which clusters a group of
near duplicates of any size in linear time. Members left in different components may still be similar to each other.
Those that share enough shingles with other components to reach the threshold are compared exactly, in tiles of bounded
size.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.llm.components import connected_components, spanning_links
from signalmill.llm.corpus import join_by_id, get_document_texts
from signalmill.llm.ragged import from_blobs, to_blobs, to_lists
from signalmill.llm.setsketch import (
    REGISTER_TYPE,
    Banding,
    JointEstimate,
    build_sketches,
)
from signalmill.llm.shingles import (
    intersection_sizes,
    meets_ratio_threshold,
    build_shingle_sets,
)
from signalmill.llm.workers import Columns, map_groups, map_texts
from signalmill.operators.joins import Lookup, lookup_join, salted_join
from signalmill.session import materialize

SKETCH_SCHEMA = "doc_id LONG, n_shingles LONG, set_digest BINARY, registers BINARY"
SET_SCHEMA = "doc_id LONG, n_shingles LONG, shingles ARRAY<LONG>"
# Approximate maximum number of shingles and documents per block (one side of a tile).
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 2**20, 512
# Approximate maximum number of documents that one task compares with the same pivot.
PIVOT_TASK_DOCUMENTS = 20_000


def _sketch_texts(shingle_words: int, registers: int, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    sketches = to_blobs(
        build_sketches(shingles, offsets, registers).ravel(),
        np.arange(len(offsets)) * registers,
    )
    return [batch["doc_id"], np.diff(offsets), digests, sketches]


def _shingle_texts(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
    return [
        batch["doc_id"],
        np.diff(offsets),
        to_lists(shingles.view(np.int64), offsets),
    ]


def _pair_with_pivots(members: DataFrame, key: str) -> DataFrame:
    """Return ``(pivot, doc_id)`` pairs linking the smallest id per key (the pivot) to every other id with that key."""
    groups = members.groupBy(key).agg(
        F.min("doc_id").alias("pivot"), (F.count("*") > 1).alias("is_shared")
    )
    paired = lookup_join(
        members.select(key, "doc_id"),
        groups.filter("is_shared").select(key, "pivot"),
        [key],
    )
    return paired.filter(F.col("pivot") != F.col("doc_id")).select("pivot", "doc_id")


def _assign_lsh_buckets(sketches: DataFrame, banding: Banding) -> DataFrame:
    size = banding.width * REGISTER_TYPE.itemsize
    bands = [
        F.xxhash64(F.lit(band), F.substring("registers", band * size + 1, size))
        for band in range(banding.bands)
    ]
    return sketches.select("doc_id", F.explode(F.array(*bands)).alias("bucket"))


def _join_pair_features(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Join the shingle count and ``column`` for both sides of each pair, salting hot pivots to reduce skew."""
    features = table.select("doc_id", "n_shingles", column)
    pivot_features = features.toDF("pivot", "pivot_n_shingles", f"pivot_{column}")
    return salted_join(
        pairs.join(features, "doc_id"),
        pivot_features,
        ["pivot"],
        task_rows=PIVOT_TASK_DOCUMENTS,
    )


def _filter_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    @F.arrow_udf("boolean")
    def may_reach_threshold(
        left: pa.Array, right: pa.Array, left_sizes: pa.Array, right_sizes: pa.Array
    ) -> pa.Array:
        registers = (
            from_blobs(side, REGISTER_TYPE)[0].reshape(len(side), -1)
            for side in (left, right)
        )
        return pa.array(
            JointEstimate(
                *registers, left_sizes.to_numpy(), right_sizes.to_numpy()
            ).may_reach(threshold)
        )

    is_candidate = may_reach_threshold(
        "registers", "pivot_registers", "n_shingles", "pivot_n_shingles"
    )
    return (
        _join_pair_features(pairs, sketches, "registers")
        .filter(is_candidate)
        .select("pivot", "doc_id")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    intersection = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    union = F.col("n_shingles") + F.col("pivot_n_shingles") - intersection
    return (
        _join_pair_features(pairs, shingle_sets, "shingles")
        .filter(meets_ratio_threshold(intersection, union, threshold))
        .select("pivot", "doc_id")
    )


def _relabel_components(rows: DataFrame, merges: Lookup) -> DataFrame:
    """Update component ids using a ``(component_id, merged_into)`` mapping."""
    merged = merges.join(rows, ["component_id"], "left")
    return merged.withColumn(
        "component_id", F.coalesce("merged_into", "component_id")
    ).drop("merged_into")


def _merges(edges: DataFrame) -> Lookup:
    return Lookup(connected_components(edges).toDF("component_id", "merged_into"))


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in more than one component."""
    keys = rows.groupBy(key).agg(
        (F.min("component_id") != F.max("component_id")).alias("is_mixed")
    )
    return lookup_join(rows, keys.filter("is_mixed").select(key), [key], "left_semi")


def _filter_by_shingle_overlap(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep members that share enough shingles with other components to reach the threshold, and attach their sets."""
    docs = materialize(
        shingle_sets.join(members.select("doc_id", "component_id").distinct(), "doc_id")
    )
    shingles = docs.select(
        "doc_id", "component_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    overlap_counts = (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("doc_id", "n_shingles")
        .count()
    )
    candidates = overlap_counts.filter(
        meets_ratio_threshold(F.col("count"), F.col("n_shingles"), threshold)
    )
    return docs.join(candidates, "doc_id", "left_semi").join(
        members.select("doc_id", "pivot"), "doc_id"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each pivot's members into blocks and replicate them to one tile ``(low, high)`` per block pair.

    The last blocks are reserved for the largest component and are never paired with each other.
    """
    load = F.sum("n_shingles") / BLOCK_SHINGLES + F.count("*") / BLOCK_DOCUMENTS
    components = members.groupBy("pivot", "component_id").agg(load.alias("load"))
    layouts = components.groupBy("pivot").agg(
        F.max_by("component_id", "load").alias("largest"),
        F.ceil(F.max("load")).alias("own_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("mixed_blocks"),
    )
    n_reserved = F.col("own_blocks")
    n_mixed = F.col("mixed_blocks")
    id_hash = F.xxhash64("doc_id")
    in_largest = F.col("component_id") == F.col("largest")
    return (
        lookup_join(members, layouts.filter(n_mixed > 0), ["pivot"])
        .withColumn(
            "block",
            F.when(in_largest, n_mixed + F.pmod(id_hash, n_reserved)).otherwise(
                F.pmod(id_hash, n_mixed)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest, n_mixed).otherwise(n_mixed + n_reserved) - 1,
                )
            ),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(
            "pivot", "low", "high", "block", "component_id", "n_shingles", "shingles"
        )
    )


def _link_tile(threshold: float, tile: pa.RecordBatch) -> Columns:
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    intersection = intersection_sizes(left["shingles"], right["shingles"])
    union = (
        left["n_shingles"].to_numpy()[:, None]
        + right["n_shingles"].to_numpy()
        - intersection
    )
    left_idx, right_idx = np.nonzero(
        meets_ratio_threshold(intersection, union, threshold)
    )
    return spanning_links(
        left["component_id"].to_numpy()[left_idx],
        right["component_id"].to_numpy()[right_idx],
    )


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept``, which is true for that smallest id. Every edge is verified on the full shingle sets. The
    false negative rate for a pair exactly at the threshold is at most one in a million.

    Texts that are null or contain no words have no shingles or edges. Long texts are not truncated (see
    :func:`build_shingle_sets`). Null ids and extra columns are ignored, and rows are deduplicated by id (see
    :func:`get_document_texts`). Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word."
        )
    texts = get_document_texts(docs)
    banding = Banding.for_threshold(threshold)
    sketches = materialize(
        map_texts(
            texts,
            partial(_sketch_texts, shingle_words, banding.registers),
            SKETCH_SCHEMA,
        )
    )
    labelled = sketches.withColumn("component_id", F.col("doc_id"))
    non_empty = labelled.filter(F.col("n_shingles") > 0)
    exact_merges = Lookup(
        _pair_with_pivots(non_empty, "set_digest").toDF("merged_into", "component_id")
    )
    deduplicated = non_empty.join(exact_merges.hinted(), "component_id", "left_anti")

    pairs = materialize(
        _pair_with_pivots(
            _assign_lsh_buckets(deduplicated, banding), "bucket"
        ).distinct()
    )
    paired_ids = Lookup(
        pairs.select(F.explode(F.array("pivot", "doc_id")).alias("doc_id")).distinct()
    )
    paired_texts = join_by_id(texts, paired_ids, "left_semi")
    shingle_sets = materialize(
        map_texts(paired_texts, partial(_shingle_texts, shingle_words), SET_SCHEMA)
    )
    candidate_pairs = _filter_candidate_pairs(
        pairs, join_by_id(sketches, paired_ids, "left_semi"), threshold
    )
    pivot_merges = _merges(_verify_pairs(candidate_pairs, shingle_sets, threshold))
    clusters = _relabel_components(
        _relabel_components(
            labelled.select("doc_id", "n_shingles", "component_id"), exact_merges
        ),
        pivot_merges,
    )

    members = _relabel_components(
        pairs.withColumn("component_id", F.col("doc_id")), pivot_merges
    )
    unresolved = materialize(_filter_cross_component_keys(members, "pivot"))
    if not unresolved.isEmpty():
        tiles = _assign_tiles(
            materialize(_filter_by_shingle_overlap(unresolved, shingle_sets, threshold))
        )
        edges = map_groups(
            tiles,
            ["pivot", "low", "high"],
            partial(_link_tile, threshold),
            "left LONG, right LONG",
        )
        clusters = _relabel_components(clusters, _merges(edges))
    is_canonical = F.col("doc_id") == F.col("component_id")
    return clusters.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )
