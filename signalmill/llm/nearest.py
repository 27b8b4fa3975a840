"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries and candidates are partitioned into fixed-size blocks, and each pair of blocks forms one tile of work. Each tile
estimates distances by multiplying quantised vectors. By the triangle inequality, the true distance differs from the
estimate by at most the sum of the two quantisation errors, so only pairs that could be in the top k are rescored in
double precision. These bounds always hold, so the result matches a brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import is_finite
from signalmill.llm.corpus import deduplicate_by_key
from signalmill.llm.ragged import run_offsets
from signalmill.llm.workers import SLICE_ROWS, Columns, map_groups, map_partitions

# Number of vector components per block, and maximum number of distances a task holds in memory at once.
BLOCK_VALUES = 2**21
MAX_PRODUCT_ELEMENTS = 2**20
INT8_MAX = 127
TOP_K_SCHEMA = "query_id LONG, scores ARRAY<DOUBLE>, vec_ids ARRAY<LONG>"
RESULT_SCHEMA = "query_id LONG, rank INT, vec_id LONG, score DOUBLE"


class Quantised:
    """Vectors quantised to int8 ``codes`` with per-vector scales. ``errors`` holds the L2 quantisation errors."""

    def __init__(self, vectors: np.ndarray):
        max_abs = np.abs(vectors).max(axis=1)
        self.scales = np.where(max_abs > 0, max_abs / INT8_MAX, 1)
        self.codes = np.rint(vectors / self.scales[:, None]).astype(np.int8)
        dequantised = self.codes * self.scales[:, None]
        self.errors = np.linalg.norm(vectors - dequantised, axis=1)
        self.squares = np.square(dequantised).sum(axis=1)
        # BLAS has no integer matmul, but float sums of integers are exact as long as they fit in the mantissa.
        self.factors = self.codes.astype(
            np.float32 if vectors.shape[1] * INT8_MAX**2 < 2**24 else np.float64
        )

    def distance_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the true pairwise distances to the vectors in ``other``."""
        squared_norms = self.squares[:, None] + other.squares
        dot_products = (
            self.factors @ other.factors.T * (self.scales[:, None] * other.scales)
        )
        distances = np.sqrt(np.maximum(squared_norms - 2 * dot_products, 0))
        # The second term allows for floating-point cancellation in the subtraction above.
        margin, other_margin = (
            side.errors + 1e-6 * np.sqrt(side.squares) for side in (self, other)
        )
        return (
            distances - margin[:, None] - other_margin,
            distances + margin[:, None] + other_margin,
        )


def _ids_and_matrix(
    batch: pa.RecordBatch, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    batch = batch.sort_by("vec_id")
    return batch["vec_id"].to_numpy(), batch["embedding"].flatten().to_numpy().astype(
        np.float64
    ).reshape(-1, dimensions)


def _limit_duplicate_vectors(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the row indices of the first ``max_copies`` occurrences of each distinct vector."""
    row_bytes = vectors.view(
        np.dtype((np.void, vectors.shape[1] * vectors.itemsize))
    ).ravel()
    order = np.argsort(row_bytes, kind="stable")
    runs = run_offsets(row_bytes[order])
    return np.sort(
        order[np.arange(len(order)) - np.repeat(runs[:-1], np.diff(runs)) < max_copies]
    )


def _search_tile(k: int, tile: pa.RecordBatch) -> Columns:
    dimensions = tile["dimensions"][0].as_py()
    is_query = tile["is_query"].to_numpy(zero_copy_only=False)
    if is_query.all() or not is_query.any():
        return [[], [], []]
    query_ids, queries = _ids_and_matrix(tile.filter(is_query), dimensions)
    ids, vectors = _ids_and_matrix(tile.filter(~is_query), dimensions)
    # Ties are broken by smallest id, so later duplicates of a vector can never reach the top k.
    eligible_idx = _limit_duplicate_vectors(vectors, k + 1)
    ids = ids[eligible_idx]
    vectors = vectors[eligible_idx]
    centre = np.median(vectors, axis=0)
    candidates = Quantised(vectors - centre)
    batch_size = max(1, MAX_PRODUCT_ELEMENTS // len(ids))
    # Keep k + 1 candidates, since one of them may be the query itself.
    cutoff_idx = min(k, len(ids) - 1)
    scores, neighbours = [], []
    for start in range(0, len(queries), batch_size):
        lower, upper = Quantised(
            queries[start : start + batch_size] - centre
        ).distance_bounds(candidates)
        shortlist_mask = (
            lower <= np.partition(upper, cutoff_idx, axis=1)[:, [cutoff_idx]]
        )
        for query_id, query, is_shortlisted in zip(
            query_ids[start:], queries[start:], shortlist_mask
        ):
            shortlist = np.flatnonzero(is_shortlisted & (ids != query_id))
            distances = np.sqrt(np.square(vectors[shortlist] - query).sum(axis=1))
            nearest = np.argsort(distances, kind="stable")[:k]
            scores.append(distances[nearest])
            neighbours.append(ids[shortlist[nearest]])
    return [query_ids, scores, neighbours]


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge per-tile results into each query's top ``k`` using a bounded heap. Input must be grouped by query."""

    def iter_ranked_rows() -> Iterator[tuple]:
        for query_id, group in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("query_id"),
        ):
            candidates = (
                pair for row in group for pair in zip(row["scores"], row["vec_ids"])
            )
            for rank, (score, vec_id) in enumerate(heapq.nsmallest(k, candidates), 1):
                yield query_id, rank, vec_id, score

    results = iter_ranked_rows()
    while rows := list(islice(results, SLICE_ROWS)):
        yield [list(column) for column in zip(*rows)]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    all_finite = F.forall(
        "embedding", lambda value: F.coalesce(is_finite(value), F.lit(False))
    )
    vectors = deduplicate_by_key(
        df.select(F.col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    return vectors.filter(all_finite & F.exists("embedding", lambda value: value != 0))


def _block_count(df: DataFrame, block_values: int) -> int:
    return max(
        1,
        math.ceil((df.agg(F.sum(F.size("embedding"))).first()[0] or 0) / block_values),
    )


def _assign_and_replicate_blocks(
    df: DataFrame, block_col: str, other_col: str, n_blocks: dict[str, int]
) -> DataFrame:
    """Hash each row to a block on its side of the join and replicate it for every block on the other side."""
    return df.select(
        "*",
        F.size("embedding").alias("dimensions"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks[block_col]))
        .cast("int")
        .alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_col] - 1))).alias(
            other_col
        ),
    )


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find up to ``k`` nearest candidates per query by Euclidean distance, excluding the query's own id.

    Both inputs must have ``vec_id`` and ``embedding`` columns. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    the distance as ``score``. Ties are broken by smallest id.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Only vectors of the same dimension are compared. Rows are deduplicated by id (see :func:`deduplicate_by_key`)
    and extra columns are ignored. Empty input returns an empty DataFrame.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks = _block_count(queries, block_values)
    min_blocks = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / n_query_blocks
    )
    n_blocks = {
        "query_block": n_query_blocks,
        "block": max(min_blocks, _block_count(candidates, block_values)),
    }
    query_blocks = _assign_and_replicate_blocks(
        queries, "query_block", "block", n_blocks
    ).withColumn("is_query", F.lit(True))
    candidate_blocks = _assign_and_replicate_blocks(
        candidates, "block", "query_block", n_blocks
    ).withColumn("is_query", F.lit(False))
    tile_top_k = map_groups(
        query_blocks.unionByName(candidate_blocks),
        ["dimensions", *n_blocks],
        partial(_search_tile, k),
        TOP_K_SCHEMA,
    )
    by_query = tile_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return map_partitions(by_query, partial(_merge_top_k, k), RESULT_SCHEMA)
