"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a normalised TF-IDF vector of character n-grams. Training vectors are clustered per language
with spherical k-means, so a language can cover several scripts or styles. A text is rejected if its similarity to the
nearest centroid is much lower than that of training texts with a similar number of distinct n-grams. Short texts are
far from every centroid, so a fixed threshold would either reject them all or accept long gibberish.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.llm.ngrams import Counts, NgramHasher
from signalmill.llm.ragged import lengths_to_offsets, offsets_to_list_indices, ranges
from signalmill.llm.sampling import sample_by_label
from signalmill.llm.workers import ship_package

NGRAMS = NgramHasher(shortest=1, longest=3, bits=18)
UNDETERMINED = "und"
MIN_RELATIVE_SIMILARITY = 0.4
# Number of most frequent n-grams kept as features, which limits the model to 256 KiB per centroid.
DIMENSIONS = 2**16
# K-means stops when the mean cosine similarity improves by less than this.
TOLERANCE = 1e-3
PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"


class Vectors(NamedTuple):
    """Sparse vectors in CSR format. Each vector is either L2-normalised or empty."""

    columns: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "Vectors":
        sizes = np.diff(self.offsets)[rows]
        indices = ranges(self.offsets[rows], sizes)
        return Vectors(
            self.columns[indices], self.weights[indices], lengths_to_offsets(sizes)
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per vector and one column per centroid."""
        bounds = pairwise(self.offsets.tolist())
        return np.array(
            [
                self.weights[start:end] @ centroids.take(self.columns[start:end], 0)
                for start, end in bounds
            ]
        )


@dataclass(frozen=True)
class TfIdf:
    """Inverse document frequency and feature column per hash bucket. Column 0 is for out-of-vocabulary n-grams."""

    rarity: np.ndarray
    column: np.ndarray

    @classmethod
    def fit(cls, counts: Counts) -> "TfIdf":
        frequencies = np.bincount(counts.buckets, minlength=NGRAMS.size)
        top_buckets = np.argsort(-frequencies, kind="stable")[
            : min(DIMENSIONS, np.count_nonzero(frequencies))
        ]
        column = np.zeros(NGRAMS.size, np.int32)
        column[top_buckets] = np.arange(1, len(top_buckets) + 1)
        return cls(
            (1 + np.log(len(counts.offsets) / (1 + frequencies))).astype(np.float32),
            column,
        )

    def vectors(self, counts: Counts) -> Vectors:
        weights = (1 + np.log(counts.counts)) * self.rarity.take(counts.buckets)
        row_ids = offsets_to_list_indices(counts.offsets)
        weights /= np.sqrt(np.bincount(row_ids, np.square(weights))).astype(np.float32)[
            row_ids
        ]
        return Vectors(self.column.take(counts.buckets), weights, counts.offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier. ``centroids`` has one column for each entry of ``languages``.

    ``usual_cosines`` holds the baseline training similarity for each of the ``size_classes``, which bin texts by the
    log2 of their distinct n-gram count.
    """

    tf_idf: TfIdf
    centroids: np.ndarray
    languages: list[str]
    size_classes: np.ndarray
    usual_cosines: np.ndarray

    def judge(self, texts: pa.Array, min_relative_similarity: float) -> pa.StructArray:
        counts = NGRAMS.count(texts)
        similarities = self.tf_idf.vectors(counts).cosines(self.centroids)
        sizes = np.diff(counts.offsets)
        scores = np.clip(similarities.max(axis=1).astype(np.float64), 0, 1)
        labels = np.where(
            sizes > 0,
            np.array(self.languages)[similarities.argmax(axis=1)],
            UNDETERMINED,
        )
        baselines = np.interp(
            np.log2(np.maximum(sizes, 1)), self.size_classes, self.usual_cosines
        )
        rejected = (sizes == 0) | (scores < min_relative_similarity * baselines)
        return pa.StructArray.from_arrays(
            [labels, scores, rejected], ["lang_pred", "score", "rejected"]
        )


def _count_ngrams(texts: pa.Array) -> Counts:
    batch_counts = [NGRAMS.count(texts[batch]) for batch in NGRAMS.slices(texts)] or [
        NGRAMS.count(pa.array([""]))
    ]
    buckets, counts, offsets = zip(*batch_counts)
    return Counts(
        np.concatenate(buckets),
        np.concatenate(counts),
        lengths_to_offsets(np.concatenate([*map(np.diff, offsets)])),
    )


def _fit_spherical_kmeans(
    vectors: Vectors, num_clusters: int, num_features: int
) -> np.ndarray:
    """Fit spherical k-means with round-robin initialisation and return the centroids of non-empty clusters."""
    sizes = np.diff(vectors.offsets)
    assignments = np.arange(len(sizes)) % num_clusters
    mean_similarity = 0.0
    while True:
        indices = vectors.columns * num_clusters + np.repeat(assignments, sizes)
        sums = np.bincount(
            indices, vectors.weights, num_features * num_clusters
        ).reshape(num_features, num_clusters)
        sums[0] = 0
        norms = np.linalg.norm(sums, axis=0)
        centroids = (sums / np.where(norms > 0, norms, 1)).astype(np.float32)
        similarities = vectors.cosines(centroids)
        if similarities.max(axis=1).mean() < mean_similarity + TOLERANCE:
            return centroids[:, norms > 0]
        assignments = similarities.argmax(axis=1)
        mean_similarity = similarities.max(axis=1).mean()


def fit_language_model(
    docs: DataFrame,
    num_clusters: int = 3,
    sample_rows: int = 4000,
    sample_bytes: int = 16 * 2**20,
) -> LanguageModel:
    """Fit up to ``num_clusters`` centroids per language from the ``text`` and ``lang`` columns.

    The training sample has at most ``sample_rows`` untruncated texts totalling at most ``sample_bytes``, split evenly
    across languages. Rows with no language or no letters are ignored. If no rows remain, the model predicts ``und``
    for every text and rejects only those with no letters.
    """
    sample = sample_by_label(docs, "lang", sample_rows, sample_bytes)
    counts = _count_ngrams(sample["text"].combine_chunks())
    tf_idf = TfIdf.fit(counts)
    nonempty_rows = np.flatnonzero(np.diff(counts.offsets))
    if len(nonempty_rows) == 0:
        return LanguageModel(
            tf_idf,
            np.zeros((1, 1), np.float32),
            [UNDETERMINED],
            np.zeros(1),
            np.zeros(1),
        )
    vectors = tf_idf.vectors(counts).take(nonempty_rows)
    labels = sample["label"].to_numpy()[nonempty_rows]
    centroids_by_language = {
        language: _fit_spherical_kmeans(
            vectors.take(np.flatnonzero(labels == language)),
            num_clusters,
            tf_idf.column.max() + 1,
        )
        for language in sorted(set(labels))
    }
    centroids = np.hstack(list(centroids_by_language.values()))
    languages = [
        language
        for language, lang_centroids in centroids_by_language.items()
        for _ in lang_centroids.T
    ]

    scores = vectors.cosines(centroids).max(axis=1)
    row_size_classes = np.ceil(np.log2(np.diff(vectors.offsets)))
    size_classes = sorted(set(row_size_classes))
    baselines = [
        np.median(scores[row_size_classes == size_class]) for size_class in size_classes
    ]
    # Make the baseline non-decreasing from zero, so texts with fewer n-grams never get a stricter threshold.
    baselines = np.minimum.accumulate(baselines[::-1])[::-1]
    return LanguageModel(
        tf_idf,
        centroids,
        languages,
        np.array([0, *size_classes]),
        np.array([0, *baselines]),
    )


def predict_language(
    spark: SparkSession,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> Column:
    """Return a struct column with the three outputs of :func:`identify_languages` for the ``text`` column."""
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.judge(texts[batch], min_relative_similarity)
                for batch in NGRAMS.slices(texts)
            ]
        )

    # Marked nondeterministic so a downstream filter on one field does not make the optimiser evaluate the UDF twice.
    return predict.asNondeterministic()(F.col("text").cast("string"))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected`` based on ``text``.

    A text is rejected if its score is below ``min_relative_similarity`` times the baseline for its size, but is still
    assigned the nearest language. Ties go to the first language in code point order.

    Null texts and texts with no letters are labelled ``und``, score 0 and are rejected. Long texts are not truncated.
    Rows are classified independently, including duplicates. Existing columns with the three output names are
    overwritten, and all others pass through.
    """
    predictions = docs.withColumn(
        "rejected", predict_language(docs.sparkSession, model, min_relative_similarity)
    )
    return predictions.withColumns(
        {name: F.col("rejected")[name] for name in ("lang_pred", "score", "rejected")}
    )
