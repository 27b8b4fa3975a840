"""A toxicity classifier: mean-pooled subword embeddings followed by a linear softmax layer (Joulin et al. 2017).

Each word is a bag of character n-grams, so an unseen misspelling still shares most of its embeddings with the
intended word. Only n-grams associated with toxic texts get a trainable embedding; all others are fixed at zero.
Without this feature selection, a few hundred labels would be overfitted long before rare offensive words are learned.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.llm.ngrams import NO_NGRAM, NgramHasher
from signalmill.llm.ragged import offsets_to_list_indices
from signalmill.llm.sampling import sample_by_label
from signalmill.llm.workers import ship_package

NGRAMS = NgramHasher(shortest=3, longest=7, bits=22)
NUM_CLASSES = 2
EMBEDDING_SIZE = 8
# Each n-gram is G-tested for occurring at least 1, 2 and 3 times in a text; a test counts only if it reaches MIN_LIFT.
# The n-gram is selected if the first G statistic and the sum of all three exceed their association thresholds.
OCCURRENCES, MIN_LIFT = 3, 2.0
MIN_PRESENCE_ASSOCIATION = 4.0
MIN_ASSOCIATION = 18.0
MAX_SUBWORDS = 2**15
STEPS, LEARNING_RATE, SPARSITY = 300, 0.05, 1.0
# Decay rates for Adam's first and second moment estimates (Kingma and Ba 2015).
MOMENTUM, VARIANCE_MOMENTUM = 0.9, 0.99
# Pooling weights are tiny, so they are scaled by this factor during training to suit a typical learning rate.
SHARE_UNIT = 5000


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    """``embeddings`` has one row for each bucket in ``subwords``; ``output`` and ``bias`` are the softmax layer."""

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @cached_property
    def _margins(self) -> np.ndarray:
        """Class 1 logit margin per bucket. Mean pooling and the linear layer commute, so this suffices for scoring."""
        margins = np.zeros(NGRAMS.size, np.float32)
        margins[self.subwords] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        return margins

    def scores(self, texts: pa.Array) -> np.ndarray:
        buckets, offsets = NGRAMS.buckets(texts)
        margin_sums = np.add.reduceat(
            self._margins.take(buckets).sum(axis=0), offsets[:-1], dtype=np.float64
        )
        ngram_counts = np.add.reduceat(
            (buckets != NO_NGRAM).sum(axis=0, dtype=np.uint8),
            offsets[:-1],
            dtype=np.int64,
        )
        return _softmax(
            self.bias + np.outer(margin_sums / np.maximum(ngram_counts, 1), [0, 1])
        )[:, 1]


def _signed_g_statistics(doc_freqs: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Compute G statistics from per-class document frequencies, negated for features associated with clean texts."""
    statistic = np.zeros(doc_freqs.shape[1])
    for observed in (doc_freqs, class_counts - doc_freqs):
        expected = observed.sum(axis=0) * class_counts / max(class_counts.sum(), 1)
        statistic += 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)
    clean_rate, toxic_rate = doc_freqs / np.maximum(class_counts, 1)
    return statistic * np.select(
        [toxic_rate >= MIN_LIFT * clean_rate, clean_rate >= MIN_LIFT * toxic_rate],
        [1, -1],
    )


def _select_toxic_subwords(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Select the buckets associated with toxic texts. Insults tend to recur, so repeats count as further evidence."""
    doc_freqs = np.zeros(
        (OCCURRENCES, NUM_CLASSES, NGRAMS.size), np.min_scalar_type(len(labels))
    )
    for chunk in NGRAMS.slices(texts):
        buckets, counts, offsets = NGRAMS.count(texts[chunk])
        flat_indices = (
            labels[chunk][offsets_to_list_indices(offsets)] * NGRAMS.size + buckets
        )
        for threshold, table in enumerate(doc_freqs):
            np.add.at(
                table.ravel(), flat_indices[counts > threshold], table.dtype.type(1)
            )
    candidates = np.flatnonzero(doc_freqs[0, 1] > 1)
    g_stats = [
        _signed_g_statistics(
            table[:, candidates], np.bincount(labels, minlength=NUM_CLASSES)[:, None]
        )
        for table in doc_freqs
    ]
    association = np.where(g_stats[0] > MIN_PRESENCE_ASSOCIATION, sum(g_stats), 0)
    top_indices = np.argsort(-association, kind="stable")[:MAX_SUBWORDS]
    return candidates[top_indices[association[top_indices] > MIN_ASSOCIATION]]


def _mean_pooling_weights(
    texts: pa.Array, subwords: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sparse matrix that averages each text's subword embeddings, as COO rows, columns and values."""
    bucket_to_column = np.full(NGRAMS.size, -1, np.int32)
    bucket_to_column[subwords] = np.arange(len(subwords))
    entries = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for chunk in NGRAMS.slices(texts):
        buckets, counts, offsets = NGRAMS.count(texts[chunk])
        text_indices = offsets_to_list_indices(offsets)
        columns = bucket_to_column.take(buckets)
        selected = np.flatnonzero(columns >= 0)
        weights = (
            counts[selected] / np.bincount(text_indices, counts)[text_indices[selected]]
        )
        entries.append(
            (text_indices[selected] + chunk.start, columns[selected], weights)
        )
    return tuple(map(np.concatenate, zip(*entries)))


def train(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer with Adam, using cross-entropy loss and a group lasso penalty."""
    subwords = _select_toxic_subwords(texts, labels)
    rows, columns, weights = _mean_pooling_weights(texts, subwords)
    weights = weights * SHARE_UNIT
    rng = np.random.default_rng(0)
    embeddings = np.zeros((len(subwords), EMBEDDING_SIZE))
    output = rng.normal(0, EMBEDDING_SIZE**-0.5, (EMBEDDING_SIZE, NUM_CLASSES))
    bias = np.log(np.bincount(labels, minlength=NUM_CLASSES) + [2.0, 1.0])
    adam_state = [
        (param, np.zeros_like(param), np.zeros_like(param))
        for param in (embeddings, output, bias)
    ]
    # With two classes the logit gradients are opposite, so the forward and backward pass each need one sparse product.
    class_signs = np.array([-1.0, 1.0])
    for step in range(1, STEPS + 1):
        margins = np.bincount(
            rows, weights * (embeddings @ output @ class_signs)[columns], len(labels)
        )
        errors = _softmax(bias + np.outer(margins, [0, 1]))[:, 1] - labels
        subword_logit_grads = np.outer(
            np.bincount(columns, weights * errors[rows], len(subwords)), class_signs
        )
        penalty_grads = embeddings / (
            np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-3
        )
        gradients = (
            subword_logit_grads @ output.T + SPARSITY * penalty_grads,
            embeddings.T @ subword_logit_grads + output,
            errors.sum() * class_signs,
        )
        learning_rate = (
            LEARNING_RATE
            * (1 - step / (STEPS + 1))
            * np.sqrt(1 - VARIANCE_MOMENTUM**step)
        )
        for (param, mean, variance), gradient in zip(adam_state, gradients):
            mean += (1 - MOMENTUM) * (gradient - mean)
            variance += (1 - VARIANCE_MOMENTUM) * (np.square(gradient) - variance)
            param -= learning_rate * mean / (np.sqrt(variance) + 1e-8)
    return ToxicityModel(subwords, embeddings * SHARE_UNIT, output, bias)


def fit_toxicity_model(
    labelled: DataFrame, sample_rows: int = 6000, sample_bytes: int = 20 * 2**20
) -> ToxicityModel:
    """Train a model on the ``text`` and ``toxic`` columns, ignoring rows whose label is null or not 0 or 1.

    The training sample has at most ``sample_rows`` untruncated texts and ``sample_bytes`` in total, and is half toxic
    if enough toxic texts exist. With no training data, the model scores every text as 1/3.
    """
    valid_df = labelled.select("text", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    sample = sample_by_label(valid_df, "toxic", sample_rows, sample_bytes)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

    Null texts and texts without letters are scored from the bias alone. Long texts are not truncated, and duplicate
    rows are scored independently. Existing ``score`` and ``predicted`` columns are overwritten; others pass through.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_model.value.scores(texts[chunk])
                    for chunk in NGRAMS.slices(texts)
                ]
            )
        )

    # Mark the UDF nondeterministic so a downstream filter on the score does not make the optimiser evaluate it twice.
    scored = docs.withColumn(
        "score", score.asNondeterministic()(F.col("text").cast("string"))
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
