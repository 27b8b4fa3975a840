"""Tests for BM25 search within a single task, on synthetic texts with prose-like word frequency skew."""

import numpy as np
import pyarrow as pa
import pytest

from signalmill.llm import scoring
from signalmill.llm.bm25 import KEY_TERMS, CorpusStatistics, Postings
from signalmill.llm.ragged import lengths_to_offsets, offsets_to_list_indices, to_blobs
from signalmill.llm.scoring import SCORE_UNITS, Block, BlockSearch


def generate_skewed_texts(count):
    rng = np.random.default_rng(1)
    lengths = rng.lognormal(3, 1, count).astype(int)
    return [
        " ".join(f"w{int(20_000**sample)}" for sample in rng.random(length))
        for length in lengths
    ]


def build_block_and_top_matches(texts, ids):
    """Return corpus statistics, a query block of all documents, and each document's brute-force top 10 matches."""
    postings = Postings.of(pa.array(texts))
    corpus = CorpusStatistics(len(texts), int(postings.lengths.sum()))
    offsets = lengths_to_offsets(postings.sizes)
    terms = offsets_to_list_indices(offsets)
    weights = np.ceil(corpus.weights(postings, postings.sizes) * SCORE_UNITS)
    keys, top_matches = [
        terms[postings.docs == doc][:KEY_TERMS] for doc in range(len(texts))
    ], []
    for doc, doc_keys in enumerate(keys):
        match_mask = np.isin(terms, doc_keys) & (postings.docs != doc)
        scores = (
            np.bincount(postings.docs[match_mask], weights[match_mask], len(texts))
            / SCORE_UNITS
        )
        top_matches += [
            (ids[doc], ids[i], scores[i])
            for i in np.argsort(-scores, kind="stable")[:10]
            if scores[i]
        ]
    keys, offsets = np.concatenate(keys), lengths_to_offsets(
        [len(doc_keys) for doc_keys in keys]
    )
    columns = [
        ids,
        to_blobs(postings.terms[keys], offsets),
        to_blobs(corpus.rarity(postings.sizes[keys]), offsets),
    ]
    return (
        corpus,
        Block.of([pa.record_batch(columns, ["doc_id", "keys", "rarities"])]),
        top_matches,
    )


def run_search(texts, ids, corpus, block, shards):
    search = BlockSearch(block, 10)
    for shard in map(np.sort, shards):
        search.ask(ids[shard], Postings.of(pa.array(texts).take(shard)), corpus)
    return [row for columns in search.results() for row in zip(*columns)]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"STEP_CELLS": 1000, "STEP_POSTINGS": 50, "STEP_QUERIES": 37},
        {"COMMON_TERMS": 3},
        {"COMMON_TERMS": 0},
    ],
    ids=["usual", "small steps", "few common terms", "no common terms"],
)
def test_search_matches_brute_force_for_any_shard_size_and_order(monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(scoring, name, value)
    # The summed common-term weights of these duplicate documents do not fit in a byte.
    high_weight_text = " ".join([f"h{i}" for i in range(KEY_TERMS)] * 20)
    texts = [
        "",
        "",
        *generate_skewed_texts(1500),
        *["w1 w2 w3"] * 200,
        *[high_weight_text] * 30,
    ]
    ids = np.arange(len(texts)) - 700
    shuffled_indices = np.random.default_rng(2).permutation(np.arange(2, len(texts)))
    corpus, block, expected = build_block_and_top_matches(texts, ids)
    shards = [[0, 1], *np.split(shuffled_indices, [1, 6, 40, 300, 900])]
    assert run_search(texts, ids, corpus, block, shards) == expected
    assert run_search(texts, ids, corpus, block, shards[::-1]) == expected


def test_most_pairs_are_pruned_before_exact_scoring_despite_shared_terms(monkeypatch):
    scored_counts = []
    original_exact = scoring._Shard.exact

    def count_and_score(shard, cells, scores):
        scored_counts.append(len(np.unique(cells)))
        return original_exact(shard, cells, scores)

    monkeypatch.setattr(scoring._Shard, "exact", count_and_score)
    texts = generate_skewed_texts(3000)
    ids = np.arange(3000)
    corpus, block, expected = build_block_and_top_matches(texts, ids)
    assert run_search(texts, ids, corpus, block, np.split(ids, 6)) == expected
    assert sum(scored_counts) < 0.05 * len(texts) ** 2


@pytest.mark.parametrize(
    ("limits", "passes"),
    [({}, 1), ({"JOINED_DOCUMENTS": 350}, 4), ({"JOINED_POSTINGS": 1}, 12)],
    ids=str,
)
def test_merging_small_shards_reduces_query_passes_without_changing_matches(
    monkeypatch, limits, passes
):
    calls = []
    original_candidates = scoring._Shard.candidates

    def count_and_search(shard, thresholds, top_k):
        calls.append(top_k)
        return original_candidates(shard, thresholds, top_k)

    monkeypatch.setattr(scoring._Shard, "candidates", count_and_search)
    for name, value in limits.items():
        monkeypatch.setattr(scoring, name, value)
    high_weight_text = " ".join([f"h{i}" for i in range(KEY_TERMS)] * 20)
    texts = [
        *generate_skewed_texts(1055),
        *["w1 w2 w3"] * 100,
        *[high_weight_text] * 30,
        *["seldom"] * 15,
    ]
    ids = np.arange(-600, 600)
    corpus, block, expected = build_block_and_top_matches(texts, ids)
    for order in (
        np.arange(1200),
        np.arange(1200)[::-1],
        np.random.default_rng(2).permutation(1200),
    ):
        assert run_search(texts, ids, corpus, block, np.split(order, 12)) == expected
    assert len(calls) == 3 * passes


def test_search_handles_long_documents_with_mostly_unqueried_terms():
    texts = [" ".join(f"w{i}" for i in range(100_000))] * 2
    ids = np.arange(2)
    corpus, block, expected = build_block_and_top_matches(texts, ids)
    assert run_search(texts, ids, corpus, block, [ids]) == expected
