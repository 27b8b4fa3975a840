import random
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from signalmill.llm import components, near_dedup, setsketch
from signalmill.llm.components import connected_components
from signalmill.llm.ragged import lengths_to_offsets
from signalmill.operators.joins import BROADCAST_BYTES, Lookup
from tests.comparing import assert_rows
from tests.llm.corpora import documents, generate_text, create_dirty_documents, words_of


def brute_force_near_dedup(texts, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in words_of(text)]
        shingles[doc_id] = {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                clusters.update(
                    dict.fromkeys(
                        merged := clusters[left_id] | clusters[right_id], merged
                    )
                )
    return [
        (doc_id, len(shingles[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def compute_sketches(*sets):
    return setsketch.build_sketches(
        np.concatenate(sets),
        lengths_to_offsets([len(members) for members in sets]),
        192,
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)
    left, empty, right, union = compute_sketches(
        elements[:600], elements[:0], elements[400:], elements
    )
    assert np.array_equal(setsketch.merge(left, right), union) and np.array_equal(
        setsketch.merge(left, empty), left
    )


@pytest.mark.parametrize(
    "left, right, common",
    [(925, 925, 850), (850, 1000, 850), (700, 700, 400), (500, 500, 0)],
)
def test_joint_estimate_is_unbiased_and_prunes_only_dissimilar_pairs(
    left, right, common
):
    unions = np.random.default_rng(1).integers(0, 2**64, (300, 1000), np.uint64)
    sizes = np.full(300, left), np.full(300, right)
    estimate = setsketch.JointEstimate(
        compute_sketches(*unions[:, :left]),
        compute_sketches(*unions[:, -right:]),
        *sizes,
    )
    assert (
        abs(estimate.similarity.mean() - common / 1000) < 0.012
        and estimate.similarity.std() < 0.04
    )
    assert set(estimate.may_reach(0.85)) == {common == 850}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1])
def test_banding_respects_max_false_negative_rate(threshold):
    banding = setsketch.Banding.for_threshold(threshold)
    assert (
        1 - threshold**banding.width
    ) ** banding.bands <= setsketch.MAX_FALSE_NEGATIVE_RATE


@pytest.mark.parametrize("percent", [80, 85])
def test_clusters_match_brute_force_with_many_pairs_near_threshold(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 40)
    monkeypatch.setattr(near_dedup, "PIVOT_TASK_DOCUMENTS", 25)
    rng = random.Random(percent)
    template = generate_text("template", 110)
    long_text = generate_text("long", 150_000)
    edge_cases = [
        "One two",
        "one\tTWO ",
        "É",
        "é",
        None,
        "",
        " ",
        " ",
        "a a a a a a a",
        "a a a a a",
    ]
    edge_cases += [long_text, apply_random_edits(long_text, 99, rng)]
    variants = [
        apply_random_edits(template, rng.randint(1, 4), rng) for _ in range(200)
    ]
    sliding_windows = [
        " ".join(generate_text("chain", 400).split()[start : start + 200])
        for start in range(0, 200, 12)
    ]
    shared_prefix_texts = [
        f"{generate_text('passage', 80)} {generate_text(seed, 25)}"
        for seed in range(40)
    ]
    boundary_cases = [
        generate_text("on", 104),
        generate_text("on", percent + 4),
        generate_text("below", 104),
        generate_text("below", percent + 3),
    ]
    all_texts = [
        *edge_cases,
        *variants,
        *sliding_windows,
        *shared_prefix_texts,
        *boundary_cases,
        *[variants[0]] * 100,
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(all_texts)), all_texts))
    assert_rows(
        near_dedup.find_near_duplicates(
            create_dirty_documents(spark, texts), percent / 100
        ),
        brute_force_near_dedup(texts, percent),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_connected_components_on_long_chain_and_star_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        components, "Lookup", partial(Lookup, broadcast_bytes=broadcast_bytes)
    )
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 500) for node in [*range(501, 600), 999]),
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "left LONG, right LONG")),
        expected,
    )


def test_empty_input(spark):
    assert_rows(near_dedup.find_near_duplicates(documents(spark, [])), [])
