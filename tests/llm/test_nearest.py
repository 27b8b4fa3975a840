import math

import numpy as np
import pytest

from signalmill.llm.nearest import Quantised, find_nearest_neighbours
from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpora import with_clashing_columns


def embeddings(spark, rows):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return with_clashing_columns(
        create_dataframe(spark, rows, "vec_id LONG, embedding ARRAY<FLOAT>")
    )


def test_distance_bounds_hold_and_prune_most_pairs():
    vectors = np.random.default_rng(0).normal(size=(1000, 64))
    lower, upper = Quantised(vectors[:20]).distance_bounds(Quantised(vectors))
    distances = np.linalg.norm(vectors[:20, None] - vectors, axis=2)
    assert (lower <= distances).all() and (distances <= upper).all()
    assert (lower <= np.sort(upper)[:, [10]]).mean() < 0.05


@pytest.mark.parametrize("block_values", [150, 10**6])
def test_neighbours_match_brute_force(spark, block_values):
    rng = np.random.default_rng(1)
    mixed_scale = rng.normal(size=(200, 8)) * 10.0 ** rng.choice(
        [-20, 0, 0, 0, 30], (200, 1)
    )
    clustered = 5 + rng.normal(size=(60, 8)) * 1e-5
    vectors = [
        *np.vstack([mixed_scale, clustered, np.ones((130, 8))])
        .astype(np.float32)
        .tolist(),
        [1.0],
        [3.0],
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None, *[1.0] * 7],
        [math.nan] * 8,
        [math.inf, *[1.0] * 7],
    ]
    df = embeddings(
        spark,
        [
            *enumerate(vectors),
            *zip(range(500, 600, 10), invalid_vectors),
            (0, vectors[0]),
            (None, [1.0]),
        ],
    )
    expected = []
    for query_id in range(0, len(vectors), 10):
        query = np.array(vectors[query_id])
        candidates = [
            (i, vector)
            for i, vector in enumerate(vectors)
            if i != query_id and len(vector) == len(query)
        ]
        nearest = sorted(
            (math.sqrt(np.square(vector - query).sum()), i) for i, vector in candidates
        )[:10]
        expected += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(nearest, 1)
        ]
    assert_rows(
        find_nearest_neighbours(
            df.filter("vec_id % 10 = 0"), df, block_values=block_values
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    assert_rows(
        find_nearest_neighbours(embeddings(spark, rows), embeddings(spark, rows)), []
    )
