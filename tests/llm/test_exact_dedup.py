import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalmill.llm import golomb
from signalmill.llm.exact_dedup import find_exact_duplicates, find_duplicate_candidates
from tests.comparing import assert_rows
from tests.llm.corpora import documents, generate_text, create_dirty_documents


@given(st.lists(st.integers(0, 2**30 - 1), max_size=200))
@settings(database=None, deadline=None)
def test_golomb_codes_round_trip(values):
    values = np.sort(np.array(values, np.int64))
    assert np.array_equal(
        golomb.decode(golomb.encode(values, 2**30), len(values), 2**30), values
    )


def test_golomb_code_length_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(values, 10_000 << 10)) / len(values) < 11.7


@pytest.mark.parametrize("spare_bits", [0, 10])
def test_duplicate_groups_match_brute_force_despite_fingerprint_collisions(
    spark, spare_bits
):
    edge_cases = [
        "a b",
        "a\t\r\n\x0b\x0c b",
        "a\nb",
        " a b",
        "a b ",
        "A b",
        "a\xa0b",
        None,
        "",
        " ",
        "\n\n",
        "x" * 3_000_000,
    ]
    texts = dict(
        enumerate(
            [
                *edge_cases,
                *edge_cases[-2:],
                *(generate_text(seed % 250, 6) for seed in range(300)),
                *["hot"] * 150,
            ],
            -5,
        )
    )
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert_rows(
        find_exact_duplicates(create_dirty_documents(spark, texts), spare_bits),
        expected,
    )


def test_duplicate_candidates_have_few_false_positives(spark):
    digest = F.sha2((F.col("id") % 19_900).cast("string"), 256)
    digests = spark.range(0, 20_000, 1, 4).select(
        F.col("id").alias("doc_id"), digest.alias("text_sha256")
    )
    candidate_ids = {
        row.doc_id
        for row in find_duplicate_candidates(digests, spare_bits=10).collect()
    }
    assert (
        candidate_ids >= {*range(100), *range(19_900, 20_000)}
        and len(candidate_ids) < 260
    )


def test_empty_input(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])
