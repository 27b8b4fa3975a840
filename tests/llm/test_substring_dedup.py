import random

import pyarrow as pa
import pytest

from signalmill.llm.substring_dedup import remove_repeated_passages
from signalmill.llm.words import split_words
from tests.comparing import assert_rows
from tests.llm.corpora import documents, generate_text, create_dirty_documents, words_of


def brute_force_substring_dedup(texts, window):
    seen = set()
    for doc_id in sorted(texts):
        words, removed = words_of(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        yield doc_id, len(words), len(removed), [
            word for index, word in enumerate(words) if index not in removed
        ]


@pytest.mark.parametrize("window", [1, 6, 20])
def test_substring_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    shared_text = generate_text("common", 60)
    edge_cases = [
        shared_text,
        "again " * 100,
        None,
        "",
        " \n",
        shared_text.upper(),
        shared_text.replace(" ", "\t\n"),
        generate_text("long", 200_000),
    ]
    partial_duplicates = [
        f"{generate_text(seed, seed)} {shared_text} {generate_text(-seed, 25)}"
        for seed in range(40)
    ]
    small_vocab_texts = [
        " ".join(rng.choices("aé", k=rng.randint(0, 300))) for _ in range(40)
    ]
    corpus = [
        *edge_cases,
        *partial_duplicates,
        *small_vocab_texts,
        edge_cases[-1][-500:],
    ]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(corpus)), corpus))
    result_rows = (
        remove_repeated_passages(create_dirty_documents(spark, texts), window)
        .orderBy("doc_id")
        .collect()
    )
    summaries = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in result_rows
    ]
    assert summaries == list(brute_force_substring_dedup(texts, window))


def test_merges_adjacent_windows_and_preserves_remaining_whitespace(spark):
    docs_df = documents(
        spark, [(1, "a b c . d e f"), (2, " x\n\na b c d e f  y\tz a b c\n")]
    )
    deduped_df = remove_repeated_passages(docs_df, window=3).select(
        "doc_id", "text", "intervals"
    )
    assert_rows(
        deduped_df, [(1, "a b c . d e f", []), (2, " x\n\ny\tz ", [(1, 7), (9, 12)])]
    )


def test_word_hash_depends_on_every_byte():
    words = {
        "w" * prefix_len + char + "w" * suffix_len
        for prefix_len in range(60)
        for suffix_len in (0, 9)
        for char in ("a", "b", "\0")
    }
    hashes = split_words(pa.array([" ".join(words)] * 2)).hashes()
    assert len(set(hashes)) == len(words) and list(hashes[: len(words)]) == list(
        hashes[len(words) :]
    )


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, None)], [(1, "", 0, 0, [])])]
)
def test_handles_empty_input_and_null_text(spark, rows, expected):
    assert_rows(remove_repeated_passages(documents(spark, rows)), expected)
