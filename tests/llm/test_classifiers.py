"""Tests for language identification and toxicity scoring, using synthetic languages and insults."""

import random

import pytest
from pyspark.sql import functions as F

from signalmill.llm.language import fit_language_model, identify_languages
from signalmill.llm.sampling import sample_by_label
from signalmill.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpora import documents, generate_text, with_clashing_columns

# The first language is written in two scripts.
STYLES = [
    ("aa", "ka lo mi nu pe"),
    ("aa", "ка ло ми ну пе"),
    ("bb", "sch ung ei ber ö"),
    ("cc", "eau oi que é ou"),
]
INSULTS = ["grobwangler", "snarfblat", "dwizzlefug"]


def generate_toxic_text(seed, insult):
    words = generate_text(seed, 80).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(80), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        {
            "text": generate_text(i, 1 + i % 97, STYLES[i % 4][1]),
            "lang": STYLES[i % 4][0],
        }
        for i in range(400)
    ]
    rows += [
        {"text": None, "lang": "aa"},
        {"text": "123", "lang": "dd"},
        {"text": "kalo", "lang": None},
        rows[0],
    ]
    return fit_language_model(
        with_clashing_columns(create_dataframe(spark, rows, "text STRING, lang STRING"))
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [{"text": generate_text(i, 80), "toxic": 0} for i in range(200)]
    rows += [
        {"text": generate_toxic_text(i, INSULTS[i % 3]), "toxic": 1}
        for i in range(200, 260)
    ]
    rows += [
        {"text": None, "toxic": 1},
        {"text": "...", "toxic": 0},
        {"text": "kalo", "toxic": None},
        rows[0],
    ]
    return fit_toxicity_model(
        with_clashing_columns(create_dataframe(spark, rows, "text STRING, toxic INT"))
    )


def test_sampling_respects_limits_and_retains_rare_labels(spark):
    label = F.when(F.col("id") < 5, "rare").otherwise("common")
    df = spark.range(0, 3000, 1, 4).select(
        F.format_string("text %05d", F.least("id", F.lit(2000))), label
    )
    df = df.toDF("text", "lang")
    sample = sample_by_label(df, "lang", max_rows=50, max_bytes=10**6)
    assert (
        len(set(sample["text"])) == 50
        and sample["label"].to_pylist().count("rare") == 5
    )
    assert sample == sample_by_label(
        df.repartition(3), "lang", max_rows=50, max_bytes=10**6
    )
    assert len(sample_by_label(df, "lang", max_rows=50, max_bytes=205)) == 20


def test_identifies_language_of_unseen_texts_across_scripts_and_lengths(
    spark, languages
):
    lengths = [5, 5, 5, 5, *range(10, 410, 10), 200_000]
    docs = documents(
        spark,
        [
            (i, generate_text(-i, num_words, STYLES[i % 4][1]).title())
            for i, num_words in enumerate(lengths)
        ],
    )
    predictions = identify_languages(docs, languages).filter("score > 0 AND score <= 1")
    assert_rows(
        predictions.select("doc_id", "lang_pred", "rejected"),
        [(i, STYLES[i % 4][0], False) for i in range(45)],
    )


def test_rejects_unknown_languages_and_marks_texts_without_letters_undetermined(
    spark, languages
):
    unknown_language_rows = [
        (1, generate_text(1, 80, "αβ γδ εζ ηθ")),
        (2, generate_text(2, 80, "xw yj fd tw hy")),
    ]
    no_letter_rows = [(3, None), (3, None), (4, ""), (None, "12 + 3 …")]
    predictions = identify_languages(
        documents(spark, unknown_language_rows + no_letter_rows), languages
    ).filter("rejected AND kept = 'extra'")
    assert_rows(
        predictions.filter("lang_pred IN ('aa', 'bb', 'cc')").select("doc_id", "text"),
        unknown_language_rows,
    )
    assert_rows(
        predictions.filter("lang_pred = 'und' AND score = 0").select("doc_id", "text"),
        no_letter_rows,
    )


def test_unseen_misspellings_are_classified_as_toxic(spark, toxicity):
    toxic_texts = [
        generate_toxic_text(-1, word)
        for word in (
            *INSULTS,
            "GROBWANGLERS",
            "grobwanglr",
            "snarfblatt",
            "dwizzzlefug",
        )
    ]
    clean_texts = [
        generate_text(-1, 80),
        generate_text(-2, 5),
        generate_text(-3, 100_000),
        None,
        None,
        "",
        "?!",
    ]
    toxic_texts.append(f"{toxic_texts[0]} " * 2000)
    docs = documents(
        spark,
        [*((1, text) for text in toxic_texts), *((0, text) for text in clean_texts)],
    )
    predictions = score_toxicity(docs, toxicity).filter(
        "score BETWEEN 0 AND 1 AND kept = 'extra'"
    )
    assert_rows(predictions.select("doc_id", "predicted"), [(1, 1)] * 8 + [(0, 0)] * 7)


def test_empty_training_data_and_empty_input(spark, languages, toxicity):
    empty_df = create_dataframe(spark, [], "text STRING, lang STRING, toxic INT")
    docs = documents(spark, [(1, "kalo"), (2, "")])
    predictions = identify_languages(docs, fit_language_model(empty_df))
    assert_rows(
        predictions.select("doc_id", "lang_pred", "rejected"),
        [(1, "und", False), (2, "und", True)],
    )
    assert_rows(
        score_toxicity(docs, fit_toxicity_model(empty_df)).select("score", "predicted"),
        [(1 / 3, 0)] * 2,
    )
    assert_rows(identify_languages(empty_df, languages), [])
    assert_rows(score_toxicity(empty_df, toxicity), [])
