"""Tests for the built-in corpus queries against the sample tables."""

import hashlib
import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalmill.llm import duckdb_sql, queries
from signalmill.llm.vocabulary import tokenizer_file
from signalmill.sources.tables import read_table, table_path
from tests.comparing import assert_matches_sql, assert_rows, get_physical_plan
from tests.llm.test_near_dedup import brute_force_near_dedup as classes_by_brute_force


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(table_path(data_dir, "documents")).to_pylist()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_dedup, duckdb_sql.EXACT_DUPLICATE_GROUPS),
        (queries.substring_dedup, duckdb_sql.WORDS_OUTSIDE_REPEATED_WINDOWS),
        (queries.nearest_vectors, duckdb_sql.TEN_NEAREST_VECTORS),
    ],
    ids=["exact", "substring", "nearest"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_near_dedup_matches_brute_force(spark, data_dir, texts):
    assert_rows(queries.near_dedup(spark, data_dir), classes_by_brute_force(texts, 85))


def test_token_digests_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokens_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in tokens_by_doc.items()
    ]
    assert_rows(queries.bpe_round_trip(spark, data_dir), expected)


def test_language_id_accuracy_on_held_out_data(spark, data_dir):
    predictions = queries.language_id(spark, data_dir).filter("held_out")
    results = predictions.join(
        read_table(spark, data_dir, "documents").select("doc_id", "lang"), "doc_id"
    ).toPandas()
    assert (
        results.lang == results.lang_pred
    ).mean() > 0.99 and results.rejected.mean() < 0.01


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, data_dir):
    predictions = queries.toxicity_scores(spark, data_dir).filter("held_out")
    results = predictions.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        results.predicted[results.toxic == 1].mean() > 0.6
        and results.predicted[results.toxic == 0].mean() < 0.03
    )


def test_html_main_text_extracts_article_content(spark, data_dir):
    expected = []
    for page in pq.read_table(table_path(data_dir, "pages")).to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block).split())
                    for block in re.split("<.*?>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.html_main_text(spark, data_dir), expected)


def test_line_dedup_removes_duplicates_without_python_udfs(spark, data_dir, texts):
    deduplicated_df = queries.line_dedup(spark, data_dir)
    lines = (
        deduplicated_df.select(F.explode(F.split("text", "\n")).alias("line"))
        .filter("trim(line) != ''")
        .toPandas()
        .line
    )
    distinct_input_lines = {
        line for text in texts.values() for line in text.split("\n")
    }
    assert (
        lines.is_unique
        and set(lines) < distinct_input_lines
        and len(lines) > 0.95 * len(distinct_input_lines)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(deduplicated_df))
