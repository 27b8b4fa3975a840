"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes all input documents. All but the last preserve the input
columns, including any extra ones. Nulls and very long texts are handled as documented by the stage's operator, and
empty input produces empty output. From the second stage on, rows with a null ``doc_id`` are dropped and the rest are
deduplicated by ``doc_id``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.llm.corpus import join_by_id, deduplicate_by_doc_id
from signalmill.llm.exact_dedup import find_exact_duplicates
from signalmill.llm.language import fit_language_model, predict_language
from signalmill.llm.near_dedup import find_near_duplicates
from signalmill.llm.packing import pack_documents
from signalmill.llm.substring_dedup import strip_repeated_passages
from signalmill.llm.vocabulary import tokenizer_file
from signalmill.operators.joins import Lookup
from signalmill.operators.reshape import column_named
from signalmill.session import build_session, output_folder
from signalmill.sources.tables import read_table, store


def _apply_filter_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    dropped_ids = Lookup(decisions.filter(~F.col("kept")).select("doc_id"))
    return join_by_id(deduplicate_by_doc_id(docs), dropped_ids, "left_anti").select(
        *map(column_named, docs.columns)
    )


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the corpus's ``lang`` labels."""
    return docs.filter(~predict_language(spark, fit_language_model(docs))["rejected"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the smallest id."""
    return _apply_filter_decisions(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity of at least 0.8), keeping the smallest id per cluster."""
    return _apply_filter_decisions(docs, find_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of twenty words or more that occur earlier in the corpus, and recompute ``n_chars``."""
    return strip_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into sequences of 1,024 tokens: one row per chunk, with its token ids and their CRC."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return the packed chunks.

    Each stage's output is written under its name in ``folder``, by default a new one in the session's shared folder,
    and the next stage reads it from there.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = output_folder(spark, folder, "corpus")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result of every stage"
    )
    options = parser.parse_args()
    with build_session("corpus pipeline") as session:
        run(session, options.data, options.output)
