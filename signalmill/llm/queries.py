"""Predefined queries that run each corpus operator on a data directory and return a compact result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.llm.bpe import encode_documents
from signalmill.llm.corpus import collapse_white_space, join_by_id
from signalmill.llm.exact_dedup import find_exact_duplicates
from signalmill.llm.language import fit_language_model, identify_languages
from signalmill.llm.line_dedup import remove_repeated_lines
from signalmill.llm.near_dedup import find_near_duplicates
from signalmill.llm.nearest import find_nearest_neighbours
from signalmill.llm.packing import pack_documents
from signalmill.llm.style_tree import extract_main_text
from signalmill.llm.substring_dedup import remove_repeated_passages
from signalmill.llm.toxicity import fit_toxicity_model, score_toxicity
from signalmill.llm.vocabulary import tokenizer_file
from signalmill.operators.joins import Lookup
from signalmill.sources.tables import read_table


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document belongs to ``fold``, based on the CRC32 of its id. Returns null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages and return word counts and a hash of each remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalised_text = F.trim(collapse_white_space(F.col("text")))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text after whitespace normalisation."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer, with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def retrieval_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, 5)
    labels = Lookup(
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
        .distinct()
    )
    model = fit_toxicity_model(join_by_id(docs, labels, "inner"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 100 == 0), embeddings
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and return each document's remaining text and line counts.

    Lines match if they differ by at most one character or, when both have at least eight words, by one word.
    """
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), word_edit_from=8
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )
