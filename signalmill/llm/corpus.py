"""Normalization, deduplication and join helpers for operators that identify documents by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.operators.joins import Lookup
from signalmill.operators.reshape import union_by_name

# Ids are mapped modulo this size into a bitmap of at most 128 MiB, stored in Spark's native 4 KiB buckets.
ID_BITMAP_BITS = 2**30


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_col`` for each key.

    Only the keys, and the rows with duplicate keys, are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = (
        df.groupBy(key)
        .agg((F.count("*") > 1).alias("repeated"))
        .filter("repeated")
        .select(key)
    )
    if duplicate_keys.count() == 0:
        return df
    duplicate_lookup = Lookup(duplicate_keys)
    packed = df.select(key, F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row")[order_col], F.to_json("row"))
    deduped = (
        duplicate_lookup.join(packed, [key], "left_semi")
        .groupBy(key)
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return deduped.unionByName(
        duplicate_lookup.join(packed, [key], "left_anti")
    ).select("row.*")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` as :func:`get_document_texts` does, keeping all columns."""
    return deduplicate_by_key(docs, "doc_id", "text")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, text)`` row per document.

    Other columns and rows with a null id are dropped. Null texts become empty strings. Rows with the same id are
    deduplicated, keeping the lexicographically greatest text.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return deduplicate_by_doc_id(texts)


def join_by_id(docs: DataFrame, lookup: Lookup, how: str) -> DataFrame:
    """Join documents to a lookup table on ``doc_id``, avoiding a shuffle of unmatched texts.

    If the table is too large to broadcast, a bitmap of its ids is broadcast as a pre-filter, and only documents whose
    bit is set are shuffled. ``how`` is inner, left, left_semi or left_anti.
    """
    if lookup.fits_in_memory:
        return docs.join(lookup.hinted(), "doc_id", how)
    slot = F.pmod(F.col("doc_id").cast("long"), F.lit(ID_BITMAP_BITS)) + 1
    bucket = F.bitmap_bucket_number(slot).alias("chunk")
    bit = F.bitmap_bit_position(slot)
    bitmaps = lookup.table.groupBy(bucket).agg(
        F.bitmap_construct_agg(bit).alias("bitmap")
    )
    with_bitmap = docs.select("doc_id", bucket, F.struct("*").alias("row")).join(
        F.broadcast(bitmaps), "chunk", "left"
    )
    byte = F.conv(
        F.hex(F.substring("bitmap", F.shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_set = F.getbit(byte, (bit % 8).cast("int")).eqNullSafe(1)
    joined = (
        with_bitmap.filter(is_set).select("row.*").join(lookup.hinted(), "doc_id", how)
    )
    return (
        union_by_name(joined, with_bitmap.filter(~is_set).select("row.*"))
        if how in ("left", "left_anti")
        else joined
    )


def estimate_text_bytes(texts: DataFrame, row_overhead_bytes: int = 0) -> int:
    """Return the total text size in bytes, plus a fixed overhead per row."""
    return texts.agg(F.sum(F.octet_length("text") + row_overhead_bytes)).first()[0] or 0


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The regex skips single spaces, which is much faster."""
    return F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")
