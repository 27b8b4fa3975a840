"""Repair data quality issues left in the lake tables by other writers: replayed files and malformed postal codes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.fingerprints import multiset_fingerprint, row_digest
from signalmill.functions.text import repaired_postal_code
from signalmill.functions.times import MINUTE
from signalmill.operators.joins import lookup_join
from signalmill.operators.ordered import split_into_blocks, with_previous


def find_replayed_files(
    operator_df: DataFrame, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find files that duplicate a file written at most ``max_gap`` earlier, ignoring row order."""
    # Adding zero normalizes -0.0 to 0.0. They compare equal but have different string representations.
    mean_cols = (
        (F.col(name) + 0.0).alias(name)
        for name in ("avg_signal_strength", "avg_precision")
    )
    files_df = (
        operator_df.withColumn(
            "digest", row_digest("operator", "postal_code", *mean_cols)
        )
        .groupBy("object_id")
        .agg(
            F.min("written_at").alias("written_at"),
            F.count("*").alias("row_count"),
            multiset_fingerprint(F.col("digest")).alias("content"),
        )
    )
    key_cols = ["content"]
    order_cols = ["written_at", "object_id"]
    return (
        with_previous(
            split_into_blocks(files_df, key_cols, order_cols), key_cols, order_cols
        )
        .filter(F.col("written_at") - F.col("previous.written_at") <= F.lit(max_gap))
        .select(
            "object_id",
            "written_at",
            F.col("previous.object_id").alias("previous_id"),
            "row_count",
        )
    )


def exclude_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Drop the rows that belong to any of the given files."""
    return lookup_join(df, files_df.select("object_id"), ["object_id"], "left_anti")


def normalize_status_postal_codes(status_df: DataFrame) -> DataFrame:
    """Normalize malformed postal codes in the status table and re-aggregate by batch, postal code and status.

    ``changed_count`` is the portion of each ``status_count`` whose postal code was changed.
    """
    normalized_code = repaired_postal_code(F.col("postal_code"))
    changed_count = F.when(
        normalized_code.eqNullSafe(F.col("postal_code")), 0
    ).otherwise(F.col("status_count"))
    return status_df.groupBy(
        "written_at", normalized_code.alias("postal_code"), "status"
    ).agg(
        F.sum("status_count").alias("status_count"),
        F.sum(changed_count).alias("changed_count"),
    )
