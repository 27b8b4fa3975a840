"""Measurement deduplication and duplicate log file detection."""

from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.fingerprints import multiset_fingerprint, row_digest
from signalmill.operators.joins import lookup_join
from signalmill.operators.ordered import BLOCK, with_running_total
from signalmill.schemas import MEASURES, RECORD_FIELDS
from signalmill.session import materialize

# Lines are ranked in blocks of 2**16 line numbers, which bounds how much of one file a task has to sort.
LINE_BLOCK_BITS = 16

READING = (*RECORD_FIELDS, "untimed_id")
# Number of hash buckets for skew detection. It keeps the collected counts small regardless of archive size.
READING_BUCKETS = 4096
# Skew threshold: a key with up to this many rows adds little work to the task that processes it.
CROWD_ROWS = 10_000


def _find_skewed_buckets(
    rows: DataFrame, bucket: Column, skew_threshold: int
) -> list[int]:
    """Return the buckets whose row count exceeds the median by more than ``skew_threshold``."""
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(READING_BUCKETS)
    )
    return [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > median_size + skew_threshold
    ]


def _merge_by_sorting(rows: DataFrame) -> DataFrame:
    """Deduplicate with a window in a single shuffle, which sends all rows for a key to the same task."""
    # The earliest arrival sorts last, where the running counts equal the totals.
    latest_first = Window.partitionBy(*READING).orderBy(
        F.desc("arrived_at"), F.desc("record_id")
    )
    ranked = rows.withColumns(
        {
            "sends": F.dense_rank().over(latest_first).cast("long"),
            "copies": F.row_number().over(latest_first).cast("long"),
            "has_earlier": F.lead(F.lit(True), default=False).over(latest_first),
        }
    )
    # Adding zero normalizes -0.0 to 0.0, matching groupBy.
    measures = {name: F.col(name) + F.lit(0).cast("float") for name in MEASURES}
    return (
        ranked.filter("NOT has_earlier")
        .withColumns(measures)
        .drop("untimed_id", "has_earlier")
    )


def _deduplicate_by_aggregation(rows: DataFrame) -> DataFrame:
    """Deduplicate with a two-stage aggregation, which takes two shuffles but spreads hot keys across tasks."""
    send_counts = rows.groupBy("record_id", "arrived_at", *READING).agg(
        F.count("*").alias("copies")
    )
    return (
        send_counts.groupBy(*READING)
        .agg(
            F.min(F.struct("arrived_at", "record_id")).alias("first"),
            F.count("*").alias("sends"),
            F.sum("copies").alias("copies"),
        )
        .select(
            "first.record_id", "first.arrived_at", *RECORD_FIELDS, "sends", "copies"
        )
    )


def deduplicate_measurements(
    measurements: DataFrame, skew_threshold: int = CROWD_ROWS
) -> DataFrame:
    """Return the earliest arrival of each measurement, with counts of ``sends`` (ids) and ``copies`` (rows).

    Rows are duplicates if all nine fields match. When the handset timestamp is null the other fields are not
    enough to identify a measurement, so ``record_id`` must also match.

    An initial scan detects hot keys: those with more than about ``skew_threshold`` rows. Only the rows in their hash
    buckets are shuffled twice.
    """
    untimed_id = F.when(F.isnull("timestamp"), F.col("record_id")).alias("untimed_id")
    rows = measurements.select("record_id", "arrived_at", *RECORD_FIELDS, untimed_id)
    bucket = F.pmod(F.xxhash64(*READING), F.lit(READING_BUCKETS))
    skewed_buckets = _find_skewed_buckets(rows, bucket, skew_threshold)
    if not skewed_buckets:
        return _merge_by_sorting(rows)
    is_skewed = bucket.isin(skewed_buckets)
    return _merge_by_sorting(rows.filter(~is_skewed)).unionByName(
        _deduplicate_by_aggregation(rows.filter(is_skewed))
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file in ``(file_id, line_no, line_text)`` to the smallest file id with the same lines in order.

    Files are never reassembled. Each fingerprint sums the digests of the lines and their ranks, so gaps in the line
    numbers do not matter.
    """
    blocks = lines.withColumn(BLOCK, F.shiftright("line_no", LINE_BLOCK_BITS))
    fingerprints = materialize(
        with_running_total(blocks, ["file_id"], ["line_no"], F.lit(1))
        .select("file_id", row_digest("weight_before", "line_text").alias("digest"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            multiset_fingerprint(F.col("digest")).alias("content"),
        )
    )
    originals = fingerprints.groupBy("content").agg(
        F.min("file_id").alias("original_id")
    )
    return lookup_join(fingerprints, originals, ["content"]).select(
        "file_id",
        "line_count",
        "original_id",
        (F.col("original_id") != F.col("file_id")).alias("is_copy"),
    )
