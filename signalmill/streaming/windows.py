"""KPIs aggregated over time windows, independent of batch boundaries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.functions.times import (
    MAX_CLOCK_SKEW,
    MINUTE,
    event_time,
    format_interval,
    tumbling_window_start,
)
from signalmill.operators.cleaning import clean_records
from signalmill.operators.kpis import gps_precision, merge_status_counts, status_counts
from signalmill.sources.messages import decode_json
from signalmill.streaming.job import StreamJob

# Record fields required by the window aggregation.
WINDOW_FIELDS = ("operator", "provider", "signal", "precision")
WINDOW_SUMS_SCHEMA = (
    "window_start TIMESTAMP_NTZ, operator STRING, n BIGINT, signal_sum DOUBLE, gps_fixes BIGINT, "
    "gps_precision_sum DOUBLE"
)
SLIDING_COUNTS_SCHEMA = (
    "window_start TIMESTAMP_NTZ, postal_code STRING, status STRING, status_count BIGINT"
)


def is_on_time(max_delay: timedelta) -> Column:
    """Return whether a record's event time is known and within tolerance of its arrival time. Never null.

    Records are checked independently, so a handset clock set to 2036 cannot make all other records look late.
    """
    arrived_at = F.col("arrived_at")
    in_range = event_time(F.col("timestamp")).between(
        arrived_at - F.lit(max_delay), arrived_at + F.lit(MAX_CLOCK_SKEW)
    )
    return F.coalesce(in_range, F.lit(False))


def start_window_kpis(
    job: StreamJob,
    records: DataFrame,
    length: timedelta = 5 * MINUTE,
    max_delay: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Aggregate carrier KPIs per event-time window, routing clean records that are not on time to ``off_time``.

    Each batch appends its partial counts and sums to ``windows``. There is no state and no watermark, so every clean
    record reaches one of the two tables regardless of batch order.
    """
    window_start = F.when(
        is_on_time(max_delay),
        tumbling_window_start(event_time(F.col("timestamp")), length),
    )
    on_time = F.isnotnull("_window_start")
    # Classify records before the batch is cached, so that only ``off_time`` records are cached with all their fields.
    off_time_fields = {
        name: F.when(~on_time, F.col(name))
        for name in records.columns
        if name not in WINDOW_FIELDS
    }
    classified_df = (
        clean_records(records)
        .withColumn("_window_start", window_start)
        .withColumns(off_time_fields)
    )

    def append_partial_sums(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.filter(on_time).groupBy(
            F.col("_window_start").alias("window_start"), "operator"
        )
        partial_sums = grouped.agg(
            F.count("*").alias("n"),
            F.sum("signal").alias("signal_sum"),
            F.count(gps_precision()).alias("gps_fixes"),
            F.sum(gps_precision()).alias("gps_precision_sum"),
        )
        job.append(partial_sums, job.table_path("windows"), batch_id)
        job.append(
            batch_df.filter(~on_time).drop("_window_start"),
            job.table_path("off_time"),
            batch_id,
        )

    return job.for_each_batch(classified_df, append_partial_sums)


def read_window_kpis(job: StreamJob) -> DataFrame:
    """Return one row per window and carrier, with averages computed across all batches."""
    return (
        job.read("windows", WINDOW_SUMS_SCHEMA)
        .groupBy("window_start", "operator")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("signal_sum") / F.sum("n")).alias("avg_signal_strength"),
            F.try_divide(F.sum("gps_precision_sum"), F.sum("gps_fixes")).alias(
                "avg_gps_precision"
            ),
        )
    )


def start_sliding_counts(
    job: StreamJob,
    messages: DataFrame,
    length: timedelta = 15 * MINUTE,
    step: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Count statuses per postal code in sliding windows of arrival time.

    Counts are additive, so each batch appends its partial counts for every window. This needs no state or watermark,
    and late messages are never dropped.
    """
    if length % step:
        raise ValueError("A window must last a whole number of steps.")

    def append_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per step so that counts, not messages, are replicated across overlapping windows.
        step_counts = status_counts(batch_df, per=["step_start"])
        windowed = step_counts.withColumn(
            "window",
            F.window("step_start", format_interval(length), format_interval(step)),
        )
        counts = merge_status_counts(
            windowed, per=[F.col("window.start").alias("window_start")]
        )
        job.append(counts, job.table_path("window_counts"), batch_id)

    clean_df = clean_records(decode_json(messages))
    step_start = tumbling_window_start(F.col("arrived_at"), step).alias("step_start")
    return job.for_each_batch(
        clean_df.select(step_start, "postal_code", "status"), append_counts, cache=False
    )


def read_sliding_counts(job: StreamJob) -> DataFrame:
    """Return the total count for each window, postal code and status."""
    return merge_status_counts(
        job.read("window_counts", SLIDING_COUNTS_SCHEMA), per=["window_start"]
    )
