"""Alarms for signal readings far below their baseline and for inactive feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.functions.numbers import exceeds_threshold
from signalmill.functions.times import MINUTE, tumbling_window_start
from signalmill.operators.cleaning import clean_records
from signalmill.operators.joins import BROADCAST_BYTES, Lookup, filter_by_batch_keys
from signalmill.operators.reshape import union_by_name
from signalmill.session import materialize
from signalmill.sources.messages import decode_json
from signalmill.streaming.job import StreamJob

BASELINE_KEYS = ["operator", "postal_code"]
BASELINE_SCHEMA = "operator STRING, postal_code STRING, baseline_signal DOUBLE"
ALARM_SCHEMA = (
    "message_id BIGINT, arrived_at TIMESTAMP_NTZ, operator STRING, postal_code STRING, signal FLOAT, "
    "baseline_signal DOUBLE"
)
LAST_SEEN_SCHEMA = "message_key STRING, last_seen TIMESTAMP_NTZ"
SILENCE_SCHEMA = f"{LAST_SEEN_SCHEMA}, resumed_at TIMESTAMP_NTZ"


def signal_baselines(archive: DataFrame, min_rows: int = 5) -> DataFrame:
    """Compute the mean signal for each carrier and postal code with at least ``min_rows`` clean measurements."""
    return (
        clean_records(archive)
        .groupBy("operator", "postal_code")
        .agg(F.count("*").alias("n"), F.avg("signal").alias("baseline_signal"))
        .filter(F.col("n") >= min_rows)
        .drop("n")
    )


def start_weak_signal_alarms(
    job: StreamJob,
    messages: DataFrame,
    archive: DataFrame,
    margin: float = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> StreamingQuery:
    """Append to ``alarms`` each clean reading more than ``margin`` below its carrier and postal code's baseline.

    Baselines are computed from ``archive`` and persisted on the first run, so a retried batch raises the same
    alarms. If they are too large to broadcast, they are filtered to each batch's join keys before any shuffle.
    """
    baseline_table = job.snapshots("baselines", BASELINE_SCHEMA)
    if not baseline_table.versions():
        baseline_table.write(signal_baselines(archive), 0)
    readings = clean_records(decode_json(messages)).select(
        "message_id", "arrived_at", "operator", "postal_code", "signal"
    )
    is_weak = exceeds_threshold(F.col("baseline_signal") - F.col("signal"), margin)
    baseline_lookup = Lookup(baseline_table.read(), broadcast_bytes)

    def write_alarms(batch_df: DataFrame, batch_id: int) -> None:
        batch_lookup = baseline_lookup
        if not baseline_lookup.fits_in_memory:
            batch_df = materialize(batch_df)
            batch_lookup = Lookup(
                filter_by_batch_keys(baseline_lookup.table, batch_df, BASELINE_KEYS),
                broadcast_bytes,
            )
        job.append(
            batch_lookup.join(batch_df, BASELINE_KEYS).filter(is_weak),
            job.table_path("alarms"),
            batch_id,
        )

    return job.for_each_batch(readings, write_alarms)


def read_weak_signal_alarms(job: StreamJob) -> DataFrame:
    """Return one row per alarm, with the signal reading and its baseline."""
    return job.read("alarms", ALARM_SCHEMA)


def start_silence_watch(
    job: StreamJob, messages: DataFrame, silence: timedelta = 30 * MINUTE
) -> StreamingQuery:
    """Append a row to ``silences`` when a message key resumes after an inactivity gap longer than ``silence``.

    Gaps are measured by arrival timestamps, not wall-clock time. Batches must be in arrival order.
    """
    state_table = job.snapshots("last_seen", LAST_SEEN_SCHEMA)

    def detect_gaps(batch_df: DataFrame, batch_id: int) -> None:
        # A qualifying gap is longer than a window, so only each window's first and last arrival are needed.
        windowed_df = batch_df.groupBy(
            "message_key",
            tumbling_window_start(F.col("arrived_at"), silence).alias("slot"),
        ).agg(
            F.min("arrived_at").alias("resumed_at"),
            F.max("arrived_at").alias("last_seen"),
        )
        spans = union_by_name(windowed_df, state_table.read(before=batch_id))
        # State rows from earlier batches have a null slot, so they sort first.
        preceding_window = (
            Window.partitionBy("message_key")
            .orderBy("slot")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        gaps = spans.select(
            "message_key",
            F.max("last_seen").over(preceding_window).alias("last_seen"),
            "resumed_at",
        )
        closed_gaps = gaps.filter(
            F.col("resumed_at") - F.col("last_seen") > F.lit(silence)
        )
        job.append(closed_gaps, job.table_path("silences"), batch_id)
        state_table.write(
            spans.groupBy("message_key").agg(F.max("last_seen").alias("last_seen")),
            batch_id,
        )

    return job.for_each_batch(messages.select("message_key", "arrived_at"), detect_gaps)


def read_silences(job: StreamJob, silence: timedelta = 30 * MINUTE) -> DataFrame:
    """Return closed inactivity gaps, plus those still open as of the latest message (null ``resumed_at``)."""
    state_df = job.snapshots("last_seen", LAST_SEEN_SCHEMA).read()
    open_gaps = state_df.filter(
        state_df.agg(F.max("last_seen")).scalar() - F.col("last_seen") > F.lit(silence)
    )
    return union_by_name(job.read("silences", SILENCE_SCHEMA), open_gaps)
