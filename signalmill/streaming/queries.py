"""Run streaming jobs to completion over a data folder's messages or measurements.

Stateless jobs stream the table in place. For stateful jobs, the table is replayed in arrival order.
All tables and checkpoints are written to the session's shared folder.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.operators.kpis import is_down
from signalmill.schemas import BATCH_INTERVAL
from signalmill.session import output_folder, scratch_folder
from signalmill.sources.tables import read_table, table_path
from signalmill.sources.topics import BATCH_BYTES, FolderTopic
from signalmill.streaming import (
    alarms,
    audit,
    busiest,
    incidents,
    kpi_job,
    resends,
    status_changes,
    totals,
    windows,
)
from signalmill.streaming.job import StreamJob
from signalmill.streaming.replay import Starter, replay


def _create_job(spark: SparkSession, name: str) -> StreamJob:
    return StreamJob(spark, name, scratch_folder(spark, "stream"), interval=None)


def _create_topic(data_dir: str, batch_bytes: int = BATCH_BYTES) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "stream_messages"), batch_bytes=batch_bytes)


def _run_replay_job(name: str, archive: DataFrame, start: Starter) -> StreamJob:
    job = _create_job(archive.sparkSession, name)
    replay(job, archive, start)
    return job


def _populate_lake(
    spark: SparkSession, data_dir: str, folder: str | None, clock: str
) -> str:
    lake_root = output_folder(spark, folder, "lake")
    work_folder = scratch_folder(spark, "stream")
    kpi_job.run_kpi_job(
        spark,
        "kpis",
        _create_topic(data_dir),
        lake_root,
        work_folder,
        interval=None,
        clock=clock,
    )
    return lake_root


def stream_kpis_to_lake(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the main job partitioned by arrival hour, and return both tables aggregated per partition."""
    return kpi_job.read_kpi_tables(
        spark,
        _populate_lake(spark, data_dir, folder, "arrival-hour"),
        per="folder_hour",
    )


def replay_thirty_second_batches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill from retained messages, producing exactly the per-batch rows a live job would have written."""
    kpis = kpi_job.read_kpi_tables(
        spark,
        _populate_lake(spark, data_dir, folder, "arrival-batch"),
        per="written_at",
    )
    return kpis.withColumnRenamed("written_at", "batch_start")


def live_broker_kpi_feed(
    spark: SparkSession,
    data_dir: str,
    interval: timedelta = BATCH_INTERVAL,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run the live job, with its 30-second trigger and the wall clock, until all available messages are processed."""
    lake_root = scratch_folder(spark, "lake")
    job = StreamJob(spark, "live-kpis", scratch_folder(spark, "stream"), interval)
    query = kpi_job.start_kpi_job(
        job, _create_topic(data_dir, batch_bytes).stream(spark), lake_root
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return kpi_job.read_kpi_tables(spark, lake_root, per="folder_hour")


def stream_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the received, dropped and written counts for each 30-second window."""
    job = _create_job(spark, "audit")
    audit.start_batch_audit(
        job, _create_topic(data_dir).stream(spark)
    ).awaitTermination()
    return audit.read_batch_audit(job)


def stream_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages, dropping those that were redelivered within an hour."""
    job = _run_replay_job(
        "resends",
        read_table(spark, data_dir, "stream_messages"),
        resends.start_resend_filter,
    )
    return resends.read_kept_messages(job).drop("payload")


def stream_running_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative carrier KPIs after the last message is processed."""
    messages = read_table(spark, data_dir, "stream_messages")
    return totals.read_running_kpis(
        _run_replay_job("running-kpis", messages, totals.start_running_kpis)
    )


def status_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative status counts, adding the stream's counts to those stored in the lake."""
    start = partial(
        totals.start_status_totals,
        stored_counts=read_table(spark, data_dir, "lake_status_rows"),
    )
    messages = read_table(spark, data_dir, "stream_messages")
    return totals.read_status_totals(_run_replay_job("status-totals", messages, start))


def approx_busiest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: (carrier, postal code) pairs with roughly 0.5% or more of the measurements."""
    records = read_table(spark, data_dir, "measurements").select(
        "arrived_at", "operator", "postal_code"
    )
    return busiest.read_busiest_groups(
        _run_replay_job("busiest-groups", records, busiest.start_busiest_groups)
    )


def stream_five_minute_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carrier KPIs per five-minute event-time window, using only records that arrived on time."""
    records = read_table(spark, data_dir, "measurements")
    return windows.read_window_kpis(
        _run_replay_job("window-kpis", records, windows.start_window_kpis)
    )


def stream_sliding_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses per postal code over 15-minute windows that slide every five minutes."""
    job = _create_job(spark, "sliding-counts")
    windows.start_sliding_counts(
        job, _create_topic(data_dir).stream(spark)
    ).awaitTermination()
    return windows.read_sliding_counts(job)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every status change for each carrier and postal code."""
    records = read_table(spark, data_dir, "measurements")
    reports = records.select(
        "record_id", "arrived_at", "operator", "postal_code", "status"
    )
    job = _run_replay_job(
        "status-changes", reports, status_changes.start_status_changes
    )
    return status_changes.read_status_changes(job)


def stream_down_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents for each postal code, including those still open at the end of the input."""
    records = read_table(spark, data_dir, "measurements")
    reports = records.filter(is_down()).select(
        "arrived_at", "timestamp", "operator", "postal_code", "status"
    )
    return incidents.read_incidents(
        _run_replay_job("incidents", reports, incidents.start_incidents)
    )


def stream_weak_signal_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live readings that are far below the historical baseline for their carrier and postal code."""
    job = _create_job(spark, "weak-signal")
    archive = read_table(spark, data_dir, "measurements")
    alarms.start_weak_signal_alarms(
        job, _create_topic(data_dir).stream(spark), archive
    ).awaitTermination()
    return alarms.read_weak_signal_alarms(job)


def stream_silent_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each gap longer than 30 minutes in a carrier's feed."""
    arrivals = read_table(spark, data_dir, "stream_messages").select(
        "message_key", "arrived_at"
    )
    return alarms.read_silences(
        _run_replay_job("silences", arrivals, alarms.start_silence_watch)
    )
