"""The main streaming job: decode, clean and aggregate each batch, and append both KPI tables to the lake."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.functions.times import HOUR, tumbling_window_start, utc_now
from signalmill.operators.cleaning import is_clean, require_columns
from signalmill.operators.kpis import (
    measure_sums,
    merge_measure_sums,
    merge_status_counts,
)
from signalmill.operators.reshape import union_by_name
from signalmill.schemas import (
    BATCH_INTERVAL,
    OPERATOR_TABLE,
    OPERATOR_TABLE_SCHEMA,
    RECORD_FIELDS,
    STATUS_TABLE,
    STATUS_TABLE_SCHEMA,
)
from signalmill.sources.hourly import read_hourly
from signalmill.sources.messages import decode_json
from signalmill.sources.topics import Topic
from signalmill.streaming.job import StreamJob

logger = logging.getLogger(__name__)

LOGGED_ROWS = 10


def arrival_hour() -> Column:
    """Return a message's arrival time truncated to the hour."""
    return tumbling_window_start(F.col("arrived_at"), HOUR)


def arrival_batch() -> Column:
    """Return the start of the batch interval in which a message arrived, whether or not the job was running."""
    return tumbling_window_start(F.col("arrived_at"), BATCH_INTERVAL)


# Time sources for ``written_at``, which determines the hourly partition. Use the wall clock for a live feed. The
# other two make the output independent of processing time, which suits backfills from retained messages.
CLOCKS = {"wall": utc_now, "arrival-hour": arrival_hour, "arrival-batch": arrival_batch}


def clean_group_keys() -> list[Column]:
    """Return the carrier, postal code and status grouping keys. All three are null for invalid records."""
    clean = is_clean()
    return [
        F.when(clean, F.col(name)).alias(name)
        for name in ("operator", "postal_code", "status")
    ]


def _log_batch(
    job: StreamJob,
    batch_df: DataFrame,
    batch_id: int,
    input_count: int,
    clean_count: int,
) -> None:
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s, batch %d: %d rows, %d of them clean",
            job.name,
            batch_id,
            input_count,
            clean_count,
        )
        logger.info("Schema: %s", batch_df.schema.simpleString())
        logger.info("First rows: %s", batch_df.take(LOGGED_ROWS))


def write_kpi_batch(
    job: StreamJob, batch_df: DataFrame, batch_id: int, lake_root: str
) -> None:
    """Aggregate a single batch and append the results to both KPI tables with the same ``written_at``.

    The batch is scanned once. Only its aggregates are cached, and they are reused for logging and both tables.
    """
    aggregates = measure_sums(batch_df, ["written_at", *clean_group_keys()]).persist()
    try:
        is_clean_group = F.isnotnull("operator")
        input_count, clean_count = aggregates.agg(
            F.sum("n"), F.sum(F.when(is_clean_group, F.col("n")))
        ).first()
        _log_batch(job, batch_df, batch_id, input_count or 0, clean_count or 0)
        if not clean_count:
            return
        clean_df = aggregates.filter(is_clean_group)
        operator_df = merge_measure_sums(
            clean_df, ["written_at", "operator", "postal_code"]
        )
        status_df = merge_status_counts(
            clean_df.withColumnRenamed("n", "status_count"), per=["written_at"]
        )
        job.append_hourly(operator_df, f"{lake_root}/{OPERATOR_TABLE}", batch_id)
        job.append_hourly(status_df, f"{lake_root}/{STATUS_TABLE}", batch_id)
    finally:
        aggregates.unpersist()


def start_kpi_job(
    job: StreamJob,
    messages: DataFrame,
    lake_root: str,
    clock: str = "wall",
    skip_backlog: bool = False,
) -> StreamingQuery:
    """Start writing KPIs to the lake from a message stream. ``clock`` is a key of ``CLOCKS``.

    With ``skip_backlog``, messages already in the source are skipped, but only on the job's first start.
    """
    require_columns(messages, ["payload"])
    if skip_backlog:
        job.skip_backlog(messages)
    records = decode_json(messages).select(
        CLOCKS[clock]().alias("written_at"), *RECORD_FIELDS
    )
    return job.start(
        records.writeStream.foreachBatch(
            lambda batch_df, batch_id: write_kpi_batch(
                job, batch_df, batch_id, lake_root
            )
        )
    )


def run_kpi_job(
    spark: SparkSession,
    name: str,
    source: Topic,
    lake_root: str,
    work_folder: str,
    interval: timedelta | None = BATCH_INTERVAL,
    clock: str = "wall",
    skip_backlog: bool = False,
) -> None:
    """Run the job on a topic until it fails or is stopped, or with ``interval=None`` until it has caught up."""
    job = StreamJob(spark, name, work_folder, interval)
    start_kpi_job(
        job, source.stream(spark), lake_root, clock, skip_backlog
    ).awaitTermination()


def read_operator_table(spark: SparkSession, lake_root: str) -> DataFrame:
    """Read the operator table, including ``folder_hour``."""
    return read_hourly(spark, f"{lake_root}/{OPERATOR_TABLE}", OPERATOR_TABLE_SCHEMA)


def read_status_table(spark: SparkSession, lake_root: str) -> DataFrame:
    """Read the status table, including ``folder_hour``."""
    return read_hourly(spark, f"{lake_root}/{STATUS_TABLE}", STATUS_TABLE_SCHEMA)


def read_kpi_tables(spark: SparkSession, lake_root: str, per: str) -> DataFrame:
    """Return the union of both KPI tables, with batches rolled up by ``folder_hour`` or ``written_at``."""
    operator_df = merge_measure_sums(
        read_operator_table(spark, lake_root), [per, "operator", "postal_code"]
    )
    status_df = merge_status_counts(read_status_table(spark, lake_root), [per])
    return union_by_name(
        operator_df.withColumn("table_name", F.lit(OPERATOR_TABLE)),
        status_df.withColumn("table_name", F.lit(STATUS_TABLE)).withColumnRenamed(
            "status_count", "n"
        ),
    ).select(
        "table_name",
        per,
        "operator",
        "postal_code",
        "status",
        "n",
        "avg_signal_strength",
        "avg_precision",
    )


def reconcile_tables(spark: SparkSession, lake_root: str) -> DataFrame:
    """Return both tables' record counts, which must match, and the average measures for each postal code."""
    operator_df = merge_measure_sums(
        read_operator_table(spark, lake_root), ["postal_code"]
    )
    status_df = (
        read_status_table(spark, lake_root)
        .groupBy("postal_code")
        .agg(F.sum("status_count").alias("counted"))
    )
    return operator_df.join(status_df, "postal_code", "full").select(
        "postal_code",
        F.coalesce("n", F.lit(0)).alias("operator_table_n"),
        F.coalesce("counted", F.lit(0)).alias("status_table_n"),
        "avg_signal_strength",
        "avg_precision",
    )
