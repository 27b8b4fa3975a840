"""Cumulative totals, updated incrementally by each batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.operators.cleaning import clean_records
from signalmill.operators.kpis import (
    with_lowercase_operator,
    gps_precision,
    merge_status_counts,
)
from signalmill.sources.messages import decode_json
from signalmill.sources.snapshots import ChangeTable
from signalmill.streaming.job import StreamJob

RUNNING_KPIS_SCHEMA = (
    "operator_lower STRING, n BIGINT, avg_signal_strength DOUBLE, avg_gps_precision DOUBLE, "
    "last_arrived_at TIMESTAMP_NTZ"
)
STATUS_TOTALS_SCHEMA = (
    "postal_code STRING, status STRING, stored_count BIGINT, added_count BIGINT"
)
BEFORE_FIRST_BATCH = -1


def start_running_kpis(job: StreamJob, messages: DataFrame) -> StreamingQuery:
    """Maintain running averages of signal and GPS precision per carrier. Each batch upserts the changed carriers."""
    table = job.snapshots("running_kpis", RUNNING_KPIS_SCHEMA)

    def upsert(updates: DataFrame, batch_id: int) -> None:
        unchanged = table.read(before=batch_id).join(
            updates, "operator_lower", "left_anti"
        )
        table.write(unchanged.unionByName(updates).hint("rebalance"), batch_id)

    totals = (
        with_lowercase_operator(clean_records(decode_json(messages)))
        .groupBy("operator_lower")
        .agg(
            F.count("*").alias("n"),
            F.avg("signal").alias("avg_signal_strength"),
            F.avg(gps_precision()).alias("avg_gps_precision"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    return job.for_each_batch(totals, upsert, mode="update")


def read_running_kpis(job: StreamJob) -> DataFrame:
    """Read the running KPIs as of the last completed batch."""
    return job.snapshots("running_kpis", RUNNING_KPIS_SCHEMA).read()


def _sum_status_counts(counts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("stored_count", "added_count"))
    return counts.groupBy("postal_code", "status").agg(*totals)


def _get_totals_table(job: StreamJob) -> ChangeTable:
    return job.change_table("status_totals", STATUS_TOTALS_SCHEMA, _sum_status_counts)


def start_status_totals(
    job: StreamJob, messages: DataFrame, stored_counts: DataFrame
) -> StreamingQuery:
    """Add the stream's clean records to status totals initialized from the counts already in the lake.

    ``stored_counts`` is read only on the job's first start. Each batch writes only its own increments.
    """
    table = _get_totals_table(job)
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    if not table.versions():
        initial_counts = merge_status_counts(stored_counts).withColumnRenamed(
            "status_count", "stored_count"
        )
        table.write(initial_counts.withColumn("added_count", zero), BEFORE_FIRST_BATCH)
    clean_df = clean_records(decode_json(messages))
    increments = clean_df.select(
        "postal_code", "status", zero.alias("stored_count"), one.alias("added_count")
    )
    return job.for_each_batch(
        increments,
        lambda batch_df, batch_id: table.write(_sum_status_counts(batch_df), batch_id),
        cache=False,
    )


def read_status_totals(job: StreamJob) -> DataFrame:
    """Read the totals as of the last completed batch. ``status_count`` is the stored count plus the added count."""
    return (
        _get_totals_table(job)
        .read()
        .withColumn("status_count", F.col("stored_count") + F.col("added_count"))
    )
