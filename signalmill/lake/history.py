"""Historical reports built from the lake's per-batch aggregates, without rereading the raw measurements."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalmill.functions.numbers import is_finite
from signalmill.functions.times import HOUR, in_range, tumbling_window_start
from signalmill.operators.kpis import (
    is_down,
    measure_sums,
    merge_measure_sums,
    with_means,
)
from signalmill.schemas import BATCH_INTERVAL, OPERATOR_TABLE_SCHEMA, STATUSES
from signalmill.sources.hourly import read_hourly, write_hourly
from signalmill.sources.snapshots import ChangeTable

KPI_KEY_COLUMNS = ("operator", "postal_code")
LATEST_KPIS_SCHEMA = (
    "operator STRING, postal_code STRING, written_at TIMESTAMP_NTZ, object_id BIGINT, row_no BIGINT, "
    "avg_signal_strength DOUBLE, avg_precision DOUBLE"
)


def _finite_mean(value: Column) -> Column:
    return F.avg(F.when(is_finite(value), value))


def write_kpi_history(clean_df: DataFrame, path: str) -> None:
    """Aggregate archived records per batch, as the streaming job would, and append them to an operator table."""
    batch_start = tumbling_window_start(F.col("arrived_at"), BATCH_INTERVAL).alias(
        "written_at"
    )
    write_hourly(
        with_means(measure_sums(clean_df, [batch_start, "operator", "postal_code"])),
        path,
    )


def roll_up_kpis(
    spark: SparkSession,
    path: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Compute count-weighted means per carrier and postal code, reading only the partitions in the time range.

    A row without a count cannot be weighted and fails the query. Use :func:`roll_up_mixed_kpis` for such tables.
    """
    batches_df = read_hourly(spark, path, OPERATOR_TABLE_SCHEMA, since, until)
    n = F.coalesce(
        "n",
        F.raise_error(
            f"{path} holds means without counts. Roll it up as a mixed table."
        ),
    )
    return merge_measure_sums(batches_df.withColumn("n", n), KPI_KEY_COLUMNS).drop(
        "signal_sum", "precision_sum"
    )


def roll_up_mixed_kpis(
    spark: SparkSession,
    path: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """:func:`roll_up_kpis` for a table that was taken over from a writer of means without counts.

    Its ``old_rows`` are reported beside the true means of the counted ones, with the plain means of their finite
    values. The two are never mixed, because nothing says how many records an old row stands for.
    """
    is_legacy = F.isnull("n")
    record_count = F.sum("n")
    return (
        read_hourly(spark, path, OPERATOR_TABLE_SCHEMA, since, until)
        .groupBy(*KPI_KEY_COLUMNS)
        .agg(
            F.count_if(is_legacy).alias("old_rows"),
            _finite_mean(F.when(is_legacy, F.col("avg_signal_strength"))).alias(
                "old_mean_signal"
            ),
            _finite_mean(F.when(is_legacy, F.col("avg_precision"))).alias(
                "old_mean_precision"
            ),
            F.zeroifnull(record_count).alias("n"),
            F.try_divide(F.sum("signal_sum"), record_count).alias(
                "avg_signal_strength"
            ),
            F.try_divide(F.sum("precision_sum"), record_count).alias("avg_precision"),
        )
    )


def compute_daily_status_shares(
    status_df: DataFrame, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Sum status counts per day and postal code in a time range, with each one's ``share`` of that daily total."""
    daily_total = F.sum("status_count").over(Window.partitionBy("day", "postal_code"))
    return (
        status_df.filter(in_range(F.col("written_at"), since, until))
        .groupBy(F.to_date("written_at").alias("day"), "postal_code", "status")
        .agg(
            F.sum("status_count").alias("status_count"),
            F.count_distinct("written_at").alias("batches"),
        )
        .withColumn("share", F.try_divide("status_count", daily_total))
    )


def _count_reports_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("status_count")).otherwise(0))


def find_outage_episodes(status_df: DataFrame, min_down_count: int = 2) -> DataFrame:
    """Find runs of consecutive outage hours per postal code.

    An hour is an outage when down reports number at least ``min_down_count`` and make up at least half of the total.
    """
    outage_hours_df = (
        status_df.groupBy(
            "postal_code",
            tumbling_window_start(F.col("written_at"), HOUR).alias("hour"),
        )
        .agg(
            _count_reports_where(is_down()).alias("down_count"),
            F.sum("status_count").alias("reports"),
        )
        .filter(
            (F.col("down_count") >= min_down_count)
            & (F.col("down_count") * 2 >= F.col("reports"))
        )
    )
    # Gaps and islands: hour minus row number is constant across consecutive hours, so it identifies the episode.
    row_number = F.row_number().over(Window.partitionBy("postal_code").orderBy("hour"))
    return (
        outage_hours_df.withColumn("episode", F.col("hour") - F.lit(HOUR) * row_number)
        .groupBy("postal_code", "episode")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.count("*").alias("hours"),
            F.sum("down_count").alias("down_count"),
            F.sum("reports").alias("reports"),
        )
        .drop("episode")
    )


def build_scorecard(operator_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Return the carrier count, means of batch means and report counts by status per postal code in either table."""
    signal_df = operator_df.groupBy("postal_code").agg(
        F.count_distinct("operator").alias("operators"),
        _finite_mean(F.col("avg_signal_strength")).alias("mean_batch_signal"),
        _finite_mean(F.col("avg_precision")).alias("mean_batch_precision"),
    )
    reports_df = status_df.groupBy("postal_code").agg(
        F.sum("status_count").alias("reports"),
        *(
            _count_reports_where(F.col("status") == status).alias(f"{status}_count")
            for status in STATUSES
        ),
        _count_reports_where(~F.col("status").isin(*STATUSES)).alias("other_count"),
    )
    count_cols = ["operators", *reports_df.drop("postal_code").columns]
    return signal_df.join(reports_df, "postal_code", "full").fillna(0, count_cols)


def _get_latest_records(rows: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct(
            "written_at", "object_id", "row_no", "avg_signal_strength", "avg_precision"
        )
    )
    return (
        rows.groupBy(*KPI_KEY_COLUMNS)
        .agg(latest.alias("newest"))
        .select(*KPI_KEY_COLUMNS, "newest.*")
    )


def upsert_latest_kpis(updates_df: DataFrame, path: str) -> None:
    """Upsert operator rows into the table that holds the latest row per carrier and postal code.

    Only the latest input row per key is written. The latest row across all loads takes precedence, so loads are
    idempotent and can be applied out of order.
    """
    table = ChangeTable(
        updates_df.sparkSession, path, LATEST_KPIS_SCHEMA, _get_latest_records
    )
    table.write(_get_latest_records(updates_df), table.next_version())


def read_latest_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest KPIs for each carrier and postal code across all loads."""
    return (
        ChangeTable(spark, path, LATEST_KPIS_SCHEMA, _get_latest_records)
        .read()
        .drop("object_id", "row_no")
    )
