"""Lake reports that run on a data directory containing the table rows and the object store listing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.lake import audits, history, listing, reconciliation, repairs
from signalmill.operators.cleaning import clean_records
from signalmill.session import materialize, output_folder
from signalmill.sources.tables import read_table, store


def _read_operator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_operator_rows")


def _read_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_status_rows")


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake tables with their Parquet file count, size and freshness."""
    return listing.build_table_inventory(read_table(spark, data_dir, "lake_objects"))


def lake_hour_folder_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's hourly partitions and count its misplaced or empty files."""
    return listing.build_hourly_partition_index(
        read_table(spark, data_dir, "lake_objects")
    )


def lake_storage_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored bytes by table, storage class and age."""
    return listing.summarize_storage_by_age(read_table(spark, data_dir, "lake_objects"))


def lake_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of the operator table in file listing order."""
    operator_df = _read_operator_rows(spark, data_dir).drop("written_at")
    return listing.preview_head_and_tail(
        operator_df, read_table(spark, data_dir, "lake_objects")
    )


def kpi_history_rollup(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 12, 16, 6),
    until: datetime = datetime(2024, 12, 23, 18),
    folder: str | None = None,
) -> DataFrame:
    """Write the archive as per-batch KPI history, then roll it up into weighted means over a time range."""
    path = output_folder(spark, folder, "kpi-history")
    history.write_kpi_history(
        clean_records(read_table(spark, data_dir, "measurements")), path
    )
    return history.roll_up_kpis(spark, path, since, until)


def status_history_rollup(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 12, 25, 6),
    until: datetime = datetime(2024, 12, 29, 18),
) -> DataFrame:
    """Compute daily status counts and shares per postal code over a time range."""
    return history.compute_daily_status_shares(
        _read_status_rows(spark, data_dir), since, until
    )


def lake_half_written_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that were written to only one of the two KPI tables."""
    return audits.find_partial_batches(
        _read_operator_rows(spark, data_dir), _read_status_rows(spark, data_dir)
    )


def lake_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of whole hours in which the streaming job wrote nothing to a table."""
    return audits.find_missing_hours(
        _read_operator_rows(spark, data_dir), _read_status_rows(spark, data_dir)
    )


def lake_replayed_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the duplicate files replayed after a restart, and write the operator table without them."""
    operator_df = _read_operator_rows(spark, data_dir)
    replays_df = materialize(repairs.find_replayed_files(operator_df))
    repairs.exclude_files(operator_df, replays_df).write.parquet(
        output_folder(spark, folder, "without-replays")
    )
    return replays_df


def repair_postal_codes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the status table with normalized postal codes, and report the merged counts."""
    normalized_df = repairs.normalize_status_postal_codes(
        _read_status_rows(spark, data_dir)
    )
    return (
        store(normalized_df, output_folder(spark, folder, "repaired-codes"))
        .groupBy("postal_code", "status")
        .agg(
            F.sum("status_count").alias("status_count"),
            F.sum("changed_count").alias("changed_count"),
        )
    )


def lake_archive_reconciliation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Reconcile the stored status counts against the archive by hour, and write the mismatched groups."""
    archive_df = read_table(spark, data_dir, "measurements")
    counts_df = materialize(
        reconciliation.reconcile_status_counts(
            archive_df, _read_status_rows(spark, data_dir)
        )
    )
    reconciliation.differing_groups(counts_df).write.parquet(
        output_folder(spark, folder, "differing-groups")
    )
    return reconciliation.summarize_reconciliation_by_hour(counts_df)


def postal_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard from both KPI tables, with one row per postal code."""
    return history.build_scorecard(
        _read_operator_rows(spark, data_dir), _read_status_rows(spark, data_dir)
    )


def postal_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which at least half of a postal code's reports were down."""
    return history.find_outage_episodes(_read_status_rows(spark, data_dir))
