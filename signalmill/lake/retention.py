"""Roll up old per-batch status rows into a daily table.

Each daily partition has a hidden manifest of the hourly files aggregated into it. Retrying an interrupted run
therefore never double-counts, and late-arriving rows are merged into their day's rollup. Rerun an interrupted
job before compaction, which renames files, and do not backfill days that are already rolled up.
"""

from datetime import date, datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.lake.replacing import (
    recover_interrupted_replacements,
    replace_folders,
    soft_delete_folders,
)
from signalmill.operators.joins import lookup_join
from signalmill.operators.kpis import merge_status_counts
from signalmill.operators.reshape import union_by_name
from signalmill.schemas import STATUS_TABLE_SCHEMA
from signalmill.sources.hourly import (
    DAY_FOLDER_FORMAT,
    DAY_FOLDER_REGEX,
    DAY_FOLDER_GLOB,
    HOUR_FOLDER_GLOB,
    read_hourly,
    write_partitioned,
)
from signalmill.sources.parquet_tree import TREE_OPTIONS
from signalmill.sources.storage import Folder, escape_glob
from signalmill.sources.tables import empty_table, read_or_empty

DAILY_SCHEMA = "postal_code STRING, status STRING, status_count BIGINT, day DATE"
DAILY_FOLDERS = "day=*"
LEDGER = "_counted_files"


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    """Read the daily table, which has one row per day, postal code and status."""
    return read_or_empty(spark, daily_path, DAILY_SCHEMA)


def _with_day(rows: DataFrame) -> DataFrame:
    date_parts = (
        F.regexp_extract("file", DAY_FOLDER_REGEX, group).cast("int")
        for group in (1, 2, 3)
    )
    return rows.withColumn("day", F.make_date(*date_parts))


def _read_manifests(spark: SparkSession, daily: Folder, days: list[date]) -> DataFrame:
    manifests = filter(daily.exists, (f"day={day}/{LEDGER}" for day in days))
    paths = [
        f"{escape_glob(daily.path_of(manifest))}/*.parquet" for manifest in manifests
    ]
    return (
        spark.read.schema("file STRING").parquet(*paths)
        if paths
        else empty_table(spark, "file STRING")
    )


def _list_stored_days(hourly: Folder) -> list[date]:
    return [
        datetime.strptime(folder, DAY_FOLDER_FORMAT).date()
        for folder in hourly.find(DAY_FOLDER_GLOB)
    ]


def _read_rows_and_files(
    hourly: Folder, days: list[date]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows for ``days`` with their source ``path``, and each path's ``day`` and table-relative ``file``."""
    paths = (
        escape_glob(hourly.path_of(day.strftime(DAY_FOLDER_FORMAT))) for day in days
    )
    hourly_df = (
        hourly.spark.read.schema(STATUS_TABLE_SCHEMA)
        .options(**TREE_OPTIONS)
        .parquet(*paths)
    )
    rows = hourly_df.withColumn("path", F.col("_metadata.file_path"))
    relative_path = F.regexp_extract("path", rf".*/({DAY_FOLDER_REGEX}/.+)", 1)
    return rows, _with_day(
        rows.select("path").distinct().withColumn("file", relative_path)
    )


def _find_late_arriving_files(daily: Folder, leaving: Folder) -> list[str]:
    """Return the files that arrived after their day was rolled up."""
    if not (days := _list_stored_days(leaving)):
        return []
    late_files = _read_rows_and_files(leaving, days)[1].join(
        _read_manifests(daily.spark, daily, days), "file", "left_anti"
    )
    return [unquote(row.file) for row in late_files.collect()]


def _condense(
    spark: SparkSession, hourly: Folder, daily: Folder, days: list[date], staging: str
) -> None:
    """Stage the daily partitions for ``days``, merging new counts with existing ones and updating the manifests."""
    rows, files = _read_rows_and_files(hourly, days)
    processed_files = _with_day(_read_manifests(spark, daily, days))

    new_rows = lookup_join(
        rows, files.join(processed_files, "file", "left_anti"), ["path"]
    )
    existing_rows = read_daily(spark, daily.path).filter(F.col("day").isin(days))
    write_partitioned(
        merge_status_counts(union_by_name(existing_rows, new_rows), per=["day"]),
        staging,
        ["day"],
    )
    write_partitioned(
        processed_files.unionByName(files.drop("path")).distinct(),
        f"{staging}/{LEDGER}",
        ["day"],
    )
    staging_folder = Folder(spark, staging)
    for partition in staging_folder.subfolders(LEDGER):
        staging_folder.move(f"{LEDGER}/{partition}", f"{partition}/{LEDGER}")


def apply_retention(
    spark: SparkSession, hourly_path: str, daily_path: str, cutoff: date
) -> list[date]:
    """Roll up status counts for the days before ``cutoff`` into the daily table, and return those days.

    Hourly partitions are deleted only after their counts are committed to the daily table. A file that arrives
    in between is kept for the next run. Newer partitions are not touched.
    """
    hourly = Folder(spark, hourly_path)
    daily = Folder(spark, daily_path)
    recover_interrupted_replacements(hourly, HOUR_FOLDER_GLOB)
    recover_interrupted_replacements(daily, DAILY_FOLDERS)
    soft_delete_folders(hourly, [], partial(_find_late_arriving_files, daily))
    days = [day for day in _list_stored_days(hourly) if day < cutoff]
    if days:
        replace_folders(
            daily,
            DAILY_FOLDERS,
            lambda staging: _condense(spark, hourly, daily, days, staging),
        )
        soft_delete_folders(
            hourly,
            [day.strftime(DAY_FOLDER_FORMAT) for day in days],
            partial(_find_late_arriving_files, daily),
        )
    return days


def summarize_retention_tiers(
    spark: SparkSession, hourly_path: str, daily_path: str
) -> DataFrame:
    """Return the stored row count and total status count per ``tier`` (hourly or daily), day and status."""
    hourly = read_hourly(spark, hourly_path, STATUS_TABLE_SCHEMA).withColumn(
        "day", F.to_date("folder_hour")
    )
    daily = read_daily(spark, daily_path)
    return (
        union_by_name(
            hourly.withColumn("tier", F.lit("hourly")),
            daily.withColumn("tier", F.lit("daily")),
        )
        .groupBy("tier", "day", "status")
        .agg(
            F.count("*").alias("stored_rows"),
            F.sum("status_count").alias("status_count"),
        )
    )
