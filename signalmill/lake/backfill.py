"""Backfill hourly partitions of the status table from the archive after an outage or a cleaning rule change."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.times import HOUR, in_range, tumbling_window_start
from signalmill.lake.replacing import recover_interrupted_replacements, replace_folders
from signalmill.operators.cleaning import clean_records
from signalmill.operators.kpis import merge_status_counts, status_counts
from signalmill.schemas import STATUS_TABLE_SCHEMA
from signalmill.sources.hourly import (
    HOUR_FOLDER_FORMAT,
    HOUR_FOLDER_GLOB,
    read_hourly,
    write_hourly,
)
from signalmill.sources.storage import Folder


def backfill_status_hours(
    measurements_df: DataFrame, path: str, since: datetime, until: datetime
) -> list[datetime]:
    """Create or overwrite the partition for each hour in the range that has clean measurements.

    The backfill is idempotent and leaves all other partitions untouched. Returns the hours written.
    """
    if any(
        bound.minute or bound.second or bound.microsecond for bound in (since, until)
    ):
        raise ValueError(
            "Folders are replaced whole, so the range must start and end on the hour."
        )
    table = Folder(measurements_df.sparkSession, path)
    recover_interrupted_replacements(table, HOUR_FOLDER_GLOB)
    arrived_at = F.col("arrived_at")
    clean_df = clean_records(measurements_df).filter(in_range(arrived_at, since, until))
    counts_df = status_counts(
        clean_df, per=[tumbling_window_start(arrived_at, HOUR).alias("written_at")]
    )
    folders = replace_folders(
        table,
        HOUR_FOLDER_GLOB,
        lambda staging_path: write_hourly(counts_df, staging_path),
    )
    return [datetime.strptime(folder, HOUR_FOLDER_FORMAT) for folder in folders]


def read_backfilled(spark: SparkSession, path: str, hours: list[datetime]) -> DataFrame:
    """Read the status counts per hourly partition, flagging the given hours as ``backfilled``."""
    counts_df = merge_status_counts(
        read_hourly(spark, path, STATUS_TABLE_SCHEMA), per=["folder_hour"]
    )
    return counts_df.withColumn(
        "backfilled", F.col("folder_hour").cast("string").isin(list(map(str, hours)))
    )
