"""Hourly partitioned lake tables: Snappy Parquet under ``TABLE/year=YYYY/month=MM/day=DD/hour=HH``, in UTC."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.times import DAY, HOUR, MICROSECOND, in_range
from signalmill.session import settings
from signalmill.sources.storage import Folder, escape_glob
from signalmill.sources.tables import empty_table, read_or_empty

HOUR_LEVELS = ("year", "month", "day", "hour")
# Daily and hourly partition paths as glob patterns, regular expressions and strftime formats.
DAY_FOLDER_GLOB = "year=????/month=??/day=??"
HOUR_FOLDER_GLOB = DAY_FOLDER_GLOB + "/hour=??"
DAY_FOLDER_REGEX = "year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})"
HOUR_FOLDER_REGEX = DAY_FOLDER_REGEX + "/hour=([0-9]{2})"
DAY_FOLDER_FORMAT = "year=%Y/month=%m/day=%d"
HOUR_FOLDER_FORMAT = DAY_FOLDER_FORMAT + "/hour=%H"

TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
DEFAULT_TASK_BYTES = 64 * 2**20
MIN_TASK_BYTES = 2 * 2**20


def with_hour_partition_columns(
    df: DataFrame, timestamp_col: str = "written_at"
) -> DataFrame:
    """Derive year, month, day and hour partition columns from a timestamp column, as zero-padded strings."""
    return df.withColumns(
        {
            "year": F.lpad(F.year(timestamp_col).cast("string"), 4, "0"),
            "month": F.lpad(F.month(timestamp_col).cast("string"), 2, "0"),
            "day": F.lpad(F.day(timestamp_col).cast("string"), 2, "0"),
            "hour": F.lpad(F.hour(timestamp_col).cast("string"), 2, "0"),
        }
    )


def folder_hour() -> Column:
    """Return the start timestamp of a row's hourly partition, or null if the partition values are invalid."""
    return F.try_make_timestamp_ntz(
        *(F.col(level).cast("int") for level in HOUR_LEVELS), F.lit(0), F.lit(0)
    )


def _write_settings(df: DataFrame) -> dict[str, str]:
    """Return AQE overrides that use all cores when a write is too small to do so at the default partition size."""
    spark = df.sparkSession
    # Opening a file has a fixed cost regardless of row count, so avoid coalescing small partitions into one task.
    overrides = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    bytes_per_core = int(str(estimated_bytes)) // spark.sparkContext.defaultParallelism
    if (
        bytes_per_core < DEFAULT_TASK_BYTES
        and spark.conf.get(TASK_BYTES_SETTING, None) is None
    ):
        overrides[TASK_BYTES_SETTING] = str(max(bytes_per_core, MIN_TASK_BYTES))
    return overrides


def write_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "errorifexists"
) -> None:
    """Write a DataFrame as Parquet, partitioned by ``partition_cols``.

    Rebalancing writes a single file for each small partition and splits large partitions across tasks by size.
    """
    with settings(df.sparkSession, _write_settings(df)):
        df.hint("rebalance", *partition_cols).write.parquet(
            path, mode, list(partition_cols), "snappy"
        )


def write_hourly(df: DataFrame, path: str, timestamp_col: str = "written_at") -> None:
    """Append rows to a lake table, partitioned by the hour of ``timestamp_col``."""
    write_partitioned(
        with_hour_partition_columns(df, timestamp_col), path, HOUR_LEVELS, "append"
    )


def _read_days(
    spark: SparkSession,
    path: str,
    schema: str,
    since: datetime | None,
    until: datetime | None,
) -> DataFrame:
    """Scan only the daily partitions within a day of the time range, to avoid listing files in the others."""
    first_day = (since - DAY).timetuple()[:3] if since else (0,)
    last_day = (until + DAY).timetuple()[:3] if until else (datetime.max.year + 1,)
    root = Folder(spark, path)
    day_by_dir = {
        subdir: tuple(map(int, re.findall("[0-9]+", subdir)))
        for subdir in root.find("year=*/month=*/day=*")
    }
    paths = [
        escape_glob(root.path_of(subdir))
        for subdir, day in day_by_dir.items()
        if first_day <= day <= last_day
    ]
    reader = spark.read.schema(schema).options(
        basePath=path, pathGlobFilter="*.parquet"
    )
    return reader.parquet(*paths) if paths else empty_table(spark, schema)


def read_hourly(
    spark: SparkSession,
    path: str,
    schema: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read lake table rows with ``written_at`` in ``[since, until)``, adding a ``folder_hour`` column.

    Files outside the range or not matching ``*.parquet`` are not opened. A missing ``written_at`` defaults to
    the start of the row's hourly partition.
    """
    schema = ", ".join([schema, *(f"{level} INT" for level in HOUR_LEVELS)])
    df = (
        _read_days(spark, path, schema, since, until)
        if since or until
        else read_or_empty(spark, path, schema)
    )
    df = df.withColumn("folder_hour", folder_hour())
    df = df.withColumn("written_at", F.coalesce("written_at", "folder_hour"))
    # A partition that starts less than an hour before the range still overlaps it.
    partition_since = since and since - HOUR + MICROSECOND
    range_filter = in_range(F.col("folder_hour"), partition_since, until) & in_range(
        F.col("written_at"), since, until
    )
    return df.filter(range_filter).drop(*HOUR_LEVELS)
