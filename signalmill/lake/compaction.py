"""Compact the small per-batch files into a few large files per hourly partition."""

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.times import in_range
from signalmill.lake.replacing import recover_interrupted_replacements, replace_folders
from signalmill.session import materialize
from signalmill.sources.hourly import (
    HOUR_FOLDER_REGEX,
    HOUR_FOLDER_GLOB,
    HOUR_LEVELS,
    folder_hour,
)
from signalmill.sources.parquet_tree import TREE_OPTIONS, list_parquet_files
from signalmill.sources.storage import Folder, escape_glob

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def _get_partition_sizes(spark: SparkSession, table: Folder) -> DataFrame:
    """List each hourly ``_folder`` with its partition values and the count and size of its non-empty Parquet files."""
    relative_path = F.substr("path", F.lit(len(table.full_path()) + 2))
    partition_cols = {
        name: F.regexp_extract("_folder", HOUR_FOLDER_REGEX, i)
        for i, name in enumerate(HOUR_LEVELS, 1)
    }
    return (
        list_parquet_files(spark, table.path)
        .groupBy(
            F.regexp_extract(relative_path, rf"\A({HOUR_FOLDER_REGEX})/", 1).alias(
                "_folder"
            )
        )
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        .filter(F.col("_folder") != "")
        .withColumns(partition_cols)
        .withColumn("folder_hour", folder_hour())
    )


def _get_source_paths(table: Folder, folder: str) -> list[str]:
    """Return the folder path, or only its non-empty Parquet files if an empty file would fail the scan."""
    file_sizes = table.parquet_sizes(folder)
    return (
        [folder]
        if all(file_sizes.values())
        else [file for file, size in file_sizes.items() if size]
    )


def _write_pieces(
    table: Folder, plan: DataFrame, folders: dict[str, Row], path: str
) -> None:
    """Read only the planned partitions and write each one's rows evenly across ``_pieces`` output files."""
    spark = plan.sparkSession
    sources = (
        escape_glob(table.path_of(source))
        for folder in folders
        for source in _get_source_paths(table, folder)
    )
    metadata_cols = {
        "_folder": F.regexp_extract(
            "_metadata.file_path", f".*/({HOUR_FOLDER_REGEX})/", 1
        ),
        "_lot": F.xxhash64("_metadata.file_name", "_metadata.row_index"),
    }
    source_df = (
        spark.read.options(mergeSchema="true", **TREE_OPTIONS)
        .parquet(*sources)
        .withColumns(metadata_cols)
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(
            sum(folder["bytes"] for folder in folders.values()) / TARGET_FILE_BYTES
        ),
        *(folder["_pieces"] for folder in folders.values()),
    )
    # Assign an hourly partition's buckets to consecutive tasks so that each is written to a separate file.
    task_id = F.pmod(
        F.hash("_folder") + F.pmod("_lot", "_pieces"), F.lit(num_tasks)
    ).cast("int")
    (
        source_df.join(
            F.broadcast(plan.select("_folder", "_pieces", *HOUR_LEVELS)), "_folder"
        )
        .withColumn("_task", task_id)
        .drop("_folder", "_lot", "_pieces")
        .repartitionById(num_tasks, "_task")
        .drop("_task")
        .write.parquet(path, partitionBy=list(HOUR_LEVELS), compression="snappy")
    )


def compact_table(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    before: datetime | None = None,
) -> DataFrame:
    """Rewrite each hourly partition into as few files as the target size allows, preserving all rows and columns.

    Partitions that are already compacted are not read, so an interrupted run is safe to retry. Pass ``before`` to
    skip the hours a streaming job is still writing to; a partition that receives a new file during the run is
    deferred to the next run. Non-Parquet files stay in their partition, and empty Parquet files are superseded.
    Returns ``files_before`` and ``files_after`` per ``folder_hour``.
    """
    table = Folder(spark, path)
    recover_interrupted_replacements(table, HOUR_FOLDER_GLOB)
    sizes_df = materialize(_get_partition_sizes(spark, table))
    # The plan has at most one small row per hour regardless of table size, so it is safe to collect and broadcast.
    plan = sizes_df.withColumn("_pieces", F.ceil(F.col("bytes") / target_bytes)).filter(
        (F.col("files") > F.col("_pieces"))
        & in_range(F.col("folder_hour"), None, before)
    )
    folders = {row["_folder"]: row for row in plan.collect()}

    def is_unchanged(folder: str) -> bool:
        file_sizes = [size for size in table.parquet_sizes(folder).values() if size]
        matches_plan = (len(file_sizes), sum(file_sizes)) == (
            folders[folder]["files"],
            folders[folder]["bytes"],
        )
        if not matches_plan:
            logger.warning(
                "Leaving %s as it is: its data changed meanwhile.",
                table.path_of(folder),
            )
        return matches_plan

    if folders:
        replace_folders(
            table,
            HOUR_FOLDER_GLOB,
            lambda dest: _write_pieces(table, plan, folders, dest),
            is_unchanged,
        )
    after_df = _get_partition_sizes(spark, table).select(
        "_folder", F.col("files").alias("files_after")
    )
    return sizes_df.join(after_df, "_folder").select(
        "folder_hour", F.col("files").alias("files_before"), "files_after"
    )
