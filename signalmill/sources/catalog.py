"""Register data lake tables in the Spark SQL catalog."""

import logging
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import takewhile
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from signalmill.functions.times import EPOCH, MICROSECOND
from signalmill.sources.hourly import HOUR_FOLDER_GLOB, HOUR_LEVELS
from signalmill.sources.parquet_tree import (
    TREE_OPTIONS,
    NoDataError,
    parquet_scan_recursive,
)
from signalmill.sources.storage import Folder, escape_glob

logger = logging.getLogger(__name__)

PARALLEL_TABLES = 8
HOURLY_FILE_REGEX = "".join(f"/{level}=[0-9]+" for level in HOUR_LEVELS) + "/[^/]*$"


class CrawlState(NamedTuple):
    """Crawl state stored in table properties. ``newest_crawled_file`` is a modification time in epoch microseconds."""

    newest_crawled_file: int = 0
    crawled_files: int = 0
    filters_file_names: int = 0


def to_sql_identifier(dir_name: str) -> str:
    """A folder's name as the catalog accepts it: ``kpi-operator`` becomes ``kpi_operator``."""
    return re.sub(r"[^a-z0-9]+", "_", dir_name.lower())


def _describe_source(path: str) -> str:
    return f"Lake table at {path}"


def _without_partition_tracking(spark: SparkSession) -> SparkSession:
    """Return a session whose new tables discover partitions by file listing.

    Spark does not apply file name filters to catalog-managed partitions.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session


def _create_table(
    spark: SparkSession, name: str, path: str, schema: StructType, state: CrawlState
) -> None:
    description = _describe_source(path)
    if not Folder(spark, path).find(HOUR_FOLDER_GLOB):
        spark.catalog.createTable(
            name, path, "parquet", schema, description, **TREE_OPTIONS
        )
        return
    partition_fields = [StructField(level, IntegerType()) for level in HOUR_LEVELS]
    data_fields = [field for field in schema if field.name not in HOUR_LEVELS]
    session = _without_partition_tracking(spark) if state.filters_file_names else spark
    session.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({StructType(data_fields + partition_fields).toDDL()}) USING parquet "
        "OPTIONS (pathGlobFilter '*.parquet', ignoreInvalidPartitionPaths 'true') "
        f"PARTITIONED BY ({', '.join(HOUR_LEVELS)}) COMMENT :description LOCATION :path",
        args={"name": name, "description": description, "path": path},
    )


def _column_names(spark: SparkSession, name: str) -> list[str]:
    """Return column names from catalog metadata, since loading the table could trigger a file listing."""
    describe_rows = spark.sql(
        "DESCRIBE TABLE IDENTIFIER(:name)", args={"name": name}
    ).collect()
    return [row.col_name for row in takewhile(lambda row: row.data_type, describe_rows)]


def _add_new_columns(spark: SparkSession, name: str, schema: StructType) -> None:
    existing_columns = _column_names(spark, name)
    new_columns = StructType(
        [field for field in schema if field.name not in existing_columns]
    )
    if new_columns.fields:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_columns.toDDL()})",
            args={"name": name},
        )


def _last_crawl(spark: SparkSession, name: str, path: str) -> CrawlState | None:
    if not spark.catalog.tableExists(name):
        return None
    table = spark.catalog.getTable(name)
    if (table.tableType, table.description) != ("EXTERNAL", _describe_source(path)):
        raise ValueError(
            f"The table {name} exists and is not the lake table at {path}."
        )
    properties = dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", args={"name": name}).collect()
    )
    return CrawlState(*(int(properties.get(field, 0)) for field in CrawlState._fields))


def _detect_listing_changes(
    spark: SparkSession, path: str, previous: CrawlState
) -> tuple[CrawlState, bool]:
    """Return the current crawl state and whether the file count up to the previous high-water mark has changed."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(escape_glob(path))
    )
    file_path = F.col("path")
    mtime = F.unix_micros("modificationTime")
    is_parquet = file_path.endswith(".parquet")
    in_partition = file_path.rlike(HOURLY_FILE_REGEX)
    max_mtime, file_count, old_count, non_parquet, misplaced = files_df.agg(
        F.max(F.when(is_parquet, mtime)),
        F.count_if(is_parquet),
        F.count_if(is_parquet & (mtime <= previous.newest_crawled_file)),
        F.min(F.when(in_partition & ~is_parquet, file_path)),
        F.min(
            F.when(~in_partition & file_path.contains(f"/{HOUR_LEVELS[0]}="), file_path)
        ),
    ).first()
    if non_parquet and misplaced:
        logger.warning(
            "SQL fails on %s for as long as %s lies outside the hourly folders.",
            non_parquet,
            misplaced,
        )
    return (
        CrawlState(
            max_mtime or 0, file_count, int(bool(non_parquet) and not misplaced)
        ),
        old_count != previous.crawled_files,
    )


def _is_hourly(spark: SparkSession, name: str) -> bool:
    return tuple(_column_names(spark, name)[-len(HOUR_LEVELS) :]) == HOUR_LEVELS


def _update_columns(
    spark: SparkSession,
    name: str,
    path: str,
    previous: CrawlState,
    old_files_changed: bool,
) -> None:
    """Add new columns, reading only files modified after the previous high-water mark or located in new partitions.

    A table without catalog-managed partitions has no partition list, so it is fully rescanned if older files changed.
    """
    needs_full_scan = previous.filters_file_names and old_files_changed
    modified_after = (
        EPOCH if needs_full_scan else EPOCH + previous.newest_crawled_file * MICROSECOND
    )
    with suppress(NoDataError):
        recent_df = parquet_scan_recursive(
            spark, path, modifiedAfter=modified_after.isoformat(), timeZone="UTC"
        )
        _add_new_columns(spark, name, recent_df.schema)
    if not previous.filters_file_names and _is_hourly(spark, name):
        root = Folder(spark, path)
        partitions_df = spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", args={"name": name}
        )
        registered = {
            re.sub("=0*", "=", row.partition) for row in partitions_df.collect()
        }
        new_dirs = (
            subdir
            for subdir in root.find(HOUR_FOLDER_GLOB)
            if re.sub("=0*", "=", subdir) not in registered
        )
        if paths := [
            escape_glob(root.path_of(subdir))
            for subdir in new_dirs
            if root.parquet_sizes(subdir)
        ]:
            _add_new_columns(
                spark,
                name,
                spark.read.options(mergeSchema="true", **TREE_OPTIONS)
                .parquet(*paths)
                .schema,
            )


def register_lake_table(spark: SparkSession, name: str, path: str) -> None:
    """Register a directory as an external table, or update the existing table with new partitions and columns.

    The schema is inferred from the files, and hourly directory levels become integer partition columns that enable
    partition pruning. No data is rewritten. An unrelated table with the same name is never modified.

    If a crawl finds a non-Parquet file in an hourly partition, the table is re-registered to read only ``*.parquet``.
    Until such files are removed, the first query in each session lists all of the table's directories. This requires
    that no files exist at intermediate partition levels; otherwise the crawl logs a warning and queries on the
    affected partitions fail.
    """
    # The catalog would resolve a relative path against its warehouse directory.
    path = Folder(spark, path).full_path()
    previous = _last_crawl(spark, name, path)
    if not Folder(spark, path).exists():
        raise NoDataError(f"There is no folder {path}")
    current, old_files_changed = _detect_listing_changes(
        spark, path, previous or CrawlState()
    )
    if previous is None:
        _create_table(
            spark, name, path, parquet_scan_recursive(spark, path).schema, current
        )
    else:
        _update_columns(spark, name, path, previous, old_files_changed)
        if current.filters_file_names != previous.filters_file_names and _is_hourly(
            spark, name
        ):
            schema = spark.table(name).schema
            # The table is external, so this drops only its catalog entry.
            spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
            _create_table(spark, name, path, schema, current)
    if not current.filters_file_names and _is_hourly(spark, name):
        spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args={"name": name})
    properties_sql = ", ".join(
        f"{field} = {value}" for field, value in current._asdict().items()
    )
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ({properties_sql})",
        args={"name": name},
    )
    spark.catalog.refreshTable(name)


def crawl_lake(
    spark: SparkSession, lake_root: str, database: str = "default"
) -> list[str]:
    """Register each top-level lake directory that contains data, and return the qualified table names.

    Rerun the crawl to make new hourly partitions visible.
    """
    lake = Folder(spark, lake_root)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
    )

    def register_table(subdir: str) -> str | None:
        name = f"{database}.{to_sql_identifier(subdir)}"
        try:
            register_lake_table(spark, name, lake.path_of(subdir))
        except NoDataError:
            logger.warning(
                "The folder %s holds no data and is not registered.",
                lake.path_of(subdir),
            )
            return None
        return name

    with ThreadPoolExecutor(PARALLEL_TABLES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(register_table), subdir)
            for subdir in lake.subfolders()
        ]
    return [name for future in futures if (name := future.result())]
