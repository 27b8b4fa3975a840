"""Recursively load all ``*.parquet`` files under a directory as one table, regardless of their writer."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyarrow.parquet import ParquetFile
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.operators.reshape import union_by_name
from signalmill.session import materialize
from signalmill.sources.storage import Folder, escape_glob

logger = logging.getLogger(__name__)

# Recursive lookup disables partition discovery, so directories such as year=2024 do not become columns.
TREE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
POSITION = ("_file", "_row")
FILES_PER_INSPECTION_TASK = 64
FILE_INSPECTION_SCHEMA = "path STRING, layout STRING, problem STRING"
# Directories this library and Spark use for uncommitted or superseded data. All others are read, regardless of prefix.
WORK_FOLDERS = {
    "_counted_files",
    "_receipts",
    "_redrives",
    "_rewrites",
    "_spark_metadata",
    "_temporary",
    "_writes",
}


class NoDataError(ValueError):
    """Raised when a table has no readable Parquet files."""


class UnreadableFileError(OSError):
    """Raised when a table contains a corrupt file and ``skip_unreadable`` is not set."""


@dataclass(frozen=True)
class LoadedTable:
    """A table's readable rows with their ``POSITION`` columns, and ``(path, problem)`` for each skipped file."""

    positioned_rows: DataFrame
    skipped: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The rows without the ``POSITION`` metadata columns."""
        return self.positioned_rows.drop(*POSITION)


def _tree_paths(spark: SparkSession, root: str) -> list[str]:
    """Return scan paths for all data under ``root``. Spark skips directories like ``_old`` unless passed explicitly."""
    root_dir = Folder(spark, root)
    paths = [escape_glob(root)]
    for subdir in root_dir.underscored_folders():
        if subdir.rpartition("/")[2] not in WORK_FOLDERS:
            paths += _tree_paths(spark, root_dir.path_of(subdir))
    return paths


def list_parquet_files(spark: SparkSession, root: str) -> DataFrame:
    """Return ``(path, length, modificationTime)`` for each non-empty Parquet file under ``root``."""
    return (
        spark.read.format("binaryFile")
        .options(**TREE_OPTIONS)
        .load(escape_glob(root))
        .drop("content")
    )


def inspect_files(
    spark: SparkSession, root: str, read_pages: bool = False
) -> DataFrame:
    """Inspect each Parquet file on the executors and report its schema (``layout``) or read error (``problem``).

    Only footers are read unless ``read_pages`` is set, which also detects corrupt data pages. If PyArrow cannot access
    the file system (unsupported scheme or missing credentials), Spark fetches each file in full, up to its 2 GB limit.
    """

    def resolve_uri(path: str) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            quote(path, safe="%/:@=").replace("s3a://", "s3://", 1)
        )

    def can_pyarrow_access_root() -> bool:
        try:
            fs, fs_path = resolve_uri(
                Folder(spark, root).full_path().replace("%", "%25")
            )
            return fs.get_file_info(fs_path).type != FileType.NotFound
        except (pa.ArrowException, OSError):
            return False

    def open_file(path: str, content: bytes | None) -> pa.NativeFile:
        if content is not None:
            return pa.BufferReader(content)
        fs, fs_path = resolve_uri(path)
        return fs.open_input_file(fs_path)

    def inspect(
        path: str, content: bytes | None = None, is_retry: bool = False
    ) -> tuple[str, str | None, str | None]:
        # An unreachable file system must fail the load rather than be reported as a corrupt file.
        with open_file(path, content) as source:
            try:
                parquet_file = ParquetFile(source, page_checksum_verification=True)
                for batch in (
                    parquet_file.iter_batches(use_threads=False) if read_pages else ()
                ):
                    batch.validate()
                return (
                    path,
                    repr(
                        [
                            (field.name, str(field.type))
                            for field in parquet_file.schema_arrow
                        ]
                    ),
                    None,
                )
            except (pa.ArrowInvalid, OSError) as error:
                # Transient storage failures raise the same errors as corruption, so retry once.
                return (
                    (path, None, str(error))
                    if is_retry
                    else inspect(path, content, is_retry=True)
                )

    def inspect_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                starmap(inspect, batch.itertuples(index=False)),
                columns=["path", "layout", "problem"],
            )

    binary_df = (
        spark.read.format("binaryFile")
        .options(**TREE_OPTIONS)
        .load(_tree_paths(spark, root))
    )
    # inputFiles() includes empty files, which the binaryFile scan omits.
    paths = binary_df._jdf.inputFiles()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, len(paths) // FILES_PER_INSPECTION_TASK
    )
    # Build the Dataset in the JVM so paths from Spark's file index do not pass through the Python driver.
    path_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
    paths_ds = spark._jsparkSession.createDataset(
        path_seq, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    paths_df = DataFrame(paths_ds.toDF(), spark).toDF("path")
    if can_pyarrow_access_root():
        return paths_df.repartition(num_partitions).mapInPandas(
            inspect_batches, FILE_INSPECTION_SCHEMA
        )
    results_df = binary_df.select("_metadata.file_path", "content").mapInPandas(
        inspect_batches, FILE_INSPECTION_SCHEMA
    )
    # Normalize the join key: URIs without a host have one slash in scan metadata but three in the file index.
    paths_df = paths_df.withColumn(
        "path", F.replace("path", F.lit(":///"), F.lit(":/"))
    )
    error_message = F.coalesce(
        "problem", F.when(F.isnull("layout"), "The file is empty.")
    )
    return results_df.join(paths_df, "path", "full").withColumn(
        "problem", error_message
    )


def with_position(scan: DataFrame) -> DataFrame:
    """Add the ``POSITION`` columns (source file path and row index within the file) to a direct file scan."""
    return scan.withColumns(
        dict(
            zip(POSITION, [F.col("_metadata.file_path"), F.col("_metadata.row_index")])
        )
    )


def _group_paths_by_schema(files_df: DataFrame) -> list[list[str]]:
    """Group scan paths by schema.

    A directory whose files are all readable and share a schema becomes one glob; other files are listed individually.
    """
    files_df = files_df.withColumn("folder", F.regexp_extract("path", "(.*)/", 1))
    is_uniform = (F.count("problem") == 0) & (F.min("layout") == F.max("layout"))
    sources_df = (
        files_df.join(
            files_df.groupBy("folder").agg(is_uniform.alias("is_uniform")), "folder"
        )
        .filter(F.isnull("problem"))
        .select(
            F.when(F.col("is_uniform"), F.col("folder")).otherwise(F.col("path")),
            "is_uniform",
            "layout",
        )
    )
    paths_by_schema = {}
    for path, is_dir, schema in sorted(sources_df.distinct().collect()):
        paths_by_schema.setdefault(schema, []).append(
            escape_glob(unquote(path)) + ("/[^_.]*.parquet" if is_dir else "")
        )
    return list(paths_by_schema.values())


def load_parquet_tree(
    spark: SparkSession, root: str, skip_unreadable: bool = False
) -> LoadedTable:
    """Load Parquet files whose column names and types differ because of schema drift.

    Files with the same schema share a scan. Scans are unioned by column name, filling missing columns with null and
    widening conflicting numeric types. A corrupt file fails the load unless ``skip_unreadable`` is set, in which case
    the entire file is logged and skipped. That option costs an extra read of the table.
    """
    if not Folder(spark, root).exists():
        raise NoDataError(f"There is no folder {root}")
    files_df = materialize(inspect_files(spark, root, read_pages=skip_unreadable))
    corrupt_df = files_df.drop("layout").dropna()
    for path, error_message in corrupt_df.orderBy("path").toLocalIterator():
        if not skip_unreadable:
            raise UnreadableFileError(f"Cannot read {path}: {error_message}")
        logger.warning("Skipping %s: %s", path, error_message)
    scans = [
        spark.read.options(**TREE_OPTIONS).parquet(*paths)
        for paths in _group_paths_by_schema(files_df)
    ]
    if not scans:
        raise NoDataError(f"No readable Parquet file under {root}")
    return LoadedTable(union_by_name(*map(with_position, scans)), corrupt_df)


def parquet_scan_recursive(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Read Parquet files in a single scan with schema merging. Shared columns must have matching types.

    Use :func:`load_parquet_tree` if files may be corrupt or have conflicting types.
    """
    try:
        return spark.read.options(
            mergeSchema="true", **TREE_OPTIONS, **options
        ).parquet(*_tree_paths(spark, root))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise NoDataError(f"No Parquet file under {root}") from None
        raise
