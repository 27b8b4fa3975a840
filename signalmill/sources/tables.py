"""Plain Parquet table I/O. A data directory holds one ``NAME.parquet`` file or directory per table."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalmill.sources.csv_logs import apply_null_tokens
from signalmill.sources.storage import Folder


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log rows, already split into fields, and replace null tokens with nulls."""
    return apply_null_tokens(read_table(spark, data_dir, "log_rows"))


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an incrementally written table, or return an empty DataFrame if it does not exist yet.

    Files that do not match ``*.parquet`` are ignored.
    """
    if Folder(spark, path).exists():
        return spark.read.schema(schema).parquet(path, pathGlobFilter="*.parquet")
    return empty_table(spark, schema)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_in_order(rows: DataFrame, path: str) -> DataFrame:
    """:func:`store` rows and restore their original order by partition ID, file sequence number and row index."""
    filename = F.col("_metadata.file_name")
    partition_id = F.regexp_extract(filename, "part-([0-9]+)", 1).cast("long")
    return store(rows, path).orderBy(
        partition_id, F.length(filename), filename, "_metadata.row_index"
    )


def store_all(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """:func:`store` each table under its name. Writes run concurrently so that small jobs share the cluster."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(store),
                df,
                f"{output_dir}/{name}",
            )
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}
