"""Reports built from an object store listing with ``(path, size_bytes, modified_at, storage_class)`` per file."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalmill.functions.times import event_time, to_utc_ntz
from signalmill.operators.ordered import preview
from signalmill.operators.reshape import union_by_name
from signalmill.session import materialize
from signalmill.sources.hourly import HOUR_FOLDER_REGEX
from signalmill.sources.storage import Folder, escape_glob

# Key prefix of the lake tables in the object store.
LAKE_PREFIX = "processed-data/"


def list_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """List a lake's files directly, for object stores without an inventory report. Paths are relative to the root.

    Spark skips hidden and empty files and does not expose storage classes.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(escape_glob(lake_root))
    )
    root_path = Folder(spark, lake_root).full_path()
    return files_df.select(
        F.substr("path", F.lit(len(root_path) + 2)).alias("path"),
        F.col("length").alias("size_bytes"),
        to_utc_ntz(F.col("modificationTime")).alias("modified_at"),
        F.lit(None).cast("string").alias("storage_class"),
    )


def _filter_table_files(objects_df: DataFrame, prefix: str) -> DataFrame:
    """Keep the files under a table folder, adding ``table_name`` and the table-relative ``inner_path``."""
    path_parts = F.split(F.substr("path", F.lit(len(prefix) + 1)), "/", 2)
    return (
        objects_df.filter(F.col("path").startswith(prefix))
        .withColumns(
            {"table_name": F.get(path_parts, 0), "inner_path": F.get(path_parts, 1)}
        )
        .filter(F.isnotnull("inner_path") & (F.col("table_name") != ""))
    )


def _is_data_file() -> Column:
    return F.col("path").endswith(".parquet")


def build_table_inventory(
    objects_df: DataFrame, prefix: str = LAKE_PREFIX
) -> DataFrame:
    """Summarize the count, size and freshness of the Parquet files in each table under the prefix."""
    is_data = _is_data_file()
    return (
        _filter_table_files(objects_df, prefix)
        .groupBy("table_name")
        .agg(
            F.count_if(is_data).alias("data_files"),
            F.sum(F.when(is_data, F.col("size_bytes")).otherwise(0)).alias(
                "data_bytes"
            ),
            F.max(F.when(is_data, F.col("modified_at"))).alias("last_modified"),
            F.count_if(~is_data).alias("other_files"),
        )
    )


def build_hourly_partition_index(
    objects_df: DataFrame, prefix: str = LAKE_PREFIX
) -> DataFrame:
    """Summarize Parquet files per table and hourly partition. Misplaced files get a null ``folder_hour``."""
    year, month, day, hour = (
        F.regexp_extract("inner_path", rf"\A{HOUR_FOLDER_REGEX}/", group_index)
        for group_index in (1, 2, 3, 4)
    )
    folder_hour = event_time(
        F.format_string("%s-%s-%s %s:00:00", year, month, day, hour)
    )
    return (
        _filter_table_files(objects_df, prefix)
        .filter(_is_data_file())
        .groupBy("table_name", folder_hour.alias("folder_hour"))
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        )
    )


def summarize_storage_by_age(
    objects_df: DataFrame, prefix: str = LAKE_PREFIX
) -> DataFrame:
    """Sum bytes per table, storage class and age in days, relative to the listing's most recently modified file.

    ``bytes_this_old`` is the cumulative size that a lifecycle rule set at that age would affect.
    """
    latest_date = objects_df.agg(F.to_date(F.max("modified_at"))).scalar()
    age_window = Window.partitionBy("table_name", "storage_class").orderBy(
        F.desc("age_days")
    )
    return (
        _filter_table_files(objects_df, prefix)
        .withColumn("age_days", F.datediff(latest_date, F.to_date("modified_at")))
        .groupBy("table_name", "storage_class", "age_days")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("total_bytes"))
        .withColumn("bytes_this_old", F.sum("total_bytes").over(age_window))
    )


def preview_head_and_tail(
    df: DataFrame, objects_df: DataFrame, n: int = 5
) -> DataFrame:
    """Return the first and last ``n`` rows of a stored table in file listing order.

    These rows must be in the first and last ``n`` non-empty files, so only those files are joined to the table.
    """
    files_df = materialize(
        objects_df.select("path", "object_id").join(
            df.select("object_id").distinct(), "object_id"
        )
    )

    def build_preview(label: str, from_end: bool) -> DataFrame:
        boundary_files_df = files_df.orderBy(
            "path", "object_id", ascending=not from_end
        ).limit(n)
        candidates_df = df.join(F.broadcast(boundary_files_df), "object_id")
        preview_df = preview(
            candidates_df, ["path", "object_id", "row_no"], n, from_end
        )
        return preview_df.select(F.lit(label).alias("side"), "place", *df.columns)

    return union_by_name(
        build_preview("head", from_end=False), build_preview("tail", from_end=True)
    )
