"""Completeness and consistency checks for the lake tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalmill.functions.times import HOUR, tumbling_window_start
from signalmill.operators.reshape import union_by_name
from signalmill.schemas import OPERATOR_TABLE, OPERATOR_TABLE_SCHEMA, STATUS_TABLE
from signalmill.sources.hourly import read_hourly
from signalmill.sources.tables import empty_table

DAILY_COVERAGE = """
SELECT :label AS table_name, year, month, day, count(DISTINCT hour) AS hours, count(*) AS row_count,
    count(DISTINCT postal_code) AS postal_codes
FROM IDENTIFIER(:name)
GROUP BY year, month, day
"""
DAILY_COVERAGE_SCHEMA = "table_name STRING, year INT, month INT, day INT, hours BIGINT, row_count BIGINT, postal_codes BIGINT"


def find_partial_batches(operator_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Find batches, identified by ``written_at``, that have rows in only one of the two KPI tables."""

    def count_rows_per_file(df: DataFrame, in_status_table: bool) -> DataFrame:
        return (
            df.groupBy("written_at", "object_id")
            .count()
            .withColumn("in_status", F.lit(in_status_table))
        )

    only_status = F.bool_and("in_status")
    only_operator = ~F.bool_or("in_status")
    return (
        count_rows_per_file(operator_df, False)
        .unionByName(count_rows_per_file(status_df, True))
        .groupBy("written_at")
        .agg(
            F.when(only_status, OPERATOR_TABLE)
            .when(only_operator, STATUS_TABLE)
            .alias("missing_table"),
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("stored_files"),
        )
        .dropna(subset="missing_table")
    )


def find_missing_hours(operator_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Find gaps of whole hours between each table's first and last batch, returned as backfill ranges."""
    tables = {OPERATOR_TABLE: operator_df, STATUS_TABLE: status_df}
    hour = tumbling_window_start(F.col("written_at"), HOUR).alias("until")
    hours_df = union_by_name(
        *(
            df.select(F.lit(name).alias("table_name"), hour)
            for name, df in tables.items()
        )
    )
    since = F.lag("until").over(
        Window.partitionBy("table_name").orderBy("until")
    ) + F.lit(HOUR)
    return (
        hours_df.distinct()
        .select("table_name", since.alias("since"), "until")
        .filter("since < until")
    )


def summarize_status_counts(status_df: DataFrame) -> DataFrame:
    """Count the ``stored_rows`` and the records they represent per postal code and status."""
    return status_df.groupBy("postal_code", "status").agg(
        F.count("*").alias("stored_rows"), F.sum("status_count").alias("status_count")
    )


def compute_partition_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Compute control totals per hourly partition of the operator table. File rewrites must preserve them."""
    return (
        read_hourly(spark, path, OPERATOR_TABLE_SCHEMA)
        .groupBy("folder_hour")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("written_at").alias("batches"),
            F.count("avg_precision").alias("with_precision"),
            F.sum("avg_signal_strength").alias("signal_total"),
        )
    )


def compute_daily_coverage(
    spark: SparkSession, table_names: Sequence[str]
) -> DataFrame:
    """Compute the daily coverage of lake tables registered in the catalog.

    Fewer than 24 ``hours`` indicates job downtime or stale partition metadata.
    """
    daily_dfs = (
        spark.sql(DAILY_COVERAGE, args={"name": name, "label": name.split(".")[-1]})
        for name in table_names
    )
    return union_by_name(empty_table(spark, DAILY_COVERAGE_SCHEMA), *daily_dfs)
