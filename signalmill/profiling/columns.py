"""Exact column statistics. Each function scans the table once, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import to_number
from signalmill.operators.quantiles import QUARTILES, quartiles, value_histogram
from signalmill.operators.reshape import (
    aggregate_columns,
    cells,
    column_named,
    fill_missing_column_profiles,
)

# Bytes per value for fixed-width types. Other types are sized by their UTF-8 string representation.
TYPE_WIDTHS = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
    "bigint": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
}
BYTES_PER_MIB = 2**20


def table_overview(df: DataFrame) -> DataFrame:
    """Return a single row with the table's row and column counts, as ``rows`` and ``columns``."""
    return df.agg(F.count("*").alias("rows"), F.lit(len(df.columns)).alias("columns"))


def column_footprint(df: DataFrame) -> DataFrame:
    """Return each column's type, non-null count and logical size (independent of file layout and compression)."""
    dtypes = dict(df.dtypes)

    def build_aggregations(name: str) -> dict[str, Column]:
        column = column_named(name)
        if dtypes[name] in TYPE_WIDTHS:
            size_bytes = F.count(column) * TYPE_WIDTHS[dtypes[name]]
        else:
            size_bytes = F.coalesce(
                F.sum(F.octet_length(column.cast("string"))), F.lit(0)
            )
        return {
            "data_type": F.lit(dtypes[name]),
            "total_rows": F.count("*"),
            "total_columns": F.lit(len(dtypes)),
            "filled": F.count(column),
            "size_bytes": size_bytes,
        }

    sizes_df = aggregate_columns(df, df.columns, build_aggregations)
    return sizes_df.withColumn(
        "size_mib", F.round(F.col("size_bytes") / BYTES_PER_MIB, 2)
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct ``(column_name, value)`` pairs, including nulls."""
    return cells(df, columns, "string").distinct()


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``distinct_count``, counting null as a value."""
    counts_df = (
        distinct_values(df, columns)
        .groupBy("column_name")
        .agg(F.count("*").alias("distinct_count"))
    )
    return fill_missing_column_profiles(counts_df, columns, ["distinct_count"])


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize raw string columns. Min and max are lexicographic; mean and stddev cover numeric values only."""

    def build_aggregations(name: str) -> dict[str, Column]:
        raw_value = column_named(name)
        numeric_value = to_number(raw_value)
        return {
            "filled": F.count(raw_value),
            "mean": F.avg(numeric_value),
            "stddev": F.stddev_samp(numeric_value),
            "min_text": F.min(raw_value),
            "max_text": F.max(raw_value),
        }

    return aggregate_columns(df, columns, build_aggregations)


def describe_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of each column's finite values."""
    histogram_df = value_histogram(
        cells(df, columns, "double"), ["column_name"], "value"
    )
    value = F.col("value")
    weight = F.col("weight")
    n = F.col("n")
    # Shift by the median, which is within one standard deviation of the mean, to avoid catastrophic cancellation.
    deviation = value - F.col("median")
    sum_of_squares = (
        F.sum(weight * deviation * deviation) - F.pow(F.sum(weight * deviation), 2) / n
    )
    stats_df = quartiles(
        histogram_df,
        ["column_name"],
        (F.sum(weight * value) / n).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    return fill_missing_column_profiles(stats_df, columns, ["n"]).select(
        "column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def describe_categorical_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count and mode, breaking ties by the smallest value."""
    frequency = F.col("count")
    stats_df = (
        cells(df, columns, "string")
        .dropna(subset="value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("filled"),
            F.count("*").alias("unique_count"),
            F.min_by("value", F.struct(-frequency, "value")).alias("top_value"),
            F.max(frequency).alias("top_count"),
        )
    )
    return fill_missing_column_profiles(
        stats_df, columns, ["filled", "unique_count", "top_count"]
    )
