"""Helpers for reshaping DataFrames with unions and unpivots."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def column_named(name: str) -> Column:
    """Return a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates, filling missing columns with null and widening numeric types."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cells(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """Unpivot columns into ``(column_name, value)`` rows, so that a single scan can profile many columns."""
    pairs = (
        F.struct(
            F.lit(name).alias("column_name"),
            column_named(name).cast(value_type).alias("value"),
        )
        for name in columns
    )
    return df.select(F.inline(F.array(*pairs)))


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute named aggregates for each column in a single scan, returning one row per ``column_name``."""
    column_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            *(agg.alias(key) for key, agg in build_aggs(name).items())
        )
        for name in columns
    )
    return df.agg(F.array(*column_structs).alias("columns")).select(F.inline("columns"))


def names_to_dataframe(
    spark: SparkSession, names: Sequence[str], column: str
) -> DataFrame:
    """Create a single-column DataFrame from a short list of names."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(column)
    )


def fill_missing_column_profiles(
    profile: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add zero-count rows for columns missing from a profile that has at most one row per ``column_name``."""
    names_df = names_to_dataframe(profile.sparkSession, columns, "column_name")
    return names_df.join(F.broadcast(profile), "column_name", "left").fillna(
        0, list(count_columns)
    )
