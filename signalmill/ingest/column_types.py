"""CSV schema inference based on all values rather than a sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.numbers import INTEGER_PATTERN, is_unconvertible
from signalmill.operators.reshape import aggregate_columns, column_named
from signalmill.schemas import NULL_TOKENS
from signalmill.sources.csv_logs import csv_scan

# Inferred types mapped to Spark types, ordered from narrowest to widest.
COLUMN_TYPES = {"integer": "bigint", "double": "double", "string": "string"}


def infer_column_types(df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the narrowest ``inferred_type`` that fits all values of each column, and its non-null count (``filled``).

    Use ``per=["file_id"]`` to find uploads that a reader with schema inference would load differently, for example
    with postal codes as numbers. An all-null column is inferred as ``string``.
    """
    value = F.col("value")
    integer_rank, double_rank, string_rank = range(len(COLUMN_TYPES))
    type_rank = F.when(value.rlike(INTEGER_PATTERN), integer_rank).when(
        is_unconvertible(value), string_rank
    )
    max_rank = F.coalesce(
        F.max(type_rank.when(value.isNotNull(), double_rank)), F.lit(string_rank)
    )
    return (
        df.unpivot(list(per), None, "column_name", "value")
        .groupBy(*per, "column_name")
        .agg(
            F.get(F.lit(list(COLUMN_TYPES)), max_rank).alias("inferred_type"),
            F.count(value).alias("filled"),
        )
    )


def cast_to_inferred_types(df: DataFrame, stray_share: float = 0) -> DataFrame:
    """Cast each column to its narrowest type, tolerating up to a ``stray_share`` fraction of non-numeric values.

    If ``stray_share`` is above zero, values that cannot be cast are kept in ``rescued``, a JSON object or null per row.
    """

    def build_count_exprs(name: str) -> dict[str, Column]:
        column = column_named(name)
        integer_count = F.count_if(column.rlike(INTEGER_PATTERN))
        return {
            "filled": F.count(column),
            "integers": integer_count,
            "strays": F.count_if(is_unconvertible(column)),
        }

    casts, invalid_values = {}, []
    for name, non_null_count, integer_count, invalid_count in aggregate_columns(
        df, df.columns, build_count_exprs
    ).collect():
        if (
            non_null_count > invalid_count
            and invalid_count <= stray_share * non_null_count
        ):
            column, inferred_type = column_named(name), (
                "integer"
                if integer_count + invalid_count == non_null_count
                else "double"
            )
            casts[name] = F.when(~is_unconvertible(column), column).cast(
                COLUMN_TYPES[inferred_type]
            )
            invalid_values.append(F.when(is_unconvertible(column), column).alias(name))
    rescued = (
        {"rescued": F.nullif(F.to_json(F.struct(*invalid_values)), F.lit("{}"))}
        if stray_share
        else {}
    )
    return df.withColumns(casts | rescued)


def csv_scan_inferred(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    stray_share: float = 0,
) -> DataFrame:
    """Read CSV logs with an inferred schema, for exploration. Postal codes may lose their leading zeros."""
    return cast_to_inferred_types(csv_scan(spark, path, null_tokens), stray_share)
