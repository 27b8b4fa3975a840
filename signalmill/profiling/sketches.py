"""Approximate statistics from bounded-size sketches. Every row is processed, but only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.numbers import is_finite
from signalmill.operators.quantiles import QUARTILES
from signalmill.operators.reshape import aggregate_columns, column_named

# 2**14 HyperLogLog registers take at most 16 KiB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {**QUARTILES, "p99": 0.99}


def _distinct_sketch(column: Column) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), HLL_LG_CONFIG_K
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``null_count`` and its ``distinct_estimate``, counting null as a value."""

    def build_aggregations(name: str) -> dict[str, Column]:
        column = column_named(name)
        null_count = F.count_if(column.isNull())
        distinct_estimate = F.hll_sketch_estimate(_distinct_sketch(column)) + F.least(
            null_count, F.lit(1)
        )
        return {"null_count": null_count, "distinct_estimate": distinct_estimate}

    return aggregate_columns(df, columns, build_aggregations)


def estimate_quantiles(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute approximate quantiles and the exact count, min and max of finite values per group and column."""
    value = F.col("value").cast("double")
    quantiles = F.percentile_approx(value, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        df.dropna(subset=group_col)
        .unpivot(group_col, list(columns), "column_name", "value")
        .filter(is_finite(value))
        .groupBy(group_col, "column_name")
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("min_value"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max(value).alias("max_value"),
        )
    )


def daily_reach_sketches(clean_df: DataFrame) -> DataFrame:
    """Return the row count and a storable HLL sketch of postal ``codes`` per carrier and arrival date."""
    return clean_df.groupBy("operator", F.to_date("arrived_at").alias("day")).agg(
        F.count("*").alias("n"), _distinct_sketch(F.col("postal_code")).alias("codes")
    )


def postal_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate each carrier's daily and trailing seven-day distinct postal code counts from daily sketches."""
    seven_day_window = (
        Window.partitionBy("operator").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return sketches_df.select(
        "operator",
        "day",
        "n",
        F.hll_sketch_estimate("codes").alias("day_codes"),
        F.hll_sketch_estimate(F.hll_union_agg("codes").over(seven_day_window)).alias(
            "week_codes"
        ),
    )
