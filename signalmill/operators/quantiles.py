"""Exact quartiles that, unlike Spark's ``percentile``, avoid collecting a group's values in a single task.

Quantile ``p`` of ``n`` sorted values is linearly interpolated at position ``1 + (n - 1) p`` (type 7 in Hyndman
and Fan, 1996), matching pandas and NumPy.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.numbers import is_finite
from signalmill.operators.ordered import (
    BLOCK,
    block_offsets,
    split_into_blocks,
    with_running_total,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each group's finite values as ``(keys, value, weight)``, range-partitioned into blocks.

    This is the only scan of the input, with partial aggregation before the shuffle. Rows with null keys are dropped.
    """
    counts = (
        df.dropna(subset=list(keys))
        .select(*keys, F.col(value_col).cast("double").alias("value"))
        .filter(is_finite(F.col("value")))
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("weight"))
    )
    return split_into_blocks(counts, keys, ["value"])


def _quantile_position(p: float) -> Column:
    """Return the 0-based position of quantile ``p`` in a group's sorted values."""
    return (F.col("group_weight") - 1) * p


def _block_overlaps_position(position: Column) -> Column:
    return (F.col("block_start") <= F.ceil(position)) & (
        F.floor(position) < F.col("block_end")
    )


def _interpolate_value_at(position: Column) -> Column:
    """Build an aggregate that uses running totals to interpolate the value at a possibly fractional position."""
    lower = F.max(F.when(F.col("weight_before") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("weight_before") <= F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _quartiles_and_blocks(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's quartiles and block IDs. Only blocks that contain a quartile are sorted."""
    group_window = Window.partitionBy(*keys)
    quartile_offsets = (
        block_offsets(histogram, keys, F.col("weight"))
        .withColumns(
            {
                "first_block": F.min(BLOCK).over(group_window),
                "last_block": F.max(BLOCK).over(group_window),
            }
        )
        .filter(
            reduce(
                or_,
                (
                    _block_overlaps_position(_quantile_position(p))
                    for p in QUARTILES.values()
                ),
            )
        )
    )
    return (
        with_running_total(
            histogram, keys, ["value"], F.col("weight"), quartile_offsets
        )
        .groupBy(*keys)
        .agg(
            F.max("group_weight").alias("n"),
            *(
                _interpolate_value_at(_quantile_position(p)).alias(name)
                for name, p in QUARTILES.items()
            ),
            F.sequence(F.min("first_block"), F.max("last_block")).alias("blocks"),
        )
    )


def quartiles(
    histogram: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the count ``n``, ``q1``, ``median`` and ``q3`` for each group of a :func:`value_histogram`.

    ``extra_aggs`` can reference those four columns plus ``value`` and ``weight``, as needed for box plot whiskers.
    They require a second pass over the histogram, joined per block.
    """
    quartiles_df = _quartiles_and_blocks(histogram, keys)
    if not extra_aggs:
        return quartiles_df.drop("blocks")
    block_quartiles = quartiles_df.select(
        *keys, "n", *QUARTILES, F.explode("blocks").alias(BLOCK)
    )
    return (
        histogram.join(block_quartiles, [*keys, BLOCK])
        .groupBy(*keys, "n", *QUARTILES)
        .agg(*extra_aggs)
    )
