"""Carrier rankings and comparisons within postal codes.

Each report first aggregates the measurements to one row per carrier and postal code. A window partitioned by
postal code therefore holds at most one row per carrier, regardless of data skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.numbers import round_for_comparison, exceeds_threshold
from signalmill.operators.kpis import measure_sums, with_means
from signalmill.operators.ordered import top_k

# Minimum sample size per carrier and postal code for a meaningful comparison.
MIN_ROWS = 5
CARRIERS_PER_TILE = 256


def _operator_postal_means(clean_df: DataFrame) -> DataFrame:
    return with_means(measure_sums(clean_df, ["operator", "postal_code"]))


def best_operators(
    clean_df: DataFrame, k: int = 3, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Return the top ``k`` carriers by mean signal in each postal code, with the number of eligible carriers."""
    eligible_df = (
        _operator_postal_means(clean_df)
        .filter(F.col("n") >= min_rows)
        .withColumn("competitors", F.count("*").over(Window.partitionBy("postal_code")))
    )
    ranked_df = top_k(
        eligible_df,
        ["postal_code"],
        [round_for_comparison(F.col("avg_signal_strength")).desc(), "operator"],
        k,
    )
    return ranked_df.select(
        "postal_code", "place", "operator", "n", "avg_signal_strength", "competitors"
    )


def _sum_over_other_carriers(name: str) -> Column:
    """Sum a column over the postal code's other carriers. Subtracting from the total would fail on an extreme value."""
    window = Window.partitionBy("postal_code").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_sum, following_sum = (
        F.sum(name).over(window.orderBy(order("operator"))) for order in (F.asc, F.desc)
    )
    return F.zeroifnull(preceding_sum) + F.zeroifnull(following_sum)


def weak_spots(clean_df: DataFrame, k: int = 10, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return the ``k`` postal codes where each carrier's mean signal is furthest below its competitors' pooled mean."""
    shortfall = F.col("others_signal") - F.col("own_signal")
    underperforming_df = (
        _operator_postal_means(clean_df)
        .withColumnRenamed("avg_signal_strength", "own_signal")
        .withColumns(
            {
                "others_n": _sum_over_other_carriers("n"),
                "others_sum": _sum_over_other_carriers("signal_sum"),
            }
        )
        .filter((F.col("n") >= min_rows) & (F.col("others_n") >= min_rows))
        .withColumn("others_signal", F.try_divide("others_sum", "others_n"))
        .filter(exceeds_threshold(shortfall, 0))
    )
    ranked_df = top_k(
        underperforming_df,
        ["operator"],
        [round_for_comparison(shortfall).desc(), "postal_code"],
        k,
    )
    return ranked_df.select(
        "operator", "place", "postal_code", "n", "own_signal", "others_signal"
    )


def head_to_head(
    clean_df: DataFrame, min_rows: int = MIN_ROWS, tile_size: int = CARRIERS_PER_TILE
) -> DataFrame:
    """For each carrier pair with shared postal codes, count the codes where each has the stronger mean signal.

    The self-join compares carrier means, not raw measurements, and its output is partially aggregated in the
    same task. Postal codes with many carriers are split into tiles, and each tile pair is a separate join key.
    """
    postal_window = Window.partitionBy("postal_code")
    tiled_df = (
        _operator_postal_means(clean_df)
        .filter(F.col("n") >= min_rows)
        .select(
            "postal_code",
            "operator",
            round_for_comparison(F.col("avg_signal_strength")).alias("signal"),
            F.ceil(
                F.row_number().over(postal_window.orderBy("operator")) / tile_size
            ).alias("tile"),
            F.ceil(F.count("*").over(postal_window) / tile_size).alias("tiles"),
        )
    )
    left_df = tiled_df.withColumn(
        "tile_b", F.explode(F.sequence("tile", "tiles"))
    ).withColumnsRenamed(
        {"operator": "operator_a", "signal": "signal_a", "tile": "tile_a"}
    )
    right_df = tiled_df.withColumn(
        "tile_a", F.explode(F.sequence(F.lit(1), "tile"))
    ).withColumnsRenamed(
        {"operator": "operator_b", "signal": "signal_b", "tile": "tile_b"}
    )
    return (
        left_df.join(right_df, ["postal_code", "tile_a", "tile_b"])
        .filter(F.col("operator_a") < F.col("operator_b"))
        .groupBy("operator_a", "operator_b")
        .agg(
            F.count("*").alias("shared_codes"),
            F.count_if(F.col("signal_a") > F.col("signal_b")).alias("a_wins"),
            F.count_if(F.col("signal_a") < F.col("signal_b")).alias("b_wins"),
            F.count_if(F.col("signal_a") == F.col("signal_b")).alias("draws"),
        )
    )
