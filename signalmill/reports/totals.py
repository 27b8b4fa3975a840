"""KPIs at several aggregation levels, and under both the batch and streaming definitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import nan_to_null
from signalmill.functions.times import tumbling_window_start
from signalmill.operators.cleaning import is_clean
from signalmill.operators.kpis import (
    with_lowercase_operator,
    gps_precision,
    measure_sums,
    with_means,
)
from signalmill.schemas import BATCH_INTERVAL

DRILLDOWN_KEYS = ("operator", "network", "activity")


def compare_definitions(measurements_df: DataFrame) -> DataFrame:
    """Compute carrier KPIs under both the batch and streaming definitions from the same uncleaned rows."""
    signal = F.col("signal")
    precision = F.col("precision")
    is_valid = is_clean()
    return (
        with_lowercase_operator(measurements_df.dropna(subset="operator"))
        .groupBy("operator_lower")
        .agg(
            F.count("*").alias("batch_rows"),
            F.avg(nan_to_null(signal)).alias("batch_signal"),
            F.avg(nan_to_null(gps_precision())).alias("batch_gps_precision"),
            F.count_if(is_valid).alias("stream_rows"),
            F.avg(F.when(is_valid, signal)).alias("stream_signal"),
            F.avg(F.when(is_valid, precision)).alias("stream_precision"),
        )
    )


def compare_averaging(clean_df: DataFrame) -> DataFrame:
    """Compare each carrier's true means with the unweighted averages of its per-batch means.

    A lake table without counts supports only the latter, which underweights high-volume areas and hours. This
    report shows the resulting bias.
    """
    batch_start = tumbling_window_start(F.col("arrived_at"), BATCH_INTERVAL).alias(
        "batch"
    )
    return (
        with_means(measure_sums(clean_df, [batch_start, "operator", "postal_code"]))
        .groupBy("operator")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("stored_rows"),
            (F.sum("signal_sum") / F.sum("n")).alias("true_signal"),
            F.avg("avg_signal_strength").alias("mean_batch_signal"),
            (F.sum("precision_sum") / F.sum("n")).alias("true_precision"),
            F.avg("avg_precision").alias("mean_batch_precision"),
        )
    )


def drilldown(clean_df: DataFrame) -> DataFrame:
    """Compute a KPI cube over carrier, network and activity.

    ``level`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), distinguishing subtotals from nulls.
    Rows are pre-aggregated per postal code, so the cube expands groups rather than individual measurements.
    """
    preaggregated_df = clean_df.groupBy(*DRILLDOWN_KEYS, "postal_code").agg(
        F.count("*").alias("n"),
        F.sum("signal").alias("signal_sum"),
        F.count(gps_precision()).alias("fixes"),
        F.sum(gps_precision()).alias("precision_sum"),
    )
    cube_df = preaggregated_df.cube(*DRILLDOWN_KEYS).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n").alias("n"),
        (F.sum("signal_sum") / F.sum("n")).alias("avg_signal_strength"),
        F.try_divide(F.sum("precision_sum"), F.sum("fixes")).alias("avg_gps_precision"),
        F.count_distinct("postal_code").alias("postal_codes"),
    )
    return cube_df.select("level", *cube_df.drop("level").columns)
