"""KPI trends over time.

Rows are aggregated by day or hour before any window function, so window size is bounded by the time range.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from signalmill.functions.numbers import exceeds_threshold
from signalmill.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    epoch_micros,
    event_time,
    tumbling_window_start,
)
from signalmill.operators.kpis import is_down, measure_sums, with_means


def _with_known_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", event_time(F.col("timestamp"))).dropna(
        subset="event_time"
    )


def _mean_signal(window: WindowSpec) -> Column:
    """Return the count-weighted mean signal over a window frame, or null if the frame is empty."""
    return F.sum("signal_sum").over(window) / F.sum("n").over(window)


def daily_trend(clean_df: DataFrame) -> DataFrame:
    """Compute the mean signal per carrier and event date, with one- and seven-day lags and a seven-day rolling mean.

    The window frames range over calendar days, so a missing day leaves a gap instead of shifting the comparison.
    """
    daily_df = measure_sums(
        _with_known_event_time(clean_df),
        ["operator", F.to_date("event_time").alias("day")],
    )
    operator_window = Window.partitionBy("operator").orderBy(F.unix_date("day"))
    return with_means(daily_df).select(
        "operator",
        "day",
        "n",
        "avg_signal_strength",
        _mean_signal(operator_window.rangeBetween(-1, -1)).alias("day_before_signal"),
        _mean_signal(operator_window.rangeBetween(-7, -7)).alias("week_before_signal"),
        _mean_signal(operator_window.rangeBetween(-6, 0)).alias("seven_day_signal"),
    )


def weekly_profile(clean_df: DataFrame) -> DataFrame:
    """Compute load, mean signal and outage rate per network generation and event weekday (1 is Monday) and hour."""
    return (
        _with_known_event_time(clean_df)
        .groupBy(
            "network",
            (F.weekday("event_time") + 1).alias("weekday"),
            F.hour("event_time").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg("signal").alias("avg_signal_strength"),
            F.avg(is_down().cast("int")).alias("down_share"),
        )
        .withColumn(
            "load_share", F.col("n") / F.sum("n").over(Window.partitionBy("network"))
        )
    )


def signal_drops(
    clean_df: DataFrame,
    threshold: float = 5,
    min_rows: int = 3,
    min_baseline_rows: int = 20,
) -> DataFrame:
    """Find arrival hours where a carrier's mean signal is more than ``threshold`` below its prior 24-hour mean."""
    hourly_df = measure_sums(
        clean_df,
        [
            "operator",
            tumbling_window_start(F.col("arrived_at"), HOUR).alias("hour_start"),
        ],
    )
    operator_window = Window.partitionBy("operator").orderBy(
        epoch_micros(F.col("hour_start"))
    )
    baseline_window = operator_window.rangeBetween(-(DAY // MICROSECOND), -1)
    return (
        with_means(hourly_df)
        .select(
            "operator",
            "hour_start",
            "n",
            "avg_signal_strength",
            F.sum("n").over(baseline_window).alias("baseline_n"),
            _mean_signal(baseline_window).alias("baseline_signal"),
        )
        .filter((F.col("n") >= min_rows) & (F.col("baseline_n") >= min_baseline_rows))
        .filter(
            exceeds_threshold(
                F.col("baseline_signal") - F.col("avg_signal_strength"), threshold
            )
        )
    )
