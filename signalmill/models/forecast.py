"""Hourly volume forecasts per carrier, for stream capacity planning.

Carriers share roughly the same daily seasonality, which differs between weekdays and weekends. The seasonal profile
is therefore pooled across carriers to average out noise from small ones, then scaled by each carrier's volume share.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.times import (
    HOUR,
    in_range,
    tumbling_window_start,
    time_literal,
)
from signalmill.session import materialize

SATURDAY = 5


def _seasonal_hour_index() -> Column:
    """Return the hour of day as an index: 0-23 on weekdays, 24-47 on weekends."""
    is_weekend = (F.weekday("hour_start") >= SATURDAY).cast("int")
    return (F.hour("hour_start") + 24 * is_weekend).alias("kind")


def _explode_hours(first: Column, last: Column) -> Column:
    """Generate one row per hour from ``first`` to ``last``, inclusive."""
    return F.explode(F.sequence(first, last, F.lit(HOUR))).alias("hour_start")


def forecast_volume(
    measurements: DataFrame, start: datetime, hours: int = 72
) -> DataFrame:
    """Return hourly ``forecast_rows`` and ``actual_rows`` per carrier from ``start``, fitted on earlier rows only."""
    if start.minute or start.second or start.microsecond:
        raise ValueError("A forecast starts on the hour.")
    arrived_at = F.col("arrived_at")
    volumes = materialize(
        measurements.filter(
            F.isnotnull("operator") & in_range(arrived_at, None, start + hours * HOUR)
        )
        .groupBy(
            "operator", tumbling_window_start(arrived_at, HOUR).alias("hour_start")
        )
        .agg(F.count("*").alias("n"))
    )
    history = volumes.filter(F.col("hour_start") < time_literal(start))
    # Zero-fill hours with no arrivals.
    hour_spine = history.agg(
        _explode_hours(F.min("hour_start"), F.max("hour_start"))
    ).withColumn("n", F.lit(0))
    totals = (
        hour_spine.unionByName(history.drop("operator"))
        .groupBy("hour_start")
        .agg(F.sum("n").alias("n"))
    )
    seasonality = materialize(
        totals.groupBy(_seasonal_hour_index()).agg(
            F.sum("n").alias("rows"), F.count("*").alias("hours")
        )
    )
    total_rows, total_hours = (
        seasonality.agg(F.sum(name)).scalar() for name in ("rows", "hours")
    )

    forecast_hours = _explode_hours(
        time_literal(start), time_literal(start + (hours - 1) * HOUR)
    )
    hourly_total = F.coalesce(F.col("rows") / F.col("hours"), total_rows / total_hours)
    return (
        history.groupBy("operator")
        .agg(F.sum("n").alias("own_rows"))
        .select("*", forecast_hours)
        .withColumn("kind", _seasonal_hour_index())
        .join(F.broadcast(seasonality), "kind", "left")
        .join(volumes, ["operator", "hour_start"], "left")
        .select(
            "operator",
            "hour_start",
            F.coalesce("n", F.lit(0)).alias("actual_rows"),
            (hourly_total * F.col("own_rows") / total_rows).alias("forecast_rows"),
        )
    )
