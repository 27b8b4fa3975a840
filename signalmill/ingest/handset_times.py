"""Normalization of non-standard handset timestamps, whose records event-time reports would otherwise drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.times import MAX_CLOCK_SKEW, DAY, event_time, to_utc_ntz


def _parse_with_pattern(text: Column, pattern: str, replacement: str) -> Column:
    anchored_pattern = rf"\A{pattern}\z"
    return F.when(
        text.rlike(anchored_pattern),
        event_time(F.regexp_replace(text, anchored_pattern, replacement)),
    )


def _resolve_time_of_day(time_of_day: Column) -> Column:
    """Return the latest timestamp with this time of day at or before ``arrived_at`` plus the allowed clock skew."""
    upper_bound = F.col("arrived_at") + F.lit(MAX_CLOCK_SKEW)
    same_day = event_time(
        F.concat(upper_bound.cast("date").cast("string"), F.lit(" "), time_of_day)
    )
    return F.when(same_day > upper_bound, same_day - F.lit(DAY)).otherwise(same_day)


def _parsed_time_struct(time_format: str, timestamp: Column) -> Column:
    return F.struct(
        F.lit(time_format).alias("format"), timestamp.cast("string").alias("text")
    )


def normalize_timestamps(records: DataFrame) -> DataFrame:
    """Normalize ``timestamp`` to ``yyyy-MM-dd HH:mm:ss`` where it can be parsed, and add the detected ``time_format``.

    Unparseable values are left unchanged, with the format ``unreadable``. Supports batch and streaming DataFrames.
    """
    text = F.col("timestamp")
    parsed_by_format = {
        "iso": _parse_with_pattern(text, "(.{10})T(.{8})Z", "$1 $2"),
        "day_first": _parse_with_pattern(
            text, "(..)/(..)/(....) (..:..)", "$3-$2-$1 $4:00"
        ),
        "epoch": F.when(
            text.rlike(r"\A[0-9]{10}\z"),
            to_utc_ntz(F.timestamp_seconds(text.try_cast("long"))),
        ),
        "time_of_day": _resolve_time_of_day(text),
    }
    first_match = F.when(
        event_time(text).isNotNull(), _parsed_time_struct("standard", text)
    )
    for time_format, timestamp in parsed_by_format.items():
        first_match = first_match.when(
            timestamp.isNotNull(), _parsed_time_struct(time_format, timestamp)
        )
    return (
        records.withColumn(
            "_read", first_match.otherwise(_parsed_time_struct("unreadable", text))
        )
        .withColumns(
            {"timestamp": F.col("_read.text"), "time_format": F.col("_read.format")}
        )
        .drop("_read")
    )
