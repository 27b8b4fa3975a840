"""Feed health metrics: arrival latency and message key skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    event_time,
    tumbling_window_start,
)

# Inclusive upper bound of each delay bucket.
DELAY_BUCKETS = {
    "within_30s": 30 * SECOND,
    "within_5m": 5 * MINUTE,
    "within_1h": HOUR,
    "within_1d": DAY,
}


def arrival_delays(measurements_df: DataFrame) -> DataFrame:
    """Count rows per carrier, bucketed by the delay between event time and arrival time.

    ``other_hour`` counts rows whose arrival time and event time fall in different hourly partitions.
    """
    measured_at = F.col("event_time")
    arrived_at = F.col("arrived_at")
    bucket = F.when(measured_at.isNull(), "unknown").when(
        arrived_at < measured_at, "early"
    )
    for name, max_delay in DELAY_BUCKETS.items():
        bucket = bucket.when(arrived_at - measured_at <= F.lit(max_delay), name)
    return (
        measurements_df.withColumn("event_time", event_time(F.col("timestamp")))
        .groupBy("operator", bucket.otherwise("later").alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(
                tumbling_window_start(measured_at, HOUR)
                != tumbling_window_start(arrived_at, HOUR)
            ).alias("other_hour"),
        )
        .withColumn(
            "share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy("operator")),
        )
    )


def key_load(messages_df: DataFrame) -> DataFrame:
    """Compute message count, payload bytes, peak messages per second and traffic share per hour and message key."""
    per_second_df = messages_df.groupBy(
        tumbling_window_start(F.col("arrived_at"), SECOND).alias("second"),
        "message_key",
    ).agg(
        F.count("*").alias("in_second"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
    )
    return (
        per_second_df.groupBy(
            tumbling_window_start(F.col("second"), HOUR).alias("hour_start"),
            "message_key",
        )
        .agg(
            F.sum("in_second").alias("messages"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.max("in_second").alias("peak_per_second"),
        )
        .withColumn(
            "share",
            F.col("messages")
            / F.sum("messages").over(Window.partitionBy("hour_start")),
        )
    )
