"""Deduplicate redelivered messages before they inflate the KPIs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.functions.times import HOUR, tumbling_window_start
from signalmill.operators.joins import filter_by_batch_keys
from signalmill.operators.reshape import union_by_name
from signalmill.schemas import MESSAGE_SCHEMA
from signalmill.session import materialize
from signalmill.streaming.job import StreamJob

SEEN_DIGESTS_SCHEMA = "digest BINARY, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ"


def _aggregate_deliveries(deliveries: DataFrame, within: timedelta) -> DataFrame:
    """Aggregate by payload and tumbling window of length ``within``. All but a window's ``first`` are duplicates.

    Partial aggregation reduces a heavily repeated payload to one row per window before the shuffle.
    """
    first_delivery = F.min(F.struct("arrived_at", "message_id"))
    return deliveries.groupBy(
        "digest", tumbling_window_start(F.col("arrived_at"), within).alias("slot")
    ).agg(
        first_delivery.alias("first"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )


def _deduplicate_deliveries(
    digests: DataFrame, prior_state: DataFrame, within: timedelta
) -> DataFrame:
    """Return ``(arrived_at, message_id)`` of first deliveries whose payload was unseen in the preceding ``within``."""
    prior_times = prior_state.select(
        "digest", F.explode(F.array("first_seen", "last_seen")).alias("seen")
    )
    first_times = digests.select("digest", F.col("first_seen").alias("seen"), "first")
    last_times = digests.filter("last_seen > first_seen").select(
        "digest", F.col("last_seen").alias("seen")
    )
    timeline = union_by_name(
        *(
            df.withColumn("turn", F.lit(i))
            for i, df in enumerate([prior_times, first_times, last_times])
        )
    )
    gap = F.col("seen") - F.lag("seen").over(
        Window.partitionBy("digest").orderBy("seen", "turn")
    )
    is_first = F.isnotnull("first") & (
        F.isnull("pause") | (F.col("pause") > F.lit(within))
    )
    return timeline.withColumn("pause", gap).filter(is_first).select("first.*")


def start_resend_filter(
    job: StreamJob, messages: DataFrame, within: timedelta = HOUR
) -> StreamingQuery:
    """Append each message to the ``kept`` table, unless an identical payload arrived at most ``within`` earlier.

    Unlike with ``dropDuplicatesWithinWatermark``, a dropped duplicate extends that period. Each batch adds
    its payload digests to the state. A message is never treated as a duplicate of a later arrival, so
    out-of-order batches can let a duplicate through but cannot cause data loss.
    """

    def evict_expired(digests: DataFrame) -> DataFrame:
        return digests.filter(
            F.col("last_seen")
            >= digests.agg(F.max("last_seen")).scalar() - F.lit(within)
        )

    state = job.change_table("recent_payloads", SEEN_DIGESTS_SCHEMA, evict_expired)

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        digests = materialize(_aggregate_deliveries(batch_df, within))
        prior_state = filter_by_batch_keys(
            state.unmerged(before=batch_id), digests, ["digest"]
        )
        deduplicated = batch_df.join(
            _deduplicate_deliveries(digests, prior_state, within),
            ["arrived_at", "message_id"],
            "left_semi",
        )
        job.append(
            deduplicated.select(messages.columns), job.table_path("kept"), batch_id
        )
        state.write(digests.select(prior_state.columns), batch_id)

    return job.for_each_batch(
        messages.withColumn("digest", F.unhex(F.sha2("payload", 256))),
        deduplicate_batch,
    )


def read_kept_messages(job: StreamJob) -> DataFrame:
    """Read the deduplicated messages. The table is itself a folder topic, which other jobs can stream."""
    return job.read("kept", MESSAGE_SCHEMA)
