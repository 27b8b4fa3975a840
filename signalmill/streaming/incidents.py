"""Sessionize each postal code's ``down`` reports into incidents.

Spark's streaming session window emits a session only after it closes, but outages need to be visible while
they are ongoing. Open incidents are therefore kept in a separate state table that can be queried at any time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.functions.times import HOUR, MINUTE, event_time, tumbling_window_start
from signalmill.operators.kpis import is_down
from signalmill.streaming.job import StreamJob
from signalmill.streaming.windows import is_on_time

# One row per open incident and carrier, with incident-level time bounds and the latest arrival time processed.
OPEN_SCHEMA = (
    "postal_code STRING, operator STRING, first_report TIMESTAMP_NTZ, last_report TIMESTAMP_NTZ, reports BIGINT, "
    "as_of TIMESTAMP_NTZ"
)
INCIDENT_SCHEMA = "postal_code STRING, first_report TIMESTAMP_NTZ, last_report TIMESTAMP_NTZ, reports BIGINT, operators BIGINT"


def _aggregate_report_spans(reports: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate reports into one span per postal code, carrier and tumbling window.

    Each window has length ``gap``, so no incident boundary can fall within a span.
    """
    return (
        reports.groupBy(
            "postal_code",
            "operator",
            tumbling_window_start(F.col("measured_at"), gap).alias("slot"),
        )
        .agg(
            F.min("measured_at").alias("first_report"),
            F.max("measured_at").alias("last_report"),
            F.count("*").alias("reports"),
        )
        .drop("slot")
    )


def _merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge spans at most ``gap`` apart within each postal code, returning one row per incident and carrier."""
    ordered_window = Window.partitionBy("postal_code").orderBy("first_report")
    session_end = F.max("last_report").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    new_session_start = F.when(
        session_end.isNull() | (F.col("first_report") > session_end),
        F.col("first_report"),
    )
    incident_window = Window.partitionBy("postal_code", "first_report")
    return (
        spans.withColumn("opens", new_session_start)
        .withColumn("first_report", F.max("opens").over(ordered_window))
        .groupBy("postal_code", "operator", "first_report")
        .agg(
            F.max("last_report").alias("last_report"), F.sum("reports").alias("reports")
        )
        .withColumn("last_report", F.max("last_report").over(incident_window))
    )


def _summarize_incidents(carrier_incidents: DataFrame) -> DataFrame:
    return carrier_incidents.groupBy("postal_code", "first_report", "last_report").agg(
        F.sum("reports").alias("reports"), F.count("operator").alias("operators")
    )


def start_incidents(
    job: StreamJob,
    records: DataFrame,
    gap: timedelta = 30 * MINUTE,
    max_delay: timedelta = HOUR,
) -> StreamingQuery:
    """Track incidents: sessions of ``down`` reports at most ``gap`` apart in event time (the handset's clock).

    A report up to ``max_delay`` late can still extend an incident or merge two. Once that is no longer possible,
    the incident moves to the ``closed_incidents`` table. If batches arrive out of order, reports that might
    belong to a closed incident are written to the ``late`` table.
    """
    state_table = job.snapshots("open_incidents", OPEN_SCHEMA)

    def update_incidents(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.read(before=batch_id)
        previous_as_of = state_df.agg(F.max("as_of")).scalar()
        is_late = F.coalesce(
            F.col("measured_at") < previous_as_of - F.lit(max_delay), F.lit(False)
        )
        if not (late_df := batch_df.filter(is_late)).isEmpty():
            job.append(late_df, job.table_path("late"), batch_id)
        incidents = _merge_spans(
            _aggregate_report_spans(batch_df.filter(~is_late), gap).unionByName(
                state_df.drop("as_of")
            ),
            gap,
        )
        incidents = incidents.withColumn(
            "as_of",
            F.greatest(previous_as_of, batch_df.agg(F.max("arrived_at")).scalar()),
        )
        is_closed = F.col("last_report") < F.col("as_of") - F.lit(max_delay + gap)
        closed_df = _summarize_incidents(incidents.filter(is_closed)).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        job.append(closed_df, job.table_path("closed_incidents"), batch_id)
        state_table.write(incidents.filter(~is_closed), batch_id)

    reports = records.filter(
        is_down() & F.isnotnull("postal_code") & is_on_time(max_delay)
    ).select(
        "postal_code",
        "operator",
        "arrived_at",
        event_time(F.col("timestamp")).alias("measured_at"),
    )
    return job.for_each_batch(reports, update_incidents)


def read_incidents(job: StreamJob) -> DataFrame:
    """Return all open and closed incidents, with counts of reports and affected carriers."""
    state_table = job.snapshots("open_incidents", OPEN_SCHEMA)
    # Read both tables as of the same batch, so an incident that is being closed does not appear twice.
    next_batch_id = state_table.next_version()
    closed_df = job.read(
        "closed_incidents", f"{INCIDENT_SCHEMA}, batch_id BIGINT"
    ).filter(F.col("batch_id") < next_batch_id)
    return closed_df.drop("batch_id").unionByName(
        _summarize_incidents(state_table.read(before=next_batch_id))
    )
