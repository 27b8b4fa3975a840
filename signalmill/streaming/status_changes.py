"""Emit status change events for each (carrier, postal code) key.

Records are grouped into runs: consecutive records with the same key and status (gaps and islands). A change
marks the end of a run, and each key's open run is the only state needed between batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.operators.joins import lookup_join, filter_by_batch_keys
from signalmill.operators.ordered import BLOCK, split_into_blocks
from signalmill.session import materialize
from signalmill.streaming.job import StreamJob

KEY_COLUMNS = ("operator", "postal_code")
ORDER_COLUMNS = ("is_new", "arrived_at", "record_id")
# State for a key's open run: its latest record, start time and record count.
RUNS_SCHEMA = (
    "operator STRING, postal_code STRING, arrived_at TIMESTAMP_NTZ, record_id BIGINT, status STRING, "
    "since TIMESTAMP_NTZ, reports BIGINT"
)
CHANGES_SCHEMA = (
    "record_id BIGINT, operator STRING, postal_code STRING, arrived_at TIMESTAMP_NTZ, old_status STRING, "
    "new_status STRING, old_since TIMESTAMP_NTZ, old_reports BIGINT"
)


def _pieces(records: DataFrame, open_runs: DataFrame) -> DataFrame:
    """Convert open runs and new records to run segments, each with its ``first`` record."""
    new_segments = records.withColumns(
        {"since": F.col("arrived_at"), "reports": F.lit(1), "is_new": F.lit(True)}
    )
    # Grouping deduplicates records, even when the duplicates span a batch boundary.
    return (
        new_segments.unionByName(open_runs.withColumn("is_new", F.lit(False)))
        .groupBy(*KEY_COLUMNS, "arrived_at", "record_id", "status")
        .agg(
            F.min("is_new").alias("is_new"),
            F.min("since").alias("since"),
            F.max("reports").alias("reports"),
        )
        .withColumns(
            {"first": F.struct("record_id", "since", "status"), "ended_by": F.lit(None)}
        )
        .drop("since")
    )


def _merge_adjacent_segments(
    segments: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Merge adjacent segments with the same status. ``ended_by`` is the next record, if known."""
    ordered_window = Window.partitionBy(*partition_columns).orderBy(*ORDER_COLUMNS)
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    window_columns = {
        "upcoming": F.lead("first").over(ordered_window),
        "first": F.first("first").over(running_window),
        "reports": F.sum("reports").over(running_window),
    }
    last_segments = (
        segments.withColumns(window_columns)
        .withColumn("ended_by", F.coalesce("ended_by", "upcoming"))
        .filter(~F.col("ended_by.status").eqNullSafe(F.col("status")))
    )
    # A run starts with the record that ended the previous run.
    run_start = F.lag("upcoming").over(ordered_window)
    per_run_columns = {
        "at_border": run_start.isNull() | F.isnull("ended_by"),
        "first": F.coalesce(run_start, "first"),
        "reports": F.col("reports") - F.lag("reports", default=0).over(ordered_window),
    }
    return last_segments.withColumns(per_run_columns).drop("upcoming")


def _find_status_runs(segments: DataFrame) -> DataFrame:
    """Find the runs within each block, then merge the first and last runs across block boundaries."""
    block_runs = materialize(
        _merge_adjacent_segments(
            split_into_blocks(segments, KEY_COLUMNS, ORDER_COLUMNS),
            [*KEY_COLUMNS, BLOCK],
        )
    )
    return block_runs.filter("NOT at_border").unionByName(
        _merge_adjacent_segments(block_runs.filter("at_border"), KEY_COLUMNS)
    )


def _changes(runs: DataFrame) -> DataFrame:
    return runs.filter(F.isnotnull("ended_by")).select(
        "ended_by.record_id",
        *KEY_COLUMNS,
        F.col("ended_by.since").alias("arrived_at"),
        F.col("status").alias("old_status"),
        F.col("ended_by.status").alias("new_status"),
        F.col("first.since").alias("old_since"),
        F.col("reports").alias("old_reports"),
    )


def _get_latest_runs(runs: DataFrame) -> DataFrame:
    latest = F.max(F.struct("arrived_at", "record_id", "status", "since", "reports"))
    return (
        runs.groupBy(*KEY_COLUMNS)
        .agg(latest.alias("latest"))
        .select(*KEY_COLUMNS, "latest.*")
    )


def start_status_changes(job: StreamJob, records: DataFrame) -> StreamingQuery:
    """Append to ``changes`` each record whose status differs from the previous record for its key.

    A batch reads and writes state for its own keys only. A record is routed to the ``late`` table if a previous
    batch already processed a later ``(arrived_at, record_id)`` for its key. Within a batch, a hot key is
    distributed across many tasks, which a per-key state function could not do.
    """
    state = job.change_table("unfinished_runs", RUNS_SCHEMA, _get_latest_runs)
    reports = records.select(*KEY_COLUMNS, "arrived_at", "record_id", "status").dropna()
    sort_key = F.struct("arrived_at", "record_id")

    def detect_changes(batch_df: DataFrame, batch_id: int) -> None:
        open_runs = materialize(
            _get_latest_runs(
                filter_by_batch_keys(
                    state.unmerged(before=batch_id), batch_df, KEY_COLUMNS
                )
            )
        )
        joined_df = lookup_join(
            batch_df,
            open_runs.select(*KEY_COLUMNS, sort_key.alias("reached")),
            KEY_COLUMNS,
            "left",
        )
        is_late = F.coalesce(sort_key < F.col("reached"), F.lit(False))
        if not (late_df := joined_df.filter(is_late).drop("reached")).isEmpty():
            job.append(late_df, job.table_path("late"), batch_id)
        runs = _find_status_runs(
            _pieces(joined_df.filter(~is_late).drop("reached"), open_runs)
        )
        job.append(_changes(runs), job.table_path("changes"), batch_id)
        state.write(
            runs.filter(F.isnull("ended_by")).select(
                *batch_df.columns, "first.since", "reports"
            ),
            batch_id,
        )

    return job.for_each_batch(reports, detect_changes)


def read_status_changes(job: StreamJob) -> DataFrame:
    """Read the status changes, each with the start time and report count of the run it ended."""
    return job.read("changes", CHANGES_SCHEMA)
