"""Audit counts of the rows received, dropped and written in each 30-second window of the stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.functions.times import MICROSECOND, epoch_micros
from signalmill.operators.ordered import split_into_blocks, with_previous
from signalmill.schemas import BATCH_INTERVAL
from signalmill.sources.messages import decode_json
from signalmill.streaming.job import StreamJob
from signalmill.streaming.kpi_job import arrival_batch, clean_group_keys

COUNTS = ("rows_in", "rows_malformed", "rows_clean", "operator_rows", "status_rows")
# One row per micro-batch, window and group. All three grouping keys are null for invalid messages.
AUDIT_SCHEMA = "batch_start TIMESTAMP_NTZ, operator STRING, postal_code STRING, status STRING, messages BIGINT, malformed BIGINT"


def _slot_counts(audit_df: DataFrame) -> DataFrame:
    """Compute the ``COUNTS`` metrics per window. A group that spans several micro-batches is counted once."""
    base_keys = ["batch_start", "postal_code"]
    group_counts = audit_df.groupingSets(
        [[*base_keys, "operator"], [*base_keys, "status"]],
        *base_keys,
        "operator",
        "status"
    ).agg(
        (F.grouping("status") == 1).alias("per_carrier"),
        F.sum("messages").alias("messages"),
        F.sum("malformed").alias("malformed"),
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return group_counts.groupBy("batch_start").agg(
        sum_if("messages", F.col("per_carrier")).alias("rows_in"),
        sum_if("malformed", F.col("per_carrier")).alias("rows_malformed"),
        sum_if("messages", F.isnotnull("operator")).alias("rows_clean"),
        F.count("operator").alias("operator_rows"),
        F.count("status").alias("status_rows"),
    )


def start_batch_audit(job: StreamJob, messages: DataFrame) -> StreamingQuery:
    """Append each micro-batch's message counts per window and group to the ``audit`` table.

    The query is stateless, so a window's messages may span any number of batches, in any order.
    """

    def write_audit_counts(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy("batch_start", "operator", "postal_code", "status")
        counts = grouped.agg(
            F.count("*").alias("messages"), F.count_if("malformed").alias("malformed")
        )
        job.append(counts, job.table_path("audit"), batch_id)

    windowed_df = decode_json(messages).select(
        arrival_batch().alias("batch_start"), *clean_group_keys(), "malformed"
    )
    return job.for_each_batch(windowed_df, write_audit_counts, cache=False)


def read_batch_audit(job: StreamJob) -> DataFrame:
    """Return one row per non-empty window. ``empty_before`` counts the empty windows since the previous row."""
    window_counts = _slot_counts(job.read("audit", AUDIT_SCHEMA))
    elapsed_micros = epoch_micros(F.col("batch_start")) - epoch_micros(
        F.col("previous.batch_start")
    )
    empty_before = F.coalesce(
        F.floor(elapsed_micros / (BATCH_INTERVAL // MICROSECOND)) - 1, F.lit(0)
    )
    lagged_df = with_previous(
        split_into_blocks(window_counts, [], ["batch_start"]), [], ["batch_start"]
    )
    return lagged_df.select("batch_start", *COUNTS, empty_before.alias("empty_before"))
