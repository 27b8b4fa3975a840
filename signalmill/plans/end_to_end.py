"""End-to-end pipeline: publish CSV logs as messages, stream them into the lake and report the KPIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from signalmill.ingest.publishing import publish_logs
from signalmill.operators.kpis import merge_measure_sums, merge_status_counts
from signalmill.operators.reshape import union_by_name
from signalmill.schemas import (
    NULL_TOKENS,
    OPERATOR_TABLE,
    OPERATOR_TABLE_SCHEMA,
    STATUS_TABLE,
    STATUS_TABLE_SCHEMA,
)
from signalmill.sources.catalog import crawl_lake, to_sql_identifier
from signalmill.sources.tables import empty_table
from signalmill.sources.topics import FolderTopic
from signalmill.streaming.kpi_job import run_kpi_job


def headline_kpis(operator_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Aggregate the three KPIs across all batches in the lake as ``(kpi, operator, postal_code, status, value)``."""
    means = (
        merge_measure_sums(operator_df, ["operator"])
        .withColumnsRenamed(
            {"avg_signal_strength": "signal", "avg_precision": "precision"}
        )
        .unpivot("operator", ["signal", "precision"], "kpi", "value")
    )
    counts = merge_status_counts(status_df).unpivot(
        ["postal_code", "status"], "status_count", "kpi", "value"
    )
    return union_by_name(means, counts).select(
        "kpi", "operator", "postal_code", "status", "value"
    )


def run_end_to_end(
    spark: SparkSession,
    log_path: str,
    work_dir: str,
    database: str = "default",
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Run the full pipeline on the CSV logs under ``log_path`` and return KPIs from the registered lake tables.

    ``work_dir`` must be new. It stores ``skipped_rows``, ``messages``, ``lake`` and the streaming progress.
    """
    topic = FolderTopic(f"{work_dir}/messages")
    lake_root = f"{work_dir}/lake"
    publish_logs(spark, log_path, topic, f"{work_dir}/skipped_rows", null_tokens)
    run_kpi_job(spark, "kpis", topic, lake_root, work_dir, interval=None)
    registered_tables = crawl_lake(spark, lake_root, database)

    def read_lake_table(table_dir: str, schema: str) -> DataFrame:
        # The streaming job does not create the table if there are no clean records.
        table_name = f"{database}.{to_sql_identifier(table_dir)}"
        return (
            spark.table(table_name)
            if table_name in registered_tables
            else empty_table(spark, schema)
        )

    return headline_kpis(
        read_lake_table(OPERATOR_TABLE, OPERATOR_TABLE_SCHEMA),
        read_lake_table(STATUS_TABLE, STATUS_TABLE_SCHEMA),
    )
