"""Exploratory analysis of CSV logs: data profiling and KPIs using the batch definition."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.operators import kpis
from signalmill.operators.cleaning import cast_measures
from signalmill.operators.reshape import union_by_name
from signalmill.profiling.columns import (
    describe_text,
    distinct_counts,
    distinct_values,
    table_overview,
)
from signalmill.schemas import LOG_CATEGORIES, NULL_TOKENS
from signalmill.sources.csv_logs import csv_scan
from signalmill.sources.tables import store, store_all

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def kpi_report(log_df: DataFrame) -> DataFrame:
    """Return an uncleaned log's row count, cardinalities and KPIs as ``(section, key1, key2, value, value2)``."""
    typed_log = cast_measures(log_df)
    sections = {
        "rows": table_overview(log_df).select("rows").toDF("value"),
        "distinct": distinct_counts(log_df, [*LOG_CATEGORIES, "description"]).toDF(
            "key1", "value"
        ),
        "signal": kpis.signal_by_operator(typed_log).toDF("key1", "value"),
        "gps_precision": kpis.gps_precision_by_operator(typed_log).toDF(
            "key1", "value"
        ),
        "status": kpis.status_counts(log_df).toDF("key1", "key2", "value"),
        "joined": kpis.signal_and_gps_precision_by_operator(typed_log).toDF(
            "key1", "value", "value2"
        ),
    }
    report = union_by_name(
        *(df.withColumn("section", F.lit(name)) for name, df in sections.items())
    )
    return report.select(
        "section", "key1", "key2", F.col("value").cast("double"), "value2"
    )


def explore_logs(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Profile the CSV logs under ``log_path`` and return their :func:`kpi_report`.

    Logs the schema and five rows, and writes the ``description``, ``distinct_values`` and ``report`` tables to
    ``output_dir``. Also writes ``log``, a Parquet copy of the input, so that the CSV is parsed once and each
    metric reads only the columns it needs.
    """
    log_df = store(csv_scan(spark, log_path, null_tokens), f"{output_dir}/log")
    logger.info("Schema:\n%s", log_df.schema.treeString())
    logger.info("First rows:\n%s", "\n".join(map(str, log_df.take(PREVIEW_ROWS))))
    output_tables = {
        "description": describe_text(log_df, log_df.columns),
        "distinct_values": distinct_values(log_df, LOG_CATEGORIES),
        "report": kpi_report(log_df),
    }
    return store_all(output_tables, output_dir)["report"]
