"""SQL access for analysts: register views under their agreed names and persist query results."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.numbers import nan_to_null
from signalmill.schemas import MEASURES
from signalmill.sources.tables import store_in_order

MEASUREMENT_VIEW = "network_metrics_table"
QUOTED_OR_COMMENT = re.compile(
    r"""(['"`])(?:\\.|(?!\1).)*\1|--[^\n]*|/\*.*?\*/""", re.DOTALL
)

MEAN_SIGNAL_PER_CARRIER = f"""
SELECT operator, avg(signal_strength) AS avg_signal
FROM {MEASUREMENT_VIEW}
GROUP BY operator
"""

# Join all three tables to compare the mean signal in the lake and in the archive
# for postal codes with reported outages.
SIGNAL_WHERE_DOWN = f"""
WITH outages AS (
    SELECT postal_code, CAST(sum(status_count) AS BIGINT) AS down_reports
    FROM network_status WHERE status = 'down' GROUP BY postal_code
), in_lake AS (
    SELECT postal_code, avg(avg_signal_strength) AS lake_signal FROM kpi_operator GROUP BY postal_code
), in_archive AS (
    SELECT postal_code, avg(signal_strength) AS archive_signal FROM {MEASUREMENT_VIEW} GROUP BY postal_code
)
SELECT postal_code, down_reports, lake_signal, archive_signal
FROM outages LEFT JOIN in_lake USING (postal_code) LEFT JOIN in_archive USING (postal_code)
"""


def register_measurements(
    measurements: DataFrame, view_name: str = MEASUREMENT_VIEW
) -> None:
    """Register the uncleaned archive as a temp view, with ``signal`` as ``signal_strength`` and NaN as null."""
    normalized_df = measurements.withColumns(
        {measure: nan_to_null(F.col(measure)) for measure in MEASURES}
    )
    normalized_df.withColumnRenamed(
        "signal", "signal_strength"
    ).createOrReplaceTempView(view_name)


def _without_final_semicolon(statement: str) -> str:
    """Strip trailing semicolons and comments. Semicolons inside quotes or comments are not terminators."""
    masked_sql = QUOTED_OR_COMMENT.sub(
        lambda match: ("x" if match[1] else " ") * len(match[0]), statement
    )
    return statement[: len(masked_sql.rstrip("; \t\r\n"))]


def run_statement(spark: SparkSession, statement: str, result_path: str) -> DataFrame:
    """Query the registered tables, write the result to a new table and return it, preserving the query's order.

    The statement runs as a subquery, so anything that would modify a table fails to parse.
    """
    return store_in_order(
        spark.sql(f"SELECT * FROM (\n{_without_final_semicolon(statement)}\n)"),
        result_path,
    )
