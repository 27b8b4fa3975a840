"""Entry points for running the analyst SQL queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.plans.analyst_sql import (
    MEAN_SIGNAL_PER_CARRIER,
    SIGNAL_WHERE_DOWN,
    register_measurements,
    run_statement,
)
from signalmill.schemas import OPERATOR_TABLE, STATUS_TABLE
from signalmill.session import output_folder
from signalmill.sources.catalog import to_sql_identifier
from signalmill.sources.tables import read_table


def sql_avg_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the measurement archive as a temp view and query the mean signal per carrier."""
    register_measurements(read_table(spark, data_dir, "measurements"))
    return spark.sql(MEAN_SIGNAL_PER_CARRIER)


def adhoc_lake_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = SIGNAL_WHERE_DOWN,
    folder: str | None = None,
) -> DataFrame:
    """Run a query over ``kpi_operator``, ``network_status`` and ``network_metrics_table`` and write the result."""
    read_table(spark, data_dir, "lake_operator_rows").createOrReplaceTempView(
        to_sql_identifier(OPERATOR_TABLE)
    )
    read_table(spark, data_dir, "lake_status_rows").createOrReplaceTempView(
        to_sql_identifier(STATUS_TABLE)
    )
    register_measurements(read_table(spark, data_dir, "measurements"))
    return run_statement(spark, statement, output_folder(spark, folder, "answer"))
