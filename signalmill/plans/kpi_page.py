"""Management dashboard page: the three KPIs aggregated over all data in both lake tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.numbers import is_finite
from signalmill.operators.ordered import preview
from signalmill.operators.reshape import union_by_name
from signalmill.plans.dashboard import Page, load_table
from signalmill.profiling.charts import density_grid
from signalmill.schemas import (
    OPERATOR_TABLE,
    OPERATOR_TABLE_SCHEMA,
    STATUS_TABLE,
    STATUS_TABLE_SCHEMA,
)
from signalmill.session import materialize
from signalmill.sources.parquet_tree import POSITION, NoDataError
from signalmill.sources.tables import empty_table

SIGNAL = "avg_signal_strength"
PRECISION = "avg_precision"


@dataclass(frozen=True)
class KpiPage(Page):
    """KPI panels. Grouped bars have one row per ``category`` and ``series``, with ``stored_rows`` and ``value``."""

    carrier_bars: DataFrame
    status_bars: DataFrame
    scatter: DataFrame
    signal_table: DataFrame
    precision_table: DataFrame
    status_table: DataFrame
    first_operator_rows: DataFrame
    first_status_rows: DataFrame

    def figures(self) -> DataFrame:
        """Return all bars and scatter plot cells as one DataFrame."""
        cells = self.scatter.withColumnRenamed("points", "stored_rows")
        panels = {
            "carrier": self.carrier_bars,
            "status": self.status_bars,
            "scatter": cells,
        }
        combined_df = union_by_name(
            *(df.withColumn("panel", F.lit(name)) for name, df in panels.items())
        )
        return combined_df.select(
            "panel", "category", "series", "x_from", "y_from", "stored_rows", "value"
        )


def _load_table_with_preview(
    spark: SparkSession, path: str, schema: str
) -> tuple[DataFrame, DataFrame]:
    """Return a table and its preview. The table includes every column in ``schema``, even if older files lack some."""
    empty_df = empty_table(spark, schema)
    try:
        table_df = load_table(spark, path)
    except NoDataError:
        return empty_df, empty_df
    return union_by_name(empty_df, table_df), preview(table_df, POSITION).drop(
        *POSITION
    )


def refresh_kpi_page(
    spark: SparkSession, lake_root: str, cell_width: float = 1, cell_height: float = 5
) -> KpiPage:
    """Reload both KPI tables and build the page. Stored rows are weighted equally; empty tables give empty panels."""
    carrier_df, carrier_preview = _load_table_with_preview(
        spark, f"{lake_root}/{OPERATOR_TABLE}", OPERATOR_TABLE_SCHEMA
    )
    status_df, status_preview = _load_table_with_preview(
        spark, f"{lake_root}/{STATUS_TABLE}", STATUS_TABLE_SCHEMA
    )
    row_count = F.count("*").alias("stored_rows")
    carrier_bars = materialize(
        carrier_df.unpivot("operator", [SIGNAL, PRECISION], "series", "value")
        .filter(is_finite(F.col("value")))
        .groupBy(F.col("operator").alias("category"), "series")
        .agg(row_count, F.avg("value").alias("value"))
    )
    status_groups = status_df.groupBy("postal_code", "status")
    status_totals = materialize(
        status_groups.agg(row_count, F.sum("status_count").alias("status_count"))
    )

    def build_carrier_table(measure: str) -> DataFrame:
        return (
            carrier_bars.filter(F.col("series") == measure)
            .select("category", "value")
            .toDF("operator", measure)
        )

    return KpiPage(
        carrier_bars=carrier_bars,
        status_bars=status_totals.toDF(*carrier_bars.columns).withColumn(
            "value", F.col("value").cast("double")
        ),
        scatter=density_grid(carrier_df, SIGNAL, PRECISION, cell_width, cell_height),
        signal_table=build_carrier_table(SIGNAL),
        precision_table=build_carrier_table(PRECISION),
        status_table=status_totals.drop("stored_rows"),
        first_operator_rows=carrier_preview,
        first_status_rows=status_preview,
    )
