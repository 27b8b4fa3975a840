"""Dashboard refresh: compute all the panels needed to display a lake table."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.operators.ordered import preview
from signalmill.operators.quantiles import QUARTILES
from signalmill.operators.reshape import (
    names_to_dataframe,
    numeric_columns,
    union_by_name,
)
from signalmill.profiling import charts, columns
from signalmill.session import materialize
from signalmill.sources.parquet_tree import (
    POSITION,
    NoDataError,
    load_parquet_tree,
    parquet_scan_recursive,
    with_position,
)
from signalmill.sources.storage import Folder
from signalmill.sources.tables import empty_table, store_all

METRICS_SCHEMA = (
    "panel STRING, label STRING, statistic STRING, value DOUBLE, top_value STRING"
)


class Page:
    """Base class for dataclasses with one field per panel. Unavailable panels are ``None``."""

    def write(self, output_dir: str) -> Self:
        """Write each panel to a new table named after it, and return a page backed by those tables."""
        return type(self)(
            **store_all(
                {name: df for name, df in vars(self).items() if df is not None},
                output_dir,
            )
        )


@dataclass(frozen=True)
class Dashboard(Page):
    """The panels for one table, plus the lake's available ``tables``. ``notice`` explains any missing panels.

    A table with no numeric columns has ``text_statistics`` instead of ``statistics``.
    """

    tables: DataFrame
    notice: DataFrame | None = None
    overview: DataFrame | None = None
    column_sizes: DataFrame | None = None
    last_rows: DataFrame | None = None
    bars: DataFrame | None = None
    boxes: DataFrame | None = None
    outliers: DataFrame | None = None
    statistics: DataFrame | None = None
    text_statistics: DataFrame | None = None

    def figures(self) -> DataFrame:
        """Return the key metrics from all panels as one DataFrame with ``METRICS_SCHEMA``."""
        dfs = [empty_table(self.tables.sparkSession, METRICS_SCHEMA)]
        if self.notice is not None:
            dfs.append(
                self.notice.select(
                    F.lit("notice").alias("panel"), F.col("kind").alias("statistic")
                )
            )
        if self.overview is not None:
            dfs.append(
                _unpivot_panel(
                    "overview", self.overview.select(F.lit(None), "rows", "columns")
                )
            )
        if self.bars is not None:
            dfs.append(_unpivot_panel("bar", self.bars.select("x", "total")))
            dfs.append(_unpivot_panel("box", self.boxes.select("x", *QUARTILES)))
        if self.statistics is not None:
            renames = {"n": "count", "min_value": "min", "max_value": "max"}
            dfs.append(
                _unpivot_panel("describe", self.statistics.withColumnsRenamed(renames))
            )
        if self.text_statistics is not None:
            freq = F.nullif("top_count", F.lit(0))
            stats = self.text_statistics.select(
                "column_name", "filled", "unique_count", freq, "top_value"
            )
            unpivoted = _unpivot_panel(
                "describe",
                stats.toDF("name", "count", "unique", "freq", "top_value"),
                "top_value",
            )
            dfs.append(
                unpivoted.withColumn(
                    "top_value",
                    F.when(F.col("statistic") == "freq", F.col("top_value")),
                )
            )
        return union_by_name(*dfs)


def _unpivot_panel(name: str, panel: DataFrame, *text_columns: str) -> DataFrame:
    """Unpivot a panel's metric columns, using its first column as the label."""
    metric_columns = panel.drop(*text_columns).columns[1:]
    typed_df = panel.toDF("label", *panel.columns[1:]).select(
        F.lit(name).alias("panel"),
        F.col("label").cast("string"),
        *text_columns,
        *(F.col(metric).cast("double") for metric in metric_columns),
    )
    return typed_df.unpivot(
        ["panel", "label", *text_columns], metric_columns, "statistic", "value"
    )


def _build_notice(spark: SparkSession, kind: str, reason: str) -> DataFrame:
    return names_to_dataframe(spark, [kind], "kind").withColumn("reason", F.lit(reason))


def load_table(spark: SparkSession, path: str, lenient: bool = False) -> DataFrame:
    """Load a lake table with ``POSITION`` columns, materialized so that panels do not rescan its many small files."""
    if lenient:
        return materialize(
            load_parquet_tree(spark, path, skip_unreadable=True).positioned_rows
        )
    return materialize(with_position(parquet_scan_recursive(spark, path)))


def _chart_panels(df: DataFrame, x: str, y: str) -> dict[str, DataFrame]:
    try:
        bars = charts.stacked_bars(df, x, y)
    except ValueError as error:
        return {"notice": _build_notice(df.sparkSession, "no_chart", str(error))}
    boxes = materialize(charts.boxes(df, x, y))
    return {
        "bars": bars,
        "boxes": boxes,
        "outliers": charts.box_outliers(df, x, y, boxes),
    }


def refresh_dashboard(
    spark: SparkSession,
    lake_root: str,
    table: str,
    x: str | None = None,
    y: str | None = None,
    lenient: bool = False,
) -> Dashboard:
    """List the lake's tables, load ``table`` in full and chart column ``y`` against ``x``.

    ``x`` and ``y`` default to the first and last columns. If they cannot be charted, a notice explains why and the
    other panels are still returned. Nothing is cached between refreshes, so each reads the latest files. An empty
    table raises ``NoDataError``. ``lenient`` skips corrupt files and widens conflicting types at the cost of an
    extra read.
    """
    lake = Folder(spark, lake_root)
    tables = lake.subfolders()
    if table not in tables:
        raise NoDataError(
            f"There is no table {table} under {lake_root}. Its tables are {tables}."
        )
    positioned_df = load_table(spark, lake.path_of(table), lenient)
    df = positioned_df.drop(*POSITION)
    # Collects one row per column. The overview is derived from the same result.
    column_sizes = columns.column_footprint(df).toArrow()
    if not column_sizes["total_rows"][0].as_py():
        raise NoDataError(f"The files of {lake.path_of(table)} hold no rows.")
    panels = _chart_panels(df, x or df.columns[0], y or df.columns[-1])
    if numeric_names := numeric_columns(df):
        panels["statistics"] = columns.describe_numbers(df, numeric_names)
    else:
        panels["text_statistics"] = columns.describe_categorical_columns(df, df.columns)
    return Dashboard(
        tables=names_to_dataframe(spark, tables, "table_name"),
        overview=spark.createDataFrame(
            column_sizes[:1].select(["total_rows", "total_columns"])
        ).toDF("rows", "columns"),
        column_sizes=spark.createDataFrame(column_sizes),
        last_rows=preview(positioned_df, POSITION, last=True).drop(*POSITION),
        **panels,
    )


def refresh_all_dashboards(
    spark: SparkSession,
    lake_root: str,
    output_dir: str,
    axes: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Write each table's dashboard under its name in a new output directory, and return the combined metrics.

    ``axes`` overrides the x and y columns per table. An empty table gets a notice and does not fail the refresh.
    """
    tables = Folder(spark, lake_root).subfolders()
    metric_dfs = [empty_table(spark, f"table_name STRING, {METRICS_SCHEMA}")]
    for table in tables:
        try:
            page = refresh_dashboard(
                spark, lake_root, table, *(axes or {}).get(table, ())
            )
        except NoDataError as error:
            page = Dashboard(
                names_to_dataframe(spark, tables, "table_name"),
                _build_notice(spark, "no_data", str(error)),
            )
        metric_dfs.append(
            page.write(f"{output_dir}/{table}")
            .figures()
            .withColumn("table_name", F.lit(table))
        )
    return union_by_name(*metric_dfs)
