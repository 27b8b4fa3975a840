"""Profiling and chart queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.operators.cleaning import clean_records
from signalmill.profiling import charts, columns, sketches
from signalmill.schemas import LOG_CATEGORIES, LOG_COLUMNS, MEASURES, TEXT_FIELDS
from signalmill.session import scratch_folder
from signalmill.sources.tables import read_log_rows, read_table, store


def log_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct networks, carriers and activities in the log."""
    return columns.distinct_values(read_log_rows(spark, data_dir), LOG_CATEGORIES)


def log_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct networks, carriers, activities and descriptions in the log."""
    return columns.distinct_counts(
        read_log_rows(spark, data_dir), [*LOG_CATEGORIES, "description"]
    )


def log_describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every column of the raw log."""
    return columns.describe_text(read_log_rows(spark, data_dir), LOG_COLUMNS)


def table_overview_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's row and column counts, with each column's type and logical size."""
    return columns.column_footprint(read_table(spark, data_dir, "measurements"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for signal and precision in the archive."""
    return columns.describe_numbers(
        read_table(spark, data_dir, "measurements"), MEASURES
    )


def describe_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, distinct count and mode of each string column in the archive."""
    return columns.describe_categorical_columns(
        read_table(spark, data_dir, "measurements"), TEXT_FIELDS
    )


def bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored signal means per carrier for a stacked bar chart."""
    return charts.stacked_bars(
        read_table(spark, data_dir, "lake_operator_rows"),
        "operator",
        "avg_signal_strength",
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for signal per postal code."""
    return charts.boxes(
        read_table(spark, data_dir, "measurements"), "postal_code", "signal"
    )


def box_outlier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated measurements whose signal is outside their carrier's IQR fences."""
    signals_df = read_table(spark, data_dir, "measurements").select(
        "record_id", "operator", "signal"
    )
    return charts.box_outliers(signals_df, "operator", "signal").distinct()


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of signal and precision, with bins of one signal level by five metres."""
    measurements_df = read_table(spark, data_dir, "measurements")
    return charts.density_grid(
        measurements_df, "signal", "precision", width=1, height=5
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 200 points per carrier so that small carriers stay visible in a scatter plot."""
    measurements_df = read_table(spark, data_dir, "measurements")
    return charts.sample_points(
        measurements_df, "operator", "signal", "precision", size=200
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of signal and precision per carrier."""
    return sketches.estimate_quantiles(
        read_table(spark, data_dir, "measurements"), "operator", MEASURES
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the log."""
    return sketches.estimate_distinct_counts(
        read_log_rows(spark, data_dir), LOG_COLUMNS
    )


def approx_postal_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an HLL sketch per carrier and day, then use them to estimate daily and weekly distinct postal codes."""
    sketches_df = sketches.daily_reach_sketches(
        clean_records(read_table(spark, data_dir, "measurements"))
    )
    return sketches.postal_reach(
        store(sketches_df, scratch_folder(spark, "daily-reach"))
    )
