"""KPI report queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.operators import kpis
from signalmill.operators.cleaning import cast_measures, clean_records
from signalmill.reports import feed, rankings, totals, trends
from signalmill.sources.tables import read_log_rows, read_table


def _read_clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(read_table(spark, data_dir, "measurements"))


def _read_typed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_measures(read_log_rows(spark, data_dir))


def operator_postal_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main KPI: mean signal and location precision per carrier and postal code in the clean archive."""
    return kpis.kpi_operator_postal(_read_clean_archive(spark, data_dir))


def postal_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per postal code and network status in the clean archive."""
    return kpis.status_counts(_read_clean_archive(spark, data_dir))


def avg_signal_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean signal per carrier in the raw log."""
    return kpis.signal_by_operator(_read_typed_log(spark, data_dir))


def avg_gps_precision_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean GPS precision per carrier (case-insensitive) in the raw log."""
    return kpis.gps_precision_by_operator(_read_typed_log(spark, data_dir))


def raw_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per postal code and status in the raw log, including nulls."""
    return kpis.status_counts(read_log_rows(spark, data_dir))


def operator_kpi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's mean signal and mean GPS precision in the raw log."""
    return kpis.signal_and_gps_precision_by_operator(_read_typed_log(spark, data_dir))


def kpi_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch and streaming KPI definitions to the same archive to show why their reports differ."""
    return totals.compare_definitions(read_table(spark, data_dir, "measurements"))


def batch_mean_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's true means with the unweighted averages of its stored batch means."""
    return totals.compare_averaging(_read_clean_archive(spark, data_dir))


def kpi_drilldown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs with subtotals by carrier, network and activity, for grouped bar charts."""
    return totals.drilldown(_read_clean_archive(spark, data_dir))


def best_operators_by_postal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three carriers by mean signal in each postal code."""
    return rankings.best_operators(_read_clean_archive(spark, data_dir))


def operator_weak_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten postal codes where each carrier's mean signal is furthest below that of its competitors."""
    return rankings.weak_spots(_read_clean_archive(spark, data_dir))


def operator_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins, losses and draws on mean signal for each carrier pair across their shared postal codes."""
    return rankings.head_to_head(_read_clean_archive(spark, data_dir))


def daily_operator_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's daily mean signal, with one- and seven-day lags and a seven-day rolling mean."""
    return trends.daily_trend(_read_clean_archive(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load, mean signal and outage rate per network generation and hour of the week."""
    return trends.weekly_profile(_read_clean_archive(spark, data_dir))


def signal_drop_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a carrier's mean signal fell well below its baseline from the preceding 24 hours."""
    return trends.signal_drops(_read_clean_archive(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of arrival delays per carrier."""
    return feed.arrival_delays(read_table(spark, data_dir, "measurements"))


def message_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stream's throughput and key skew per hour."""
    return feed.key_load(read_table(spark, data_dir, "stream_messages"))
