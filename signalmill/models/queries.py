"""Query entry points that run each model on the measurements table in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from signalmill.models.adjusted_signal import area_adjusted_signal
from signalmill.models.clipping import clipped_precision
from signalmill.models.forecast import forecast_volume
from signalmill.models.predictors import estimate_signal, infer_providers, score_outages
from signalmill.models.tiers import quality_tiers
from signalmill.sources.tables import read_table

# By default, models train on records that arrived before this time.
CUTOFF = datetime(2024, 12, 23)


def area_adjusted_operator_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's signal level, controlling for the postal codes in which it was measured."""
    return area_adjusted_signal(read_table(spark, data_dir, "measurements"))


def clipped_gps_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's mean GPS precision after removing outliers by sigma clipping."""
    return clipped_precision(read_table(spark, data_dir, "measurements"))


def postal_quality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postal codes into four quality tiers."""
    return quality_tiers(read_table(spark, data_dir, "measurements"))


def signal_estimation_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the signal for records that lack one or arrived at or after the cutoff."""
    return estimate_signal(read_table(spark, data_dir, "measurements"), cutoff)


def down_status_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the outage probability for records that lack a status or arrived at or after the cutoff."""
    return score_outages(read_table(spark, data_dir, "measurements"), cutoff)


def location_provider_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the location provider for records that lack a known one or arrived at or after the cutoff."""
    return infer_providers(read_table(spark, data_dir, "measurements"), cutoff)


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each carrier's forecast and actual hourly row counts for the three days after the cutoff."""
    return forecast_volume(read_table(spark, data_dir, "measurements"), cutoff)
