"""KPI aggregations: signal per carrier, location precision per carrier and status counts per postal code.

There are two definitions, which intentionally give different results. The *stream* definition uses clean records
from any location provider and groups by exact carrier name. The *batch* definition uses the uncleaned log and
computes precision from GPS fixes only, grouped by case-insensitive carrier name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = Sequence[Column | str]


def is_gps() -> Column:
    """Check whether the location provider is exactly ``gps``."""
    return F.col("provider") == "gps"


def gps_precision(precision_col: str = "precision") -> Column:
    """Return the precision for GPS fixes and null for all other rows."""
    return F.when(is_gps(), F.col(precision_col))


def is_down() -> Column:
    """Check whether the status is exactly ``down``."""
    return F.col("status") == "down"


def filter_provider(df: DataFrame, provider: str = "gps") -> DataFrame:
    """Keep rows whose location provider exactly matches ``provider``."""
    return df.filter(F.col("provider") == provider)


def with_lowercase_operator(df: DataFrame) -> DataFrame:
    """Add ``operator_lower``, the lowercased carrier name, without trimming or other normalization."""
    return df.withColumn("operator_lower", F.lower("operator"))


def kpi_operator_postal(clean_df: DataFrame) -> DataFrame:
    """Compute mean signal and precision per carrier and postal code (stream definition)."""
    return clean_df.groupBy("operator", "postal_code").agg(
        F.avg("signal").alias("avg_signal_strength"),
        F.avg("precision").alias("avg_precision"),
    )


def status_counts(df: DataFrame, per: Keys = ()) -> DataFrame:
    """Count rows by postal code, status and any extra grouping keys in ``per``. Null keys are included."""
    return df.groupBy(*per, "postal_code", "status").agg(
        F.count("*").alias("status_count")
    )


def merge_status_counts(partial_counts: DataFrame, per: Keys = ()) -> DataFrame:
    """Sum partial status counts, such as those from individual batches."""
    return partial_counts.groupBy(*per, "postal_code", "status").agg(
        F.sum("status_count").alias("status_count")
    )


def measure_sums(clean_df: DataFrame, keys: Keys) -> DataFrame:
    """Compute ``n``, ``signal_sum`` and ``precision_sum`` per group. Unlike means, these can be merged later."""
    return clean_df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum("signal").alias("signal_sum"),
        F.sum("precision").alias("precision_sum"),
    )


def with_means(sums_df: DataFrame) -> DataFrame:
    """Add ``avg_signal_strength`` and ``avg_precision`` to the output of :func:`measure_sums`."""
    n = F.col("n")
    return sums_df.withColumns(
        {
            "avg_signal_strength": F.col("signal_sum") / n,
            "avg_precision": F.col("precision_sum") / n,
        }
    )


def merge_measure_sums(partial_sums: DataFrame, keys: Keys) -> DataFrame:
    """Roll up :func:`measure_sums` output, recomputing means from the totals to avoid averaging averages."""
    totals = (F.sum(name).alias(name) for name in ("n", "signal_sum", "precision_sum"))
    return with_means(partial_sums.groupBy(*keys).agg(*totals))


def signal_by_operator(typed_log: DataFrame) -> DataFrame:
    """Compute mean signal per exact carrier name, including null (batch definition)."""
    return typed_log.groupBy("operator").agg(
        F.avg("signal").alias("avg_signal_strength")
    )


def gps_precision_by_operator(typed_log: DataFrame) -> DataFrame:
    """Compute mean precision of GPS fixes per lowercased carrier name (batch definition)."""
    gps_df = with_lowercase_operator(filter_provider(typed_log))
    return gps_df.groupBy("operator_lower").agg(
        F.avg("precission").alias("avg_gps_precision")
    )


def signal_and_gps_precision_by_operator(typed_log: DataFrame) -> DataFrame:
    """Compute both batch KPIs for each non-null, lowercased carrier with at least one GPS fix.

    Equivalent to an inner join of the two KPIs on the carrier, but needs only one scan and one shuffle.
    """
    return (
        typed_log.filter(F.col("operator").isNotNull())
        .groupBy(F.lower("operator").alias("operator"))
        .agg(
            F.avg("signal").alias("avg_signal_strength"),
            F.avg(gps_precision("precission")).alias("avg_gps_precision"),
            F.bool_or(is_gps()).alias("has_fix"),
        )
        .filter("has_fix")
        .drop("has_fix")
    )
