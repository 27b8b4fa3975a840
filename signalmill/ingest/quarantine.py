"""Quarantine log rows that would be dropped before reaching the KPI tables, recording the rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import is_unconvertible
from signalmill.functions.text import is_blank
from signalmill.operators.cleaning import has_blank_postal
from signalmill.schemas import LOG_MEASURES
from signalmill.sources.tables import read_or_empty


def _first_failed_check() -> Column:
    """Return ``(reason, field)`` for the first validation check a log row fails, in pipeline order."""
    checks = [
        *(
            ("bad_measure", name, is_unconvertible(F.col(name)))
            for name in LOG_MEASURES
        ),
        ("blank_operator", "operator", is_blank(F.col("operator"))),
        ("incomplete", "postal_code", F.isnull("postal_code")),
        *(
            ("incomplete", name, F.isnull(name) | (F.col(name) == "NaN"))
            for name in LOG_MEASURES
        ),
        ("incomplete", "status", F.isnull("status")),
        ("blank_postal", "postal_code", has_blank_postal()),
    ]
    return F.coalesce(
        *(
            F.when(
                failed,
                F.struct(F.lit(reason).alias("reason"), F.lit(field).alias("field")),
            )
            for reason, field, failed in checks
        )
    )


def quarantine_log(log_df: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write a log to the ``outcome=accepted`` and ``outcome=rejected`` partitions of a new folder in one pass.

    Returns the accepted and rejected DataFrames. Rejected rows keep their original values and also include the
    rejection ``reason`` and the invalid ``field``.
    """
    validated_df = log_df.withColumn("failure", _first_failed_check()).select(
        *log_df.columns, "failure.*"
    )
    outcome = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
    validated_df.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(
        folder
    )
    return (
        read_or_empty(log_df.sparkSession, f"{folder}/outcome=accepted", log_df.schema),
        read_or_empty(
            log_df.sparkSession, f"{folder}/outcome=rejected", validated_df.schema
        ),
    )
