"""Reconcile stored status counts against the archive to find where the streaming job lost or duplicated records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.times import HOUR, tumbling_window_start
from signalmill.operators.cleaning import clean_records
from signalmill.operators.reshape import union_by_name


def reconcile_status_counts(
    measurements_df: DataFrame, status_df: DataFrame
) -> DataFrame:
    """Compute ``archive_count`` (clean records), ``stored_count`` and ``is_stored`` per hour, postal code and status.

    The inputs are unioned and aggregated in one shuffle; a full outer join of two aggregates would need three.
    """

    def with_folder_hour(df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumn(
            "folder_hour", tumbling_window_start(F.col(time_col), HOUR)
        )

    archive_df = with_folder_hour(
        clean_records(measurements_df), "arrived_at"
    ).withColumn("is_stored", F.lit(False))
    stored_df = with_folder_hour(status_df, "written_at").withColumn(
        "is_stored", F.lit(True)
    )
    return (
        union_by_name(archive_df, stored_df)
        .groupBy("folder_hour", "postal_code", "status")
        .agg(
            F.count_if(~F.col("is_stored")).alias("archive_count"),
            F.zeroifnull(F.sum("status_count")).alias("stored_count"),
            F.bool_or("is_stored").alias("is_stored"),
        )
    )


def differing_groups(counts_df: DataFrame) -> DataFrame:
    """Return the rows from :func:`reconcile_status_counts` whose archive and stored counts differ."""
    return counts_df.filter(F.col("archive_count") != F.col("stored_count")).drop(
        "is_stored"
    )


def summarize_reconciliation_by_hour(counts_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`reconcile_status_counts` by hour.

    Missing and surplus counts are summed separately so they cannot cancel out.
    """
    count_diff = F.col("archive_count") - F.col("stored_count")
    mismatch_count = F.count_if(count_diff != 0)
    verdict = (
        F.when(~F.bool_or("is_stored"), "archive_only")
        .when(F.sum("archive_count") == 0, "lake_only")
        .when(mismatch_count == 0, "match")
        .otherwise("differs")
    )
    return counts_df.groupBy("folder_hour").agg(
        F.sum("archive_count").alias("archive_count"),
        F.sum("stored_count").alias("stored_count"),
        mismatch_count.alias("differing_groups"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_count"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_count"),
        verdict.alias("verdict"),
    )
