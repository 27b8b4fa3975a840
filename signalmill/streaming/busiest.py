"""Track the most frequent (carrier, postal code) pairs, or heavy hitters, with a fixed number of counters.

The counters form a mergeable Misra-Gries summary (Agarwal et al., 2012). It never overestimates a count and
underestimates by at most ``total_rows / counters``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.streaming.job import StreamJob

COUNTERS = 2000
SUMMARY_SCHEMA = (
    "operator STRING, postal_code STRING, count_estimate BIGINT, total_rows BIGINT"
)


def _merge(summary: DataFrame, batch_df: DataFrame, counters: int) -> DataFrame:
    """Merge a batch into the summary, keep the top counts and, if at capacity, subtract the smallest from each."""
    previous_total = F.zeroifnull(summary.agg(F.max("total_rows")).scalar())
    top_counts = (
        batch_df.withColumn("count_estimate", F.lit(1))
        .unionByName(summary.drop("total_rows"))
        .groupBy("operator", "postal_code")
        .agg(F.sum("count_estimate").alias("n"))
        .orderBy(F.desc("n"), "operator", "postal_code")
        .limit(counters)
    )
    decrement = F.when(F.count("*") == counters, F.min("n")).otherwise(0)
    return (
        top_counts.agg(
            F.collect_list(F.struct("*")).alias("counters"), decrement.alias("cut")
        )
        .select(F.inline("counters"), "cut")
        .select(
            "operator",
            "postal_code",
            (F.col("n") - F.col("cut")).alias("count_estimate"),
        )
        .withColumn("total_rows", previous_total + batch_df.count())
    )


def start_busiest_groups(
    job: StreamJob, records: DataFrame, counters: int = COUNTERS
) -> StreamingQuery:
    """Incrementally update the summary from records with a non-null carrier and postal code."""
    summary_table = job.snapshots("summary", SUMMARY_SCHEMA)

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        summary_table.write(
            _merge(summary_table.read(before=batch_id), batch_df, counters), batch_id
        )

    return job.for_each_batch(
        records.select("operator", "postal_code").dropna(), update_summary
    )


def read_busiest_groups(
    job: StreamJob, share: float = 0.005, counters: int = COUNTERS
) -> DataFrame:
    """Return every pair with at least ``share`` of the rows, and none with less than ``share - 1 / counters``."""
    summary = job.snapshots("summary", SUMMARY_SCHEMA).read()
    return summary.filter(
        F.col("count_estimate") >= (share - 1 / counters) * F.col("total_rows")
    )
