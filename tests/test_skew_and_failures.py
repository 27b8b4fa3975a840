"""Tests for code paths reached only with large inputs, data skew or task failures."""

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from signalmill.functions.times import HOUR, time_literal
from signalmill.operators.joins import salted_join
from signalmill.profiling.charts import boxes
from signalmill.session import settings
from signalmill.sources.hourly import write_hourly
from signalmill.sources.topics import FolderTopic
from tests.building import START, data_files
from tests.comparing import assert_rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with eight partitions, where 90% of rows have key 0."""
    key = F.when(F.col("id") % 10 == 0, F.col("id") % 3 + 1).otherwise(0)
    return spark.range(0, 8000, 1, 8).withColumns(
        {"key": key, "text": F.sha2(F.col("id").cast("string"), 256)}
    )


def as_messages(df):
    return df.select(
        F.col("key").cast("string").alias("message_key"),
        F.col("text").cast("binary").alias("payload"),
    )


def fail_once_per_task(df):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up task failure")

    return df.mapInArrow(yield_then_fail_first_attempt, df.schema)


def test_write_hourly_splits_only_skewed_partitions_across_tasks(
    spark, tmp_path, lopsided
):
    df = lopsided.withColumn(
        "written_at", time_literal(START) + F.lit(HOUR) * F.col("key")
    )
    overrides = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, overrides):
        write_hourly(df, str(tmp_path))
    file_counts = [
        sum(f"hour=0{hour}" in file for file in data_files(tmp_path))
        for hour in (2, 3, 4, 5)
    ]
    assert file_counts[0] >= 4 and file_counts[1:] == [1, 1, 1]


def test_hot_key_is_published_by_all_tasks(tmp_path, lopsided):
    FolderTopic(str(tmp_path)).send(as_messages(lopsided))
    row_counts = [
        pq.read_metadata(tmp_path / file).num_rows for file in data_files(tmp_path)
    ]
    assert sum(row_counts) == 8000 and max(row_counts) <= 1000


def test_salted_join_salts_only_hot_keys(spark, lopsided, many_blocks):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = salted_join(
            lopsided, spark.range(4).toDF("key"), ["key"], task_rows=1000
        )
        assert_rows(joined.select("id"), lopsided.select("id"))
        task_counts = (
            joined.select("key", F.spark_partition_id().alias("task"))
            .toPandas()
            .groupby("key")
            .task.nunique()
        )
    assert 4 <= task_counts[0] <= 8 and list(task_counts[1:]) == [1, 1, 1]


def test_task_retries_do_not_change_results(spark, tmp_path, lopsided, many_blocks):
    assert_rows(
        boxes(fail_once_per_task(lopsided), "key", "id"), boxes(lopsided, "key", "id")
    )
    topic = FolderTopic(str(tmp_path))
    topic.send(as_messages(fail_once_per_task(lopsided)))
    assert_rows(
        topic.read(spark).select("message_key", "payload"), as_messages(lopsided)
    )
