"""Shared infrastructure for streaming jobs: checkpointing, triggers and exactly-once writes."""

import uuid
from collections.abc import Callable
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from signalmill.functions.times import format_interval
from signalmill.schemas import BATCH_INTERVAL
from signalmill.session import is_local, settings
from signalmill.sources.hourly import HOUR_FOLDER_GLOB, write_hourly
from signalmill.sources.snapshots import ChangeTable, SnapshotTable
from signalmill.sources.storage import Folder, OutputFolder, Writer
from signalmill.sources.tables import read_or_empty
from signalmill.sources.topics import SEND_FOLDER_GLOB, FolderTopic, Topic

BatchHandler = Callable[[DataFrame, int], None]
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Default to one shuffle partition per core in local mode, instead of 200.

    Each state partition writes files in every micro-batch, so extra partitions are costly.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
    return {}


class StreamJob:
    """A named streaming job that stores its checkpoints, state and tables in ``WORK_FOLDER/NAME``.

    A job restarted with the same name resumes from its checkpoint. It triggers a micro-batch every ``interval``;
    with ``interval=None`` it processes all available data and then stops. An error in a batch stops the
    job, and that batch is retried on the next start.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        work_folder: str,
        interval: timedelta | None = BATCH_INTERVAL,
    ):
        self.spark = spark
        self.name = name
        self.interval = interval
        self._folder = Folder(spark, f"{work_folder.rstrip('/')}/{name}")
        self._tables: dict[str, OutputFolder] = {}
        self._latest_writes: dict[str, str] = {}

    @cached_property
    def _identity(self) -> str:
        """A unique ID stored with the checkpoint. Batch IDs alone are ambiguous, as a new checkpoint resets them."""
        if not self._folder.subfolders("progress/identity"):
            self._folder.create(f"progress/identity/{uuid.uuid4().hex}")
        return self._folder.subfolders("progress/identity")[0]

    def table_path(self, table_name: str) -> str:
        """Return the path of one of the job's tables."""
        return self._folder.path_of(table_name)

    def read(self, table_name: str, schema: str) -> DataFrame:
        """Read the rows appended to one of the job's tables so far."""
        return read_or_empty(self.spark, self.table_path(table_name), schema)

    def snapshots(self, table_name: str, schema: str) -> SnapshotTable:
        """Return a keyed snapshot table. Batch ``n`` reads the version before ``n`` and writes version ``n``."""
        return SnapshotTable(self.spark, self.table_path(table_name), schema)

    def change_table(
        self, table_name: str, schema: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> ChangeTable:
        """Like :meth:`snapshots`, for a table that is too large to rewrite in every batch."""
        return ChangeTable(self.spark, self.table_path(table_name), schema, merge_fn)

    def start(
        self, writer: DataStreamWriter, step: str = "main", catch_up: bool = False
    ) -> StreamingQuery:
        """Start a streaming query with this job's trigger. Each ``step`` has its own checkpoint."""
        if catch_up or self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.interval))
        with settings(self.spark, _stream_settings(self.spark)):
            return writer.option(
                "checkpointLocation", self._folder.path_of(f"progress/{step}")
            ).start()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        cache: bool = True,
    ) -> StreamingQuery:
        """Call ``handler`` on each non-empty micro-batch.

        Batches are cached by default. Set ``cache=False`` if there is no aggregation and each batch is read once.
        """

        def process_uncached(batch_df: DataFrame, batch_id: int) -> None:
            if not batch_df.isEmpty():
                handler(batch_df, batch_id)

        def process_cached(batch_df: DataFrame, batch_id: int) -> None:
            try:
                if batch_df.persist().count():
                    handler(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        return self.start(
            stream_df.writeStream.outputMode(mode).foreachBatch(
                process_cached if cache else process_uncached
            )
        )

    def to_table(self, stream_df: DataFrame, table_name: str) -> StreamingQuery:
        """Append a stream to one of the job's tables using Spark's exactly-once file sink."""
        return self.start(
            stream_df.writeStream.format("parquet").option(
                "path", self.table_path(table_name)
            ),
            table_name,
        )

    def skip_backlog(self, stream_df: DataFrame) -> None:
        """Before the job's first run, advance the checkpoint past all existing source data without reading it.

        Later calls are no-ops, so data that arrives while the job is stopped is still processed.
        """
        if not self._folder.exists("progress/main"):
            self._folder.create("progress/skipping")
        if self._folder.exists("progress/skipping"):
            noop_writer = stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: None
            )
            self.start(noop_writer, catch_up=True).awaitTermination()
            self._folder.move("progress/skipping", "progress/skipped")

    def append(self, df: DataFrame, path: str, batch_id: int) -> None:
        """Idempotently append a batch to a Parquet directory, so retries do not create duplicates."""
        self._append_once(path, batch_id, df.write.parquet, "*.parquet")

    def append_hourly(self, df: DataFrame, path: str, batch_id: int) -> None:
        """Like :meth:`append`, for a lake table partitioned hourly by ``written_at``."""
        self._append_once(
            path,
            batch_id,
            lambda staging_dir: write_hourly(df, staging_dir),
            f"{HOUR_FOLDER_GLOB}/*.parquet",
        )

    def send(self, messages: DataFrame, topic: Topic, batch_id: int) -> None:
        """Like :meth:`append`, for a topic. Kafka delivery is at-least-once, so a retry may send duplicates."""
        if isinstance(topic, FolderTopic):
            self._append_once(
                topic.path,
                batch_id,
                topic.writer(messages),
                f"{SEND_FOLDER_GLOB}/*.parquet",
            )
        else:
            topic.send(messages)

    def _append_once(
        self, path: str, batch_id: int, write_fn: Writer, pattern: str
    ) -> None:
        if path not in self._tables:
            self._tables[path] = OutputFolder(self.spark, path)
        write_name = f"{self._identity}-{batch_id}"
        self._tables[path].append_once(write_name, write_fn, pattern)
        # Only the latest batch can be retried, so the previous commit marker is safe to delete.
        if self._latest_writes.get(path, write_name) != write_name:
            self._tables[path].release(self._latest_writes[path])
        self._latest_writes[path] = write_name
