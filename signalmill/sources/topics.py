"""Message sources and sinks backed by a Parquet directory or a Kafka topic.

Both accept ``(message_key, payload)`` rows and return ``MESSAGE_SCHEMA`` rows. A failed send raises an exception.
"""

import secrets
import uuid
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.times import to_utc_ntz, utc_now
from signalmill.schemas import MESSAGE_SCHEMA
from signalmill.sources.file_streams import file_stream
from signalmill.sources.storage import OutputFolder, Writer

SEND_FOLDER_GLOB = "shard=*/send=*"
# Number of low bits of a Kafka message ID that hold the offset. The high bits hold the partition.
OFFSET_BITS = 44
# Limit the micro-batch size when processing a backlog, so a failure reprocesses only one batch.
BATCH_BYTES = 16 * 2**30
# Assumed message size (the Kafka source rate-limits by message count) and maximum messages per Spark task.
MESSAGE_BYTES, TASK_MESSAGES = 256, 500_000


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. As on a broker, messages with the same key go to the same shard.

    Streaming reads are rate-limited by ``files_per_batch`` if set, otherwise by ``batch_bytes``.
    """

    path: str
    files_per_batch: int | None = None
    shards: int = 4
    batch_bytes: int = BATCH_BYTES

    def writer(self, messages: DataFrame) -> Writer:
        """Return a writer that adds an ID and arrival timestamp to each message and partitions by shard.

        Each task writes its own files to the shard directories. There is no shuffle, so a high-volume carrier
        does not cause task skew.
        """
        # IDs increase in row order. A random base avoids collisions with IDs from other sends.
        base_id = secrets.randbits(62)
        sharded_df = messages.select(
            (base_id + F.monotonically_increasing_id()).alias("message_id"),
            "message_key",
            utc_now().alias("arrived_at"),
            "payload",
            F.pmod(F.hash("message_key"), F.lit(self.shards)).alias("shard"),
            F.lit(base_id).alias("send"),
        )
        return sharded_df.write.partitionBy("shard", "send").parquet

    def send(self, messages: DataFrame) -> None:
        """Publish messages to the topic. Safe for concurrent producers."""
        folder = OutputFolder(messages.sparkSession, self.path)
        write_name = uuid.uuid4().hex
        # Moving whole directories takes one move per shard, regardless of the file count.
        folder.append_once(write_name, self.writer(messages), SEND_FOLDER_GLOB)
        folder.release(write_name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        reader = spark.read.schema(MESSAGE_SCHEMA)
        return reader.parquet(
            self.path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, starting from the earliest message."""
        reader = file_stream(spark, MESSAGE_SCHEMA).option(
            "pathGlobFilter", "*.parquet"
        )
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
                self.path
            )
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's ``spark-sql-kafka`` package must be on the classpath."""

    servers: str
    name: str
    batch_bytes: int = BATCH_BYTES

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to the ``key`` and ``value`` columns that the Kafka connector expects."""
        return messages.select(
            F.col("message_key").alias("key"), F.col("payload").alias("value")
        )

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. Null keys become ``unkeyed`` and null values become empty payloads."""
        partition_bits = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS)
        return records.select(
            (partition_bits + F.col("offset")).alias("message_id"),
            F.coalesce(F.col("key").cast("string"), F.lit("unkeyed")).alias(
                "message_key"
            ),
            to_utc_ntz(F.col("timestamp")).alias("arrived_at"),
            F.coalesce("value", F.lit(b"")).alias("payload"),
        )

    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(TASK_MESSAGES),
        }

    def send(self, messages: DataFrame) -> None:
        """Publish messages to the topic with at-least-once delivery."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        self.to_records(messages).write.format("kafka").options(**options).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the broker still retains."""
        return self.from_records(
            spark.read.format("kafka").options(**self._subscription()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, starting from the earliest offsets."""
        reader = spark.readStream.format("kafka").options(**self._subscription())
        return self.from_records(
            reader.option(
                "maxOffsetsPerTrigger", self.batch_bytes // MESSAGE_BYTES + 1
            ).load()
        )


Topic = FolderTopic | KafkaTopic


def open_topic(uri: str, batch_bytes: int = BATCH_BYTES) -> Topic:
    """Return a :class:`KafkaTopic` for ``kafka://HOST:PORT/NAME``, or a :class:`FolderTopic` for any other path."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        return KafkaTopic(parsed_uri.netloc, parsed_uri.path.strip("/"), batch_bytes)
    return FolderTopic(uri, batch_bytes=batch_bytes)
