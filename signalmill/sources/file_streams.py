"""Read a directory as a streaming file source."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, schema: StructType | str) -> DataStreamReader:
    """Return a stream reader that discovers new files recursively and processes each one once.

    Overrides ``maxFileAge`` because by default Spark silently ignores files over a week older than the newest file.
    """
    return spark.readStream.schema(schema).options(
        maxFileAge="36500d", recursiveFileLookup="true"
    )
