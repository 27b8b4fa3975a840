"""Replay an archived table through a streaming job to reproduce what it would have reported at the time.

Archive files are unordered, but stateful jobs need rows in arrival order.
The table is therefore split into consecutive time ranges, which the job processes sequentially.
"""

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalmill.functions.times import epoch_micros
from signalmill.session import scratch_folder
from signalmill.sources.file_streams import file_stream
from signalmill.sources.storage import Folder, OutputFolder
from signalmill.streaming.job import StreamJob

Starter = Callable[[StreamJob, DataFrame], StreamingQuery]

ROWS_PER_BATCH = 500_000_000
# Make even a small replay resume from a checkpoint once, as the live job will have to.
MIN_TIME_RANGES = 2
BOUNDARY_ACCURACY = 100
# Cap rows per file: scans are split by bytes, and large numbers of identical rows compress to almost nothing.
ROWS_PER_FILE = 1_000_000


def _with_time_range(archive: DataFrame, num_ranges: int) -> DataFrame:
    """Bucket rows into arrival-time ranges with similar row counts, adding the zero-based index as ``stretch``."""
    with_arrival = archive.withColumn(
        "_arrival", epoch_micros(F.col("arrived_at")).cast("double")
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    quantiles = with_arrival.agg(
        F.percentile_approx("_arrival", probabilities, BOUNDARY_ACCURACY * num_ranges)
    ).first()[0]
    boundaries = sorted({quantile + 1 for quantile in quantiles or [0.0]})
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_arrival",
        outputCol="stretch",
    )
    return bucketizer.transform(with_arrival).select(
        *archive.columns, F.col("stretch").cast("int")
    )


def replay(
    job: StreamJob,
    archive: DataFrame,
    start: Starter,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> None:
    """Replay an archive through a new job in ``arrived_at`` order, with one batch per time range.

    The job stops after each range and resumes from its checkpoint for the next. The archive is copied
    once, without a shuffle, so select only the columns that the job needs.
    """
    if job.interval is not None:
        raise ValueError(
            "A replay needs a job that ends when it has caught up: pass interval=None."
        )
    num_ranges = max(MIN_TIME_RANGES, math.ceil(archive.count() / rows_per_batch))
    scratch = OutputFolder(job.spark, scratch_folder(job.spark, "replay"))
    writer = (
        _with_time_range(archive, num_ranges)
        .write.partitionBy("stretch")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
    )
    staging = Folder(
        job.spark, scratch.path_of(scratch.write_once("copy", writer.parquet))
    )
    reader = file_stream(job.spark, archive.schema)
    for range_id in range(num_ranges):
        if staging.exists(f"stretch={range_id}"):
            staging.move(f"stretch={range_id}", f"delivered/{range_id}")
            start(job, reader.parquet(staging.path_of("delivered"))).awaitTermination()
    scratch.release("copy")
