"""Helpers for running this package's NumPy code in Spark's Python workers, on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import signalmill
from signalmill.session import scratch_folder
from signalmill.sources.storage import Folder

SLICE_BYTES = 2**20
SLICE_ROWS = 2**13

# Output columns in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence[pa.Array | np.ndarray | list]


@cache
def ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per session, so it does not have to be installed there."""
    package_dir = Path(signalmill.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder, _, name = f"{scratch_folder(spark, package_dir.name)}.zip".rpartition("/")
    staging_folder = Folder(spark, folder)
    staging_folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{staging_folder.full_path()}/{name}")


def bounded_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of ``texts`` within ``max_bytes`` and ``max_rows``. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    end_offsets, start = np.cumsum(sizes), 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets, end_offsets[start] - sizes[start] + max_bytes, "right"
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, casting each to its type in ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    # Arrow's allocator would otherwise retain the memory freed during this batch for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's record batches, producing any number of output batches."""
    ship_package(df.sparkSession)
    pa_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, pa_schema) for cols in transform(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to batches with up to about ``max_bytes`` in their ``text`` column."""

    def transform_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in bounded_slices(batch["text"], max_bytes):
                yield transform(batch[chunk])

    return map_partitions(df, transform_slices, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each group as a single batch. The caller must choose keys that bound the group size."""
    ship_package(df.sparkSession)
    pa_schema = arrow_schema(schema)

    def transform_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _to_record_batch(
                    transform(pa.concat_batches(group.to_batches())), pa_schema
                )
            ]
        )

    return df.groupBy(*keys).applyInArrow(transform_group, schema)


def _repartition_by_shard(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    num_partitions = min(num_shards, shuffle_partitions(df.sparkSession))
    return df.withColumn(key, df[key].cast("int")).repartitionById(num_partitions, key)


def map_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Run :func:`map_groups` on equal-sized shards numbered from 0, assigned round-robin to avoid hash skew."""
    return map_groups(
        _repartition_by_shard(df, key, num_shards), [key], transform, schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    transform: Callable[[pa.RecordBatch, pa.Table], Columns],
    schema: str,
    num_shards: int | None = None,
) -> DataFrame:
    """Apply ``transform`` to each cogroup, like :func:`map_groups`, or :func:`map_shards` if ``num_shards`` is set.

    Every key in ``right_df`` must also be present in ``left_df``.
    """
    ship_package(left_df.sparkSession)
    pa_schema = arrow_schema(schema)
    if num_shards:
        left_df = _repartition_by_shard(left_df, key, num_shards)
        right_df = _repartition_by_shard(right_df, key, num_shards)

    def transform_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _to_record_batch(
                    transform(pa.concat_batches(left.to_batches()), right), pa_schema
                )
            ]
        )

    return (
        left_df.groupBy(key)
        .cogroup(right_df.groupBy(key))
        .applyInArrow(transform_cogroup, schema)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
