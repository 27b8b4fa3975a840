"""Skew-tolerant window operations (lag, running total, top k) for groups of any size.

A plain window processes each group in a single task. Here, rows are first range-partitioned by ``(keys, order_by)``
into blocks of similar size, so a hot key spans many blocks. The window runs within each block, and one summary
row per block propagates the result across block boundaries. Keys must not be null, and ``order_by`` must uniquely
identify a row within its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.operators.reshape import column_named
from signalmill.session import materialize

BLOCK = "_block"


def split_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by ``(keys, order_by)`` and add ``BLOCK``, the partition ID, non-decreasing in that order.

    Range boundaries are sampled, so the result is materialized to give every consumer the same boundaries.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            BLOCK, F.spark_partition_id()
        )
    )


def _previous_block_last_rows(blocks: DataFrame, row: Column) -> DataFrame:
    """Return each block's last ``row``, keyed by the next block's ID. Produces one row per shuffle partition."""
    last_rows = blocks.groupBy(BLOCK).agg(F.max(row).alias("tail"))
    sorted_rows = F.sort_array(F.collect_list(F.struct(BLOCK, "tail")))
    next_block_ids = F.slice(sorted_rows[BLOCK], 2, F.size(sorted_rows))
    pairs = last_rows.agg(
        F.arrays_zip(
            sorted_rows["tail"].alias("tail"), next_block_ids.alias(BLOCK)
        ).alias("pairs")
    )
    return pairs.select(F.inline("pairs")).select(BLOCK, "tail.*")


def with_previous(
    blocks: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order_by`` columns, or null for a group's first row."""
    row = F.struct(*order_by)
    boundary_rows = _previous_block_last_rows(
        blocks, F.struct(*keys, row.alias("_handed"))
    )
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order_by)
    return (
        blocks.join(F.broadcast(boundary_rows), [*keys, BLOCK], "left")
        .withColumn("previous", F.coalesce(F.lag(row).over(block_window), "_handed"))
        .drop("_handed")
    )


def block_offsets(blocks: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """Compute cumulative weights ``block_start`` and ``block_end`` per group and block, plus the group's total."""
    group_window = Window.partitionBy(*keys)
    block_end = F.sum("_weight").over(group_window.orderBy(BLOCK))
    return (
        blocks.groupBy(*keys, BLOCK)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            BLOCK,
            (block_end - F.col("_weight")).alias("block_start"),
            block_end.alias("block_end"),
            F.sum("_weight").over(group_window).alias("group_weight"),
        )
    )


def with_running_total(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add ``weight_before``, the group's running total excluding the current row, and its total ``group_weight``.

    To restrict the output to specific blocks, pass their rows from :func:`block_offsets` as ``offsets``.
    """
    if offsets is None:
        offsets = block_offsets(blocks, keys, weight)
    running_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.join(offsets, [*keys, BLOCK])
        .withColumn(
            "weight_before",
            F.col("block_start") + F.sum(weight).over(running_window) - weight,
        )
        .drop("block_start", "block_end")
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    No blocks are needed: Spark pushes the limit below the shuffle, so each task emits at most ``k`` rows
    per group. This applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def preview(
    df: DataFrame, order_by: Sequence[str], n: int = 5, last: bool = False
) -> DataFrame:
    """Return the first or last ``n`` rows by ``order_by``, with an ascending 1-based row number in ``place``.

    Each task keeps only its top ``n`` rows, which avoids sorting or shuffling the full table.
    """
    other_columns = [column_named(name) for name in df.columns if name not in order_by]
    return (
        df.orderBy(*order_by, ascending=not last)
        .limit(n)
        .agg(
            F.sort_array(F.collect_list(F.struct(*order_by, *other_columns))).alias(
                "chosen"
            )
        )
        .select(F.posexplode("chosen").alias("index", "row"))
        .select(
            (F.col("index") + 1).alias("place"),
            *(F.col("row")[name].alias(name) for name in df.columns),
        )
    )
