"""Lookup joins for DataFrames with heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.session import materialize

BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 32
# Target row count per join task. A key with more rows than this is a hot key.
TASK_ROWS = 2_000_000
# Maximum number of keys to salt. Any key ranked lower has too small a share of the rows to cause a straggler.
HOT_KEYS = 100_000


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Conservatively estimate the in-memory size as the JSON byte length plus a fixed overhead per row."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its row count. Other keys are not salted.

    ``rows`` is scanned twice because it is first counted by key. Lookup rows are replicated only for hot keys.
    """
    key = F.xxhash64(*join_keys)
    hot_keys = materialize(
        rows.groupBy(key.alias("_key"))
        .agg(F.ceil(F.count("*") / task_rows).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(HOT_KEYS)
    )
    if hot_keys.isEmpty():
        return rows.join(lookup.hint("merge"), list(join_keys), how)
    rows, lookup = (
        df.withColumn("_key", key).join(F.broadcast(hot_keys), "_key", "left")
        for df in (rows, lookup)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % num_salts).drop(
        "_key", "_salts"
    )
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_key", "_salts")
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


class Lookup:
    """A lookup table that is materialized and sized once for reuse across joins."""

    def __init__(self, table: DataFrame, broadcast_bytes: int = BROADCAST_BYTES):
        self.table = materialize(table)
        self.fits_in_memory = _estimate_size_bytes(self.table) <= broadcast_bytes

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast hint if it fits in memory, else a merge hint. For joins without skew."""
        return self.table.hint("broadcast" if self.fits_in_memory else "merge")

    def join(
        self, rows: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the table. Broadcast it to avoid a shuffle if it fits in memory, else salt hot keys."""
        if self.fits_in_memory:
            return rows.join(self.hinted(), list(join_keys), how)
        return salted_join(rows, self.table, join_keys, how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` to a smaller lookup table without sending all rows of a hot key to one task.

    ``how`` is inner, left, left_semi or left_anti. Use :class:`Lookup` to reuse a table across joins.
    """
    return Lookup(lookup, broadcast_bytes).join(rows, join_keys, how)


def filter_by_batch_keys(
    table: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large table to a batch's distinct keys. The table is not shuffled if the keys fit in memory."""
    return table.join(
        Lookup(batch_df.select(*join_keys).distinct()).hinted(),
        list(join_keys),
        "left_semi",
    )
