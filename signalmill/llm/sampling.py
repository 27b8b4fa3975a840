"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.operators.joins import lookup_join
from signalmill.session import materialize


def sample_by_label(
    df: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample distinct ``(text, label)`` pairs by content hash, up to ``max_rows`` and ``max_bytes``.

    Labels are sampled approximately round-robin, so rare labels are included in full before common ones fill the rest.
    Rows with a null label or a null or empty text are dropped. Texts are never truncated; any that exceed the remaining
    byte budget are skipped.
    """
    valid_df = df.filter(F.col(label_col).isNotNull() & (F.col("text") != ""))
    examples = valid_df.select(
        "text",
        F.col(label_col).alias("label"),
        F.xxhash64("text", label_col).alias("draw"),
    )
    hashes = materialize(
        examples.select(
            "draw", "label", F.octet_length("text").alias("bytes")
        ).distinct()
    )
    # Estimate each row's rank within its label from the normalised hash to avoid sorting a whole label in one task.
    rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = (
        lookup_join(hashes, hashes.groupBy("label").count(), ["label"])
        .orderBy(rank, "draw")
        .limit(max_rows)
    )
    selected_hashes, remaining_bytes = [], max_bytes
    for content_hash, size in candidates.select("draw", "bytes").collect():
        if size <= remaining_bytes:
            selected_hashes.append(content_hash)
            remaining_bytes -= size
    selected_df = df.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = (
        examples.join(F.broadcast(selected_df), "draw", "left_semi")
        .distinct()
        .toArrow()
    )
    return sample.sort_by("draw").select(["text", "label"])
