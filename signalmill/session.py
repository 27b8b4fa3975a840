"""Spark session configuration and the shared checkpoint directory for intermediate results."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streaming jobs checkpoint every micro-batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch can generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression adds significant overhead to short batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Active overrides per (session, config key), newest first, followed by the original value.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "signalmill",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's recommended config. Results do not depend on this config."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _overrides_lock:
        values = _overrides.get((spark, key)) or [spark.conf.get(key, None)]
        spark.conf.set(key, value)
        _overrides[spark, key] = [value, *values]
    try:
        yield
    finally:
        with _overrides_lock:
            values = _overrides.pop((spark, key))
            values.remove(value)
            if len(values) > 1:
                _overrides[spark, key] = values
            if values[0] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[0])


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. Original values are restored even if contexts overlap across threads."""
    with ExitStack() as stack:
        for key, value in values.items():
            stack.enter_context(_override_setting(spark, key, value))
        yield


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="signalmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, requested_path: str | None, label: str) -> str:
    """Log and return a job's output path, defaulting to a unique path under the checkpoint directory."""
    path = requested_path or scratch_folder(spark, label)
    logger.info("Writing %s to %s", label, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
