"""Recover dead letters that were rejected only for formatting errors, and add them to the lake exactly once.

A run first persists its plan: all messages from files that contain a recoverable one, with their repaired records.
Later steps depend only on that plan and are idempotent, so the next run completes an interrupted one. Files with no
recoverable message are not rewritten, and the job that collects dead letters may keep running.
"""

import uuid
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.operators.cleaning import is_clean
from signalmill.operators.joins import Lookup
from signalmill.operators.reshape import union_by_name
from signalmill.schemas import MEASURES, RECORD_FIELDS, RECORD_SCHEMA
from signalmill.session import settings
from signalmill.sources.messages import (
    JSON_NUMBER,
    JSON_OPTIONS,
    is_json_object,
    payload_text,
    quote_numbers,
)
from signalmill.sources.storage import Folder, OutputFolder, escape_glob
from signalmill.sources.tables import empty_table, read_or_empty
from signalmill.streaming.intake import DEAD_LETTER_SCHEMA
from signalmill.streaming.job import StreamJob
from signalmill.streaming.kpi_job import (
    arrival_hour,
    read_operator_table,
    read_status_table,
    write_kpi_batch,
)

REDRIVE_RUNS_DIR = "_redrives"
# Key misspellings used by some producers. Each is a fallback, read only when the correct key is absent.
MISSPELT_KEYS = {"operator": "Operator", "precision": "precission"}
JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"
PLAN_SCHEMA = f"{DEAD_LETTER_SCHEMA}, file STRING, {RECORD_SCHEMA}, recovered BOOLEAN"


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Parse each payload leniently, adding the record fields and a ``recovered`` flag for clean records.

    Accepts an object wrapped in a single-element array, known key misspellings and quoted numeric measures.
    """
    text = F.regexp_replace(payload_text(), JSON_ARRAY_PATTERN, "$1")
    values = F.col("_values")
    quoted_json = quote_numbers(text, [*RECORD_FIELDS, *MISSPELT_KEYS.values()])
    parsed = F.when(
        is_json_object(text),
        F.from_json(quoted_json, "MAP<STRING, STRING>", JSON_OPTIONS),
    )

    def extract_field(name: str) -> Column:
        value = F.when(F.map_contains_key(values, name), values[name]).otherwise(
            values[MISSPELT_KEYS.get(name, name)]
        )
        return (
            F.when(value.rlike(rf"\A{JSON_NUMBER}\z"), value.cast("float"))
            if name in MEASURES
            else value
        )

    # The explode acts as an optimizer barrier, so the payload is parsed only once.
    records = dead_letters.withColumn("_values", F.explode(F.array(parsed)))
    records = records.withColumns({name: extract_field(name) for name in RECORD_FIELDS})
    return records.withColumn("recovered", is_clean()).drop("_values")


def _write_plan(plan: DataFrame, path: str) -> None:
    """Write the plan partitioned by outcome, so that a filter on ``recovered`` can skip whole files."""
    # Concurrent writers let a task keep a file open for each outcome, which avoids sorting its rows first.
    with settings(plan.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        plan.withColumn("outcome", F.col("recovered")).write.partitionBy(
            "outcome"
        ).parquet(path)


def _read_plans(runs: OutputFolder, folders: list[str]) -> DataFrame:
    paths = [escape_glob(runs.path_of(folder)) for folder in folders]
    reader = runs.spark.read.schema(PLAN_SCHEMA).option("recursiveFileLookup", True)
    return reader.parquet(*paths) if paths else empty_table(runs.spark, PLAN_SCHEMA)


def _execute_plans(table: Folder, runs: OutputFolder, lake_root: str) -> None:
    # Spark bin-packs files by size, which would concentrate the small files of recovered messages in a few tasks.
    task_per_file_conf = {
        "spark.sql.files.openCostInBytes": table.spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
    }
    for run_id, folder in runs.finished_writes().items():
        if runs.exists(f"{run_id}/done"):
            continue
        plan = _read_plans(runs, [folder])
        job = StreamJob(table.spark, run_id, runs.path)
        recovered = plan.filter("recovered")
        with settings(table.spark, task_per_file_conf):
            write_kpi_batch(
                job, recovered.withColumn("written_at", arrival_hour()), 0, lake_root
            )
            job.append(
                plan.filter("NOT recovered").drop("file", "recovered", *RECORD_FIELDS),
                table.path,
                0,
            )
        files = (
            unquote(row.file) for row in recovered.select("file").distinct().collect()
        )
        table.move_missing(
            {file: f"{REDRIVE_RUNS_DIR}/{run_id}/superseded/{file}" for file in files}
        )
        runs.create(f"{run_id}/done")


def redrive_dead_letters(
    spark: SparkSession, dead_letter_path: str, lake_root: str
) -> None:
    """Move recoverable dead letters into both KPI tables, partitioned by arrival hour. Do not run concurrently."""
    table = Folder(spark, dead_letter_path)
    runs = OutputFolder(spark, f"{dead_letter_path}/{REDRIVE_RUNS_DIR}")
    _execute_plans(table, runs, lake_root)
    if table.exists():
        dead_letters = read_or_empty(spark, table.path, DEAD_LETTER_SCHEMA).withColumn(
            "file", F.col("_metadata.file_name")
        )
        files = Lookup(
            repair_dead_letters(dead_letters)
            .filter("recovered")
            .select("file")
            .distinct()
        )
        if not files.table.isEmpty():
            runs.write_once(
                uuid.uuid4().hex,
                partial(
                    _write_plan,
                    repair_dead_letters(
                        files.join(dead_letters, ["file"], "left_semi")
                    ),
                ),
            )
            _execute_plans(table, runs, lake_root)


def redrive_report(
    spark: SparkSession, dead_letter_path: str, lake_root: str
) -> DataFrame:
    """Return hourly ``recovered`` and ``still_dead`` message counts, with the current totals of both KPI tables."""
    runs = OutputFolder(spark, f"{dead_letter_path}/{REDRIVE_RUNS_DIR}")
    recovered = _read_plans(runs, list(runs.finished_writes().values())).filter(
        "recovered"
    )
    unrecovered = read_or_empty(spark, dead_letter_path, DEAD_LETTER_SCHEMA).withColumn(
        "recovered", F.lit(False)
    )
    outcomes = (
        df.select(arrival_hour().alias("folder_hour"), "recovered")
        for df in (recovered, unrecovered)
    )
    return (
        union_by_name(
            *outcomes,
            read_operator_table(spark, lake_root),
            read_status_table(spark, lake_root),
        )
        .groupBy("folder_hour")
        .agg(
            F.count_if(F.col("recovered")).alias("recovered"),
            F.count_if(~F.col("recovered")).alias("still_dead"),
            F.zeroifnull(F.sum("n")).alias("operator_table_n"),
            F.zeroifnull(F.sum("status_count")).alias("status_table_n"),
            F.try_divide(F.sum("signal_sum"), F.sum("n")).alias("avg_signal_strength"),
            F.try_divide(F.sum("precision_sum"), F.sum("n")).alias("avg_precision"),
        )
    )
