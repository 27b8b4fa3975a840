"""Ingest jobs that run on a data directory. Jobs that write a table take a new output ``folder``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.ingest.column_types import infer_column_types
from signalmill.ingest.duplicates import find_duplicate_files, deduplicate_measurements
from signalmill.ingest.handset_times import normalize_timestamps
from signalmill.ingest.quality import (
    summarize_cleaning_losses,
    profile_message_fields,
    find_spelling_variants,
)
from signalmill.ingest.quarantine import quarantine_log
from signalmill.operators.cleaning import (
    clean_records,
    normalize_records,
    drop_non_numeric_rows,
)
from signalmill.schemas import RECORD_FIELDS
from signalmill.session import output_folder
from signalmill.sources.csv_logs import parse_lines
from signalmill.sources.messages import decode_json
from signalmill.sources.tables import read_log_rows, read_table, store
from signalmill.sources.topics import FolderTopic


def log_csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's column types, as a reader with no null token configured would."""
    log_df = parse_lines(read_table(spark, data_dir, "log_lines"), null_tokens=())
    return infer_column_types(log_df.drop("line_no"), per=["file_id"])


def normalize_log_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the raw log into a typed table with the nine record fields."""
    records_df = normalize_records(
        drop_non_numeric_rows(read_log_rows(spark, data_dir))
    )
    return store(
        records_df.select("row_id", *RECORD_FIELDS),
        output_folder(spark, folder, "typed-log"),
    )


def log_reject_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine log rows that would not reach the KPI tables, and report the first check each one fails."""
    _, rejected_df = quarantine_log(
        read_log_rows(spark, data_dir), output_folder(spark, folder, "quarantine")
    )
    return rejected_df.select("row_id", "reason", "field")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each JSON message into a record and flag malformed messages."""
    decoded_df = decode_json(read_table(spark, data_dir, "stream_messages"))
    return decoded_df.select("message_id", *RECORD_FIELDS, "malformed")


def clean_measurements(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the measurements that have the fields required for the KPIs."""
    return store(
        clean_records(read_table(spark, data_dir, "measurements")),
        output_folder(spark, folder, "clean"),
    )


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many measurements cleaning drops per day and carrier, and which fields cause the drops."""
    return summarize_cleaning_losses(read_table(spark, data_dir, "measurements"))


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types found in the stream messages."""
    return profile_message_fields(read_table(spark, data_dir, "stream_messages"))


def deduplicate_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the earliest arrival of each measurement, and report how often it was sent and archived."""
    deduplicated_df = deduplicate_measurements(
        read_table(spark, data_dir, "measurements")
    )
    stored_df = store(deduplicated_df, output_folder(spark, folder, "readings"))
    return stored_df.select("record_id", "arrived_at", "sends", "copies")


def duplicate_log_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded files that duplicate an earlier upload."""
    return find_duplicate_files(read_table(spark, data_dir, "log_lines"))


def operator_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a carrier in the archive to its canonical name."""
    return find_spelling_variants(read_table(spark, data_dir, "measurements"))


def recover_handset_times(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the archive with normalized handset timestamps, and return the rows that had a non-standard format."""
    normalized_df = normalize_timestamps(read_table(spark, data_dir, "measurements"))
    return (
        store(normalized_df, output_folder(spark, folder, "standard-times"))
        .filter(F.col("time_format") != "standard")
        .select("record_id", "arrived_at", "time_format", "timestamp")
    )
