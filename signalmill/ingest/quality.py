"""Data quality reports for incoming data: rows dropped in cleaning, schema drift and carrier spelling variants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.text import canonical_name, is_blank
from signalmill.operators.cleaning import has_blank_postal, is_clean, is_missing
from signalmill.schemas import RECORD_FIELDS
from signalmill.sources.messages import JSON_OPTIONS, is_json_object, payload_text

JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
# No JSON value other than a marked string starts with this letter.
STRING_MARKER = "s"


def summarize_cleaning_losses(measurements: DataFrame) -> DataFrame:
    """Count input rows, rows missing each field, and clean rows per arrival date and carrier."""
    return measurements.groupBy(F.to_date("arrived_at").alias("day"), "operator").agg(
        F.count("*").alias("rows_in"),
        F.count_if(is_missing("postal_code") | has_blank_postal()).alias("no_postal"),
        F.count_if(is_missing("signal")).alias("no_signal"),
        F.count_if(is_missing("precision")).alias("no_precision"),
        F.count_if(is_missing("status")).alias("no_status"),
        F.count_if(is_clean()).alias("rows_clean"),
    )


def _infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a value read as text, with strings marked. Spark returns a bare NaN in quotes."""
    return (
        F.when(value.isNull(), "null")
        .when(value.isin('"NaN"', f"{STRING_MARKER}NaN"), "nan")
        .when(value.startswith(STRING_MARKER), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("number")
    )


def _deduplicate_json_keys(json_map: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping only the last occurrence of each key."""
    entries = F.map_entries(json_map)
    keys = F.map_keys(json_map)
    last_entries = F.filter(
        entries,
        lambda entry, i: F.array_position(F.reverse(keys), entry.key)
        == F.size(keys) - i,
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        last_entries
    )


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Count messages per top-level JSON key and value type, with first-seen and last-seen timestamps.

    This exposes drift that the fixed schema hides: misspelled keys, new keys and numbers sent as strings.
    """
    text = payload_text()
    # "12" and 12 are identical once parsed as STRING, so first prefix every JSON string, including keys, with a marker.
    marked_json = F.regexp_replace(text, JSON_STRING_PATTERN, f'"{STRING_MARKER}$1"')
    return (
        messages.filter(is_json_object(text))
        .select(
            "arrived_at",
            F.from_json(marked_json, "MAP<STRING, STRING>", JSON_OPTIONS).alias(
                "members"
            ),
        )
        .select("arrived_at", F.inline(_deduplicate_json_keys(F.col("members"))))
        .groupBy(
            F.substr("key", F.lit(2)).alias("field"),
            _infer_json_type(F.col("value")).alias("kind"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field").isin(*RECORD_FIELDS))
    )


def find_spelling_variants(measurements: DataFrame) -> DataFrame:
    """Map each carrier spelling to the most frequent variant that differs only in case, padding or Unicode form."""
    name_window = Window.partitionBy("canonical")
    most_frequent = F.min_by("operator", F.struct(-F.col("row_count"), "operator"))
    return (
        measurements.filter(~is_blank(F.col("operator")))
        .groupBy("operator")
        .agg(F.count("*").alias("row_count"))
        .select(
            "operator",
            canonical_name(F.col("operator")).alias("canonical"),
            "row_count",
        )
        .withColumns(
            {
                "preferred": most_frequent.over(name_window),
                "spellings": F.count("*").over(name_window),
            }
        )
    )
