"""Message wire format: one UTF-8 JSON object per measurement record, keyed by carrier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.schemas import RECORD_FIELDS, RECORD_SCHEMA, TEXT_FIELDS

# Standard JSON, except that some producers write an unquoted NaN for a missing value.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
OBJECT_START = r"\A[ \t\r\n]*\{"
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def encode_json(records_df: DataFrame) -> DataFrame:
    """Serialize each record to ``(message_key, payload)``. All nine fields are written, including nulls."""
    text = F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
    return records_df.select(
        F.col("operator").alias("message_key"), text.cast("binary").alias("payload")
    )


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def quote_numbers(text: Column, keys: Sequence[str]) -> Column:
    """Quote the numeric values of ``keys`` so the parser does not normalize ``4471.50`` to ``4471.5``."""
    # The lookahead limits key matching to keys followed by a number, which avoids most of the regex cost.
    value_prefix = rf'"(?=\s*+:\s*+[-0-9])(?<="(?:{"|".join(keys)})")\s*+:\s*+'
    return F.regexp_replace(
        text, rf"({value_prefix})({JSON_NUMBER})(?=\s*+[,}}])", '$1"$2"'
    )


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON object. The result is never null.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a sentinel holding its hash. The sentinel is the second element only if there is no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    second_element = F.get(
        F.from_json(wrapped_json, "ARRAY<STRUCT<seal: STRING>>", JSON_OPTIONS), 1
    )
    return (
        text.isNotNull()
        & text.rlike(OBJECT_START)
        & second_element["seal"].eqNullSafe(sentinel)
    )


def decode_json(messages_df: DataFrame) -> DataFrame:
    """Parse each payload, adding the nine record fields and a ``malformed`` flag. Supports batch and streaming.

    A payload that is not exactly one JSON object is malformed and all nine fields are null. Otherwise, unknown keys
    are ignored, missing keys are null, numbers in string fields keep their original formatting, and a measurement
    that is not a JSON number becomes null without affecting other fields.
    """
    text = payload_text()
    options = {**JSON_OPTIONS, "columnNameOfCorruptRecord": "_flawed"}
    parsed = F.from_json(
        quote_numbers(text, TEXT_FIELDS), f"{RECORD_SCHEMA}, _flawed STRING", options
    )
    record = F.col("_record")
    # Fast path: most payloads parse cleanly and end at their first closing brace, so they need no second parse.
    ends_at_first_brace = (
        F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length("payload") - 1
    )
    is_simple_object = (
        record.isNotNull() & record["_flawed"].isNull() & ends_at_first_brace
    )
    # explode() blocks predicate pushdown, so downstream filters do not re-evaluate these expressions.
    return (
        messages_df.select("*", F.explode(F.array(parsed)).alias("_record"))
        .select(
            "*",
            F.explode(F.array(is_simple_object | is_json_object(text))).alias(
                "_is_object"
            ),
        )
        .select(
            *messages_df.columns,
            *(
                F.when(F.col("_is_object"), record[name]).alias(name)
                for name in RECORD_FIELDS
            ),
            (~F.col("_is_object")).alias("malformed"),
        )
    )


def to_measurements(messages_df: DataFrame) -> DataFrame:
    """Convert messages to archive rows: ``record_id``, ``arrived_at`` and the nine record fields, without cleaning."""
    return decode_json(messages_df).select(
        F.col("message_id").alias("record_id"), "arrived_at", *RECORD_FIELDS
    )
