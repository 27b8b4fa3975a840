"""Validation and cleaning rules for converting log rows to records and selecting the records used in KPIs."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import is_unconvertible, to_number
from signalmill.functions.text import is_all_spaces, is_blank
from signalmill.schemas import LOG_MEASURES, MEASURES, REQUIRED_FIELDS


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from the DataFrame."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"Required columns are absent: {missing_columns}. The input has {df.columns}."
        )


def has_non_numeric_measure(measures: Sequence[str] = LOG_MEASURES) -> Column:
    """Check whether any measure in a log row contains non-numeric text, such as ``weak`` or ``35,0``."""
    return reduce(or_, (is_unconvertible(F.col(name)) for name in measures))


def drop_non_numeric_rows(
    log_df: DataFrame, measures: Sequence[str] = LOG_MEASURES
) -> DataFrame:
    """Drop log rows with a non-numeric measure. Missing measures are allowed."""
    return log_df.filter(~has_non_numeric_measure(measures))


def filter_valid_key(df: DataFrame, key: str = "operator") -> DataFrame:
    """Keep rows with a valid message routing key, meaning one with at least one non-whitespace character."""
    return df.filter(~is_blank(F.col(key)))


def cast_measures(
    log_df: DataFrame, measures: Sequence[str] = LOG_MEASURES
) -> DataFrame:
    """Cast the log's measure columns to DOUBLE. Non-numeric values become null."""
    return log_df.withColumns({name: to_number(F.col(name)) for name in measures})


def normalize_records(log_df: DataFrame) -> DataFrame:
    """Convert log rows to the nine-field record schema, preserving text values and any extra columns."""
    typed_df = cast_measures(log_df).drop("description")
    return typed_df.withColumnsRenamed({"hour": "timestamp", "precission": "precision"})


def is_missing(field: str) -> Column:
    """Check whether a record's field is null or, for a measure, NaN."""
    return F.isnull(field) | F.isnan(field) if field in MEASURES else F.isnull(field)


def is_incomplete(required_fields: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Check whether any required field is missing."""
    return reduce(or_, map(is_missing, required_fields))


def has_blank_postal() -> Column:
    """Check whether the postal code is non-null but empty or all spaces."""
    return is_all_spaces(F.col("postal_code"))


def is_clean() -> Column:
    """Check whether a record passes :func:`clean_records`. The result is never null."""
    return ~is_incomplete() & ~has_blank_postal()


def drop_incomplete(
    records: DataFrame, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop records that are missing a required field."""
    require_columns(records, required_fields)
    return records.filter(~is_incomplete(required_fields))


def filter_nonblank_postal(records: DataFrame) -> DataFrame:
    """Keep records whose postal code contains at least one non-space character."""
    return records.filter(~has_blank_postal())


def clean_records(records: DataFrame) -> DataFrame:
    """Keep records that are complete enough for the KPIs, unmodified. Supports batch and streaming input."""
    return filter_nonblank_postal(drop_incomplete(records))
