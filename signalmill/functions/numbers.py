"""Numeric parsing and comparison, with handling for null, NaN and infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts "Infinity", "0x1p3" and "12d".
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# Up to 18 digits always fit in a BIGINT.
INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"
COMPARISON_SCALE = 6


def is_finite(value: Column) -> Column:
    """Return true for a finite number, and false (never null) for null, NaN and either infinity."""
    # Spark orders NaN above infinity.
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that it does not propagate into a mean."""
    return F.when(~F.isnan(value), value)


def to_number(text: Column) -> Column:
    """Parse a decimal string as a finite DOUBLE, or return null. Sign, exponent and padding are allowed."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def is_unconvertible(text: Column) -> Column:
    """Return true for a non-null value that is neither a number nor the missing-value token ``NaN``."""
    return text.isNotNull() & (text != "NaN") & to_number(text).isNull()


def round_for_comparison(value: Column) -> Column:
    """Round a mean or a difference of means to six decimals, so summation order cannot break a tie."""
    return F.round(value, COMPARISON_SCALE)


def exceeds_threshold(difference: Column, threshold: float) -> Column:
    """Check whether a difference of means exceeds the threshold. NaN, as from two infinite means, returns false."""
    return (round_for_comparison(difference) > threshold) & ~F.isnan(difference)
