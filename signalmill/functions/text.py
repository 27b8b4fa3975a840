"""String validation and normalization for carrier names and postal codes."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

POSTAL_CODE_DIGITS = 5


def is_blank(text: Column) -> Column:
    """Return true if the string is null, empty or only Unicode whitespace, including tabs and no-break spaces."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def is_all_spaces(text: Column) -> Column:
    """Return true if the string is empty or contains only U+0020. Tabs do not count as spaces."""
    return F.trim(text) == ""


def canonical_name(text: Column) -> Column:
    """Normalize a string to Unicode NFC, trim surrounding whitespace and convert it to lower case.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct names, not every row.
    """

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.lower(
        F.regexp_replace(
            normalize_nfc(text), r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""
        )
    )


def repaired_postal_code(text: Column) -> Column:
    """Restore a postal code parsed as a number: ``4471`` and ``4471.0`` become ``04471``; ``nan`` becomes null."""
    digits = F.regexp_extract(
        text, rf"\A *([0-9]{{1,{POSTAL_CODE_DIGITS}}})(\.0)? *\z", 1
    )
    return F.when(digits != "", F.lpad(digits, POSTAL_CODE_DIGITS, "0"))
