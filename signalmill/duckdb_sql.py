"""SQL fragments shared by the packages' ``duckdb_sql`` modules.

Those modules contain a DuckDB reference implementation of each query, written for clarity rather than scale.
The tests compare the Spark jobs against them; the jobs themselves never use them. Each statement is named after
its query in upper case, and reads the tables of a data folder as views.
"""

from signalmill.schemas import LOG_COLUMNS, LOG_HEADER, MEASURES, RECORD_FIELDS

# The characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, yielding null if it is invalid."""
    is_decimal = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"(CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END)"


def is_non_numeric_sql(expr: str) -> str:
    """Return a SQL predicate matching non-null values that are neither a number nor ``NaN``."""
    return f"({expr} IS NOT NULL AND {expr} <> 'NaN' AND {number(expr)} IS NULL)"


def _decode_field_sql(name: str) -> str:
    json_type = f"json_type(body, '$.{name}')"
    text = f"json_extract_string(body, '$.{name}')"
    if name in MEASURES:
        return f"CASE WHEN {json_type} IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR {text} = 'NaN' THEN {text}::FLOAT END"
    return f"""CASE WHEN {json_type} = 'DOUBLE' AND {text} = 'NaN' THEN '"NaN"' ELSE {text} END"""


IS_CLEAN = """coalesce(
    operator IS NOT NULL AND status IS NOT NULL AND replace(postal_code, ' ', '') <> ''
    AND NOT isnan(signal) AND NOT isnan(precision), false)"""
BLANK_OPERATOR = f"coalesce(regexp_full_match(operator, '[{WHITE_SPACE}]*'), true)"
HAS_INVALID_MEASUREMENT = (
    f"({is_non_numeric_sql('signal')} OR {is_non_numeric_sql('precission')})"
)
EVENT_TIME = r"""(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND timestamp NOT LIKE '0000%' THEN TRY_CAST(timestamp AS TIMESTAMP) END)"""

CLEAN_ARCHIVE = f"(SELECT * FROM measurements WHERE {IS_CLEAN})"

_WITHOUT_NULL_TOKEN = ", ".join(
    f"nullif({name}, 'empty_values') AS {name}" for name in LOG_COLUMNS
)
LOG_CELLS = f"(SELECT row_id, {_WITHOUT_NULL_TOKEN} FROM log_rows)"

_CSV_FIELDS = ", ".join(
    f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(LOG_COLUMNS, 1)
)
CSV_RECORDS_WITH_TOKEN = f"""(
    SELECT file_id, line_no, {_CSV_FIELDS}
    FROM (
        SELECT *, [
            CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM log_lines
        WHERE replace(line_text, ' ', '') <> '' AND line_text <> '{LOG_HEADER}'
    )
)"""
CSV_RECORDS = (
    f"(SELECT file_id, line_no, {_WITHOUT_NULL_TOKEN} FROM {CSV_RECORDS_WITH_TOKEN})"
)

DECODED_MESSAGES = f"""(
    SELECT * EXCLUDE (text, body), body IS NULL AS malformed,
        {", ".join(f'{_decode_field_sql(name)} AS "{name}"' for name in RECORD_FIELDS)}
    FROM (
        SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS body
        FROM (SELECT *, try(decode(payload)) AS text FROM stream_messages)
    )
)"""
CLEAN_MESSAGES = f"(SELECT * FROM {DECODED_MESSAGES} WHERE {IS_CLEAN})"
