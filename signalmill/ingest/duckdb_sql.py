"""DuckDB reference SQL for the ingest queries."""

from signalmill.duckdb_sql import (
    HAS_INVALID_MEASUREMENT,
    BLANK_OPERATOR,
    CLEAN_ARCHIVE,
    CSV_RECORDS,
    CSV_RECORDS_WITH_TOKEN,
    DECODED_MESSAGES,
    EVENT_TIME,
    IS_CLEAN,
    LOG_CELLS,
    WHITE_SPACE,
    number,
    is_non_numeric_sql,
)
from signalmill.schemas import LOG_COLUMNS, RECORD_FIELDS

PUBLISH_LOGS_STRICT = f"""
WITH judged AS (
    SELECT *, min(line_no) FILTER ({HAS_INVALID_MEASUREMENT}) OVER (PARTITION BY file_id ORDER BY line_no) AS stopped
    FROM {CSV_RECORDS}
)
SELECT file_id,
    count(line_no) FILTER (stopped IS NULL AND NOT {BLANK_OPERATOR}) AS published,
    count(line_no) FILTER (stopped IS NULL AND {BLANK_OPERATOR}) AS skipped,
    count(stopped) AS unsent,
    min(stopped) AS stopped_line
FROM (SELECT DISTINCT file_id FROM log_lines) LEFT JOIN judged USING (file_id)
GROUP BY file_id
"""

LOG_CSV_INFERRED_TYPES = rf"""
SELECT file_id, column_name,
    CASE WHEN count(value) = 0 OR bool_or({is_non_numeric_sql("value")}) THEN 'string'
         WHEN bool_and(regexp_full_match(value, ' *[+-]?\d{{1,18}} *')) THEN 'integer'
         ELSE 'double' END AS inferred_type,
    count(value) AS filled
FROM {CSV_RECORDS_WITH_TOKEN} UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(LOG_COLUMNS)}))
GROUP BY file_id, column_name
"""

NORMALIZE_LOG_RECORDS = f"""
SELECT row_id, hour AS timestamp, operator, network, provider, activity, postal_code,
    {number("signal")} AS signal, {number("precission")} AS precision, status
FROM {LOG_CELLS}
WHERE NOT {HAS_INVALID_MEASUREMENT}
"""

LOG_REJECT_QUARANTINE = f"""
SELECT row_id, failure[1] AS reason, failure[2] AS field
FROM (
    SELECT row_id, CASE
        WHEN {is_non_numeric_sql("signal")} THEN ['bad_measure', 'signal']
        WHEN {is_non_numeric_sql("precission")} THEN ['bad_measure', 'precission']
        WHEN {BLANK_OPERATOR} THEN ['blank_operator', 'operator']
        WHEN postal_code IS NULL THEN ['incomplete', 'postal_code']
        WHEN {number("signal")} IS NULL THEN ['incomplete', 'signal']
        WHEN {number("precission")} IS NULL THEN ['incomplete', 'precission']
        WHEN status IS NULL THEN ['incomplete', 'status']
        WHEN replace(postal_code, ' ', '') = '' THEN ['blank_postal', 'postal_code']
    END AS failure
    FROM {LOG_CELLS}
)
WHERE failure IS NOT NULL
"""

DECODE_MESSAGES = (
    f"SELECT message_id, {', '.join(RECORD_FIELDS)}, malformed FROM {DECODED_MESSAGES}"
)

CLEAN_MEASUREMENTS = f"SELECT * FROM {CLEAN_ARCHIVE}"

CLEANING_LOSS_REPORT = f"""
SELECT arrived_at::DATE AS day, operator, count(*) AS rows_in,
    count(*) FILTER (coalesce(replace(postal_code, ' ', ''), '') = '') AS no_postal,
    count(*) FILTER (signal IS NULL OR isnan(signal)) AS no_signal,
    count(*) FILTER (precision IS NULL OR isnan(precision)) AS no_precision,
    count(*) FILTER (status IS NULL) AS no_status,
    count(*) FILTER ({IS_CLEAN}) AS rows_clean
FROM measurements
GROUP BY ALL
"""

MESSAGE_FIELD_CENSUS = f"""
WITH objects AS MATERIALIZED (
    SELECT message_id, arrived_at, decode(payload) AS body FROM {DECODED_MESSAGES} WHERE NOT malformed
), members AS (
    SELECT arrived_at, member.key AS field, member.type, member.value
    FROM objects, json_each(body) AS member
    QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1
)
SELECT field,
    CASE WHEN value::VARCHAR IN ('NaN', '"NaN"') THEN 'nan'
         WHEN type = 'VARCHAR' THEN 'string'
         WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
         ELSE lower(type) END AS kind,
    count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    field IN {RECORD_FIELDS} AS in_schema
FROM members
GROUP BY ALL
"""

DEDUPLICATE_ARCHIVE = f"""
SELECT first(record_id ORDER BY arrived_at, record_id) AS record_id, min(arrived_at) AS arrived_at,
    count(DISTINCT record_id) AS sends, count(*) AS copies
FROM measurements
GROUP BY {", ".join(RECORD_FIELDS)}, CASE WHEN timestamp IS NULL THEN measurements.record_id END
"""

DUPLICATE_LOG_UPLOADS = """
SELECT file_id, line_count, min(file_id) OVER (PARTITION BY content) AS original_id,
    original_id <> file_id AS is_copy
FROM (
    SELECT file_id, count(*) AS line_count, list(line_text ORDER BY line_no) AS content
    FROM log_lines GROUP BY file_id
)
"""

OPERATOR_SPELLING_VARIANTS = f"""
SELECT *,
    first_value(operator) OVER (PARTITION BY canonical ORDER BY row_count DESC, operator) AS preferred,
    count(*) OVER (PARTITION BY canonical) AS spellings
FROM (
    SELECT operator,
        lower(regexp_replace(nfc_normalize(operator), '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g'))
            AS canonical,
        count(*) AS row_count
    FROM measurements GROUP BY operator
)
WHERE canonical <> ''
"""

RECOVER_HANDSET_TIMES = rf"""
SELECT record_id, arrived_at,
    CASE WHEN iso IS NOT NULL THEN 'iso' WHEN day_first IS NOT NULL THEN 'day_first'
         WHEN since_1970 IS NOT NULL THEN 'epoch' WHEN clock IS NOT NULL THEN 'time_of_day'
         ELSE 'unreadable' END AS time_format,
    coalesce(
        coalesce(iso, day_first, since_1970, latest::DATE - (clock > latest::TIME)::INT + clock)::VARCHAR, timestamp
    ) AS timestamp
FROM (
    SELECT *, arrived_at + INTERVAL 1 MINUTE AS latest,
        try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS iso,
        try_strptime(timestamp, '%d/%m/%Y %H:%M') AS day_first,
        make_timestamp(TRY_CAST(regexp_extract(timestamp, '^\d{{10}}$') AS BIGINT) * 1000000) AS since_1970,
        try_strptime(timestamp, '%H:%M:%S')::TIME AS clock
    FROM measurements WHERE {EVENT_TIME} IS NULL
)
"""
