"""DuckDB reference queries for the expected output of streaming jobs after processing a full input table."""

from signalmill.duckdb_sql import (
    CLEAN_ARCHIVE,
    CLEAN_MESSAGES,
    DECODED_MESSAGES,
    EVENT_TIME,
    IS_CLEAN,
)

_BATCH_START = "time_bucket(INTERVAL 30 SECOND, arrived_at) AS batch_start"


def _kpi_tables_sql(period_expr: str) -> str:
    return f"""
    SELECT 'kpi-operator' AS table_name, {period_expr}, operator, postal_code, NULL AS status, count(*) AS n,
        avg(signal) AS avg_signal_strength, avg(precision) AS avg_precision
    FROM {CLEAN_MESSAGES} GROUP BY 2, 3, 4
    UNION ALL
    SELECT 'network-status', {period_expr}, NULL, postal_code, status, count(*), NULL, NULL
    FROM {CLEAN_MESSAGES} GROUP BY 2, 4, 5
    """


STREAM_KPIS_TO_LAKE = _kpi_tables_sql("date_trunc('hour', arrived_at) AS folder_hour")

REPLAY_THIRTY_SECOND_BATCHES = _kpi_tables_sql(_BATCH_START)

STREAM_BATCH_AUDIT = f"""
SELECT *,
    coalesce(date_diff('second', lag(batch_start) OVER (ORDER BY batch_start), batch_start) // 30 - 1, 0)
        AS empty_before
FROM (
    SELECT {_BATCH_START}, count(*) AS rows_in, count(*) FILTER (malformed) AS rows_malformed,
        count(*) FILTER ({IS_CLEAN}) AS rows_clean,
        count(DISTINCT [operator, postal_code]) FILTER ({IS_CLEAN}) AS operator_rows,
        count(DISTINCT [postal_code, status]) FILTER ({IS_CLEAN}) AS status_rows
    FROM {DECODED_MESSAGES} GROUP BY ALL
)
"""

STREAM_ARCHIVE_MEASUREMENTS = f"""
SELECT message_id AS record_id, * EXCLUDE (message_id, message_key, payload, malformed) FROM {DECODED_MESSAGES}
"""

STREAM_DEAD_LETTERS = f"""
SELECT message_id,
    CASE WHEN malformed THEN 'malformed' WHEN missing <> '' THEN 'incomplete' ELSE 'blank_postal' END AS reason,
    CASE WHEN reason = 'incomplete' THEN missing END AS missing_fields,
    octet_length(payload) AS payload_bytes
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN operator IS NULL THEN 'operator' END,
        CASE WHEN postal_code IS NULL THEN 'postal_code' END,
        CASE WHEN signal IS NULL OR isnan(signal) THEN 'signal' END,
        CASE WHEN precision IS NULL OR isnan(precision) THEN 'precision' END,
        CASE WHEN status IS NULL THEN 'status' END) AS missing
    FROM {DECODED_MESSAGES} WHERE NOT {IS_CLEAN}
)
"""

STREAM_DROP_RESENT_MESSAGES = """
SELECT message_id, message_key, arrived_at
FROM stream_messages
QUALIFY coalesce(
    lag(arrived_at) OVER (PARTITION BY payload ORDER BY arrived_at, message_id) < arrived_at - INTERVAL 1 HOUR,
    true
)
"""

_CARRIER_KPIS = """count(*) AS n, avg(signal) AS avg_signal_strength,
    avg(precision) FILTER (provider = 'gps') AS avg_gps_precision"""

STREAM_RUNNING_KPIS = f"""
SELECT lower(operator) AS operator_lower, {_CARRIER_KPIS}, max(arrived_at) AS last_arrived_at
FROM {CLEAN_MESSAGES}
GROUP BY ALL
"""

STATUS_TOTALS_MERGE = f"""
SELECT postal_code, status, sum(in_lake)::BIGINT AS stored_count, sum(added)::BIGINT AS added_count,
    sum(in_lake + added)::BIGINT AS status_count
FROM (
    SELECT postal_code, status, status_count AS in_lake, 0 AS added FROM lake_status_rows
    UNION ALL
    SELECT postal_code, status, 0, 1 FROM {CLEAN_MESSAGES}
)
GROUP BY ALL
"""

STREAM_FIVE_MINUTE_KPIS = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, {EVENT_TIME}) AS window_start, operator, {_CARRIER_KPIS}
FROM {CLEAN_ARCHIVE}
WHERE {EVENT_TIME} BETWEEN arrived_at - INTERVAL 10 MINUTE AND arrived_at + INTERVAL 1 MINUTE
GROUP BY ALL
"""

STREAM_SLIDING_STATUS_COUNTS = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) - to_minutes(back) AS window_start, postal_code, status,
    count(*) AS status_count
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM {CLEAN_MESSAGES})
GROUP BY ALL
"""

STREAM_STATUS_CHANGES = """
WITH starts AS (
    SELECT *, row_number() OVER pair AS nth
    FROM (SELECT DISTINCT record_id, operator, postal_code, arrived_at, status FROM measurements)
    WHERE operator IS NOT NULL AND postal_code IS NOT NULL AND status IS NOT NULL
    WINDOW pair AS (PARTITION BY operator, postal_code ORDER BY arrived_at, record_id)
    QUALIFY status IS DISTINCT FROM lag(status) OVER pair
)
SELECT record_id, operator, postal_code, arrived_at, lag(status) OVER runs AS old_status,
    status AS new_status, lag(arrived_at) OVER runs AS old_since, nth - lag(nth) OVER runs AS old_reports
FROM starts
WINDOW runs AS (PARTITION BY operator, postal_code ORDER BY nth)
QUALIFY old_status IS NOT NULL
"""

STREAM_DOWN_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(
        measured > lag(measured) OVER (PARTITION BY postal_code ORDER BY measured) + INTERVAL 30 MINUTE, true
    ) AS opens
    FROM (SELECT *, {EVENT_TIME} AS measured FROM measurements)
    WHERE status = 'down' AND postal_code IS NOT NULL
        AND measured BETWEEN arrived_at - INTERVAL 1 HOUR AND arrived_at + INTERVAL 1 MINUTE
)
SELECT postal_code, min(measured) AS first_report, max(measured) AS last_report, count(*) AS reports,
    count(DISTINCT operator) AS operators
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY postal_code ORDER BY measured) AS incident FROM marked)
GROUP BY postal_code, incident
"""

STREAM_WEAK_SIGNAL_ALARMS = f"""
SELECT message_id, arrived_at, operator, postal_code, signal, baseline_signal
FROM {CLEAN_MESSAGES} JOIN (
    SELECT operator, postal_code, avg(signal) AS baseline_signal
    FROM {CLEAN_ARCHIVE} GROUP BY ALL HAVING count(*) >= 5
) USING (operator, postal_code)
WHERE round(baseline_signal - signal, 6) > 10 AND NOT isnan(baseline_signal - signal)
"""

STREAM_SILENT_CARRIERS = """
SELECT message_key, arrived_at AS last_seen,
    lead(arrived_at) OVER (PARTITION BY message_key ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT message_key, arrived_at FROM stream_messages)
QUALIFY coalesce(resumed_at, max(arrived_at) OVER ()) > last_seen + INTERVAL 30 MINUTE
"""
