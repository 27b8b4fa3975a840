"""DuckDB SQL equivalents of the KPI reports."""

from signalmill.duckdb_sql import CLEAN_ARCHIVE, EVENT_TIME, IS_CLEAN, LOG_CELLS, number

OPERATOR_POSTAL_KPIS = f"""
SELECT operator, postal_code, avg(signal) AS avg_signal_strength, avg(precision) AS avg_precision
FROM {CLEAN_ARCHIVE}
GROUP BY ALL
"""

POSTAL_STATUS_COUNTS = f"SELECT postal_code, status, count(*) AS status_count FROM {CLEAN_ARCHIVE} GROUP BY ALL"

AVG_SIGNAL_BY_OPERATOR = f"""
SELECT operator, avg({number("signal")}) AS avg_signal_strength FROM {LOG_CELLS} GROUP BY ALL
"""

AVG_GPS_PRECISION_BY_OPERATOR = f"""
SELECT lower(operator) AS operator_lower, avg({number("precission")}) AS avg_gps_precision
FROM {LOG_CELLS}
WHERE provider = 'gps'
GROUP BY ALL
"""

RAW_STATUS_COUNTS = f"SELECT postal_code, status, count(*) AS status_count FROM {LOG_CELLS} GROUP BY ALL"

OPERATOR_KPI_JOIN = f"""
SELECT operator_lower AS operator, avg_signal_strength, avg_gps_precision
FROM (
    SELECT lower(operator) AS operator_lower, avg({number("signal")}) AS avg_signal_strength
    FROM {LOG_CELLS} GROUP BY ALL
) JOIN ({AVG_GPS_PRECISION_BY_OPERATOR}) USING (operator_lower)
"""

KPI_DEFINITION_GAP = f"""
SELECT lower(operator) AS operator_lower,
    count(*) AS batch_rows,
    avg(signal) FILTER (NOT isnan(signal)) AS batch_signal,
    avg(precision) FILTER (provider = 'gps' AND NOT isnan(precision)) AS batch_gps_precision,
    count(*) FILTER ({IS_CLEAN}) AS stream_rows,
    avg(signal) FILTER ({IS_CLEAN}) AS stream_signal,
    avg(precision) FILTER ({IS_CLEAN}) AS stream_precision
FROM measurements
WHERE operator IS NOT NULL
GROUP BY ALL
"""

BATCH_MEAN_BIAS = f"""
SELECT operator, count(*) AS n, count(DISTINCT (batch, postal_code)) AS stored_rows,
    avg(signal) AS true_signal, sum(signal::DOUBLE / sharing) / stored_rows AS mean_batch_signal,
    avg(precision) AS true_precision, sum(precision::DOUBLE / sharing) / stored_rows AS mean_batch_precision
FROM (
    SELECT *, time_bucket(INTERVAL 30 SECOND, arrived_at) AS batch,
        count(*) OVER (PARTITION BY batch, operator, postal_code) AS sharing
    FROM {CLEAN_ARCHIVE}
)
GROUP BY operator
"""

KPI_DRILLDOWN_TOTALS = f"""
SELECT grouping(operator, network, activity)::INT AS level, operator, network, activity, count(*) AS n,
    avg(signal) AS avg_signal_strength, avg(precision) FILTER (provider = 'gps') AS avg_gps_precision,
    count(DISTINCT postal_code) AS postal_codes
FROM {CLEAN_ARCHIVE}
GROUP BY CUBE (operator, network, activity)
HAVING n > 0
"""

_OPERATOR_POSTAL_MEANS = f"""(
    SELECT postal_code, operator, count(*) AS n, avg(signal) AS mean
    FROM {CLEAN_ARCHIVE} GROUP BY ALL HAVING n >= 5
)"""

BEST_OPERATORS_BY_POSTAL = f"""
SELECT postal_code,
    (row_number() OVER (PARTITION BY postal_code ORDER BY round(mean, 6) DESC, operator))::INT AS place,
    operator, n, mean AS avg_signal_strength, count(*) OVER (PARTITION BY postal_code) AS competitors
FROM {_OPERATOR_POSTAL_MEANS}
QUALIFY place <= 3
"""

OPERATOR_WEAK_SPOTS = f"""
WITH compared AS (
    SELECT own.operator, own.postal_code, own.n, own.mean AS own_signal, avg(other.signal) AS others_signal,
        round(others_signal - own.mean, 6) AS shortfall
    FROM {_OPERATOR_POSTAL_MEANS} AS own
    JOIN {CLEAN_ARCHIVE} AS other ON other.postal_code = own.postal_code AND other.operator <> own.operator
    GROUP BY own.operator, own.postal_code, own.n, own.mean
    HAVING count(*) >= 5
)
SELECT operator, (row_number() OVER (PARTITION BY operator ORDER BY shortfall DESC, postal_code))::INT AS place,
    postal_code, n, own_signal, others_signal
FROM compared
WHERE shortfall > 0 AND NOT isnan(shortfall)
QUALIFY place <= 10
"""

OPERATOR_HEAD_TO_HEAD = f"""
SELECT a.operator AS operator_a, b.operator AS operator_b, count(*) AS shared_codes,
    count(*) FILTER (round(a.mean, 6) > round(b.mean, 6)) AS a_wins,
    count(*) FILTER (round(a.mean, 6) < round(b.mean, 6)) AS b_wins,
    count(*) FILTER (round(a.mean, 6) = round(b.mean, 6)) AS draws
FROM {_OPERATOR_POSTAL_MEANS} AS a JOIN {_OPERATOR_POSTAL_MEANS} AS b ON a.postal_code = b.postal_code AND a.operator < b.operator
GROUP BY ALL
"""

_ARCHIVE_WITH_EVENT_TIME = f"(SELECT *, {EVENT_TIME} AS event_time FROM {CLEAN_ARCHIVE} WHERE event_time IS NOT NULL)"

DAILY_OPERATOR_TREND = f"""
WITH readings AS (SELECT operator, event_time::DATE AS day, signal FROM {_ARCHIVE_WITH_EVENT_TIME})
SELECT d.operator, d.day,
    count(*) FILTER (r.day = d.day) AS n,
    avg(signal) FILTER (r.day = d.day) AS avg_signal_strength,
    avg(signal) FILTER (r.day = d.day - 1) AS day_before_signal,
    avg(signal) FILTER (r.day = d.day - 7) AS week_before_signal,
    avg(signal) FILTER (r.day > d.day - 7) AS seven_day_signal
FROM (SELECT DISTINCT operator, day FROM readings) AS d
JOIN readings AS r ON r.operator = d.operator AND r.day BETWEEN d.day - 7 AND d.day
GROUP BY ALL
"""

HOUR_OF_WEEK_PROFILE = f"""
SELECT *, n / sum(n) OVER (PARTITION BY network) AS load_share
FROM (
    SELECT network, isodow(event_time)::INT AS weekday, hour(event_time)::INT AS hour_of_day, count(*) AS n,
        avg(signal) AS avg_signal_strength, count(*) FILTER (status = 'down') / count(*) AS down_share
    FROM {_ARCHIVE_WITH_EVENT_TIME} GROUP BY ALL
)
"""

SIGNAL_DROP_HOURS = f"""
WITH hours AS (
    SELECT operator, date_trunc('hour', arrived_at) AS hour_start, count(*) AS n,
        avg(signal) AS avg_signal_strength
    FROM {CLEAN_ARCHIVE} GROUP BY ALL HAVING n >= 3
)
SELECT h.*, count(*) AS baseline_n, avg(signal) AS baseline_signal
FROM hours AS h JOIN {CLEAN_ARCHIVE} AS r
    ON r.operator = h.operator AND arrived_at >= hour_start - INTERVAL 24 HOUR AND arrived_at < hour_start
GROUP BY ALL
HAVING baseline_n >= 20 AND round(baseline_signal - avg_signal_strength, 6) > 5
    AND NOT isnan(baseline_signal - avg_signal_strength)
"""

ARRIVAL_DELAY_PROFILE = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY operator) AS share
FROM (
    SELECT operator,
        CASE WHEN measured IS NULL THEN 'unknown'
             WHEN arrived_at < measured THEN 'early'
             WHEN arrived_at <= measured + INTERVAL 30 SECOND THEN 'within_30s'
             WHEN arrived_at <= measured + INTERVAL 5 MINUTE THEN 'within_5m'
             WHEN arrived_at <= measured + INTERVAL 1 HOUR THEN 'within_1h'
             WHEN arrived_at <= measured + INTERVAL 1 DAY THEN 'within_1d'
             ELSE 'later' END AS band,
        count(*) AS row_count,
        count(*) FILTER (date_trunc('hour', measured) <> date_trunc('hour', arrived_at)) AS other_hour
    FROM (SELECT *, {EVENT_TIME} AS measured FROM measurements)
    GROUP BY ALL
)
"""

MESSAGE_KEY_LOAD = """
SELECT *, messages / sum(messages) OVER (PARTITION BY hour_start) AS share
FROM (
    SELECT date_trunc('hour', arrived_at) AS hour_start, message_key, count(*) AS messages,
        sum(octet_length(payload))::BIGINT AS payload_bytes, max(in_second) AS peak_per_second
    FROM (
        SELECT *, count(*) OVER (PARTITION BY message_key, date_trunc('second', arrived_at)) AS in_second
        FROM stream_messages
    )
    GROUP BY ALL
)
"""
