"""DuckDB SQL equivalents of the lake reports."""

from signalmill.duckdb_sql import CLEAN_ARCHIVE
from signalmill.schemas import STATUSES

_TABLE_FILES = """(
    SELECT *, regexp_extract(path, '^processed-data/([^/]+)/', 1) AS table_name,
        ends_with(path, '.parquet') AS is_data
    FROM lake_objects WHERE table_name <> ''
)"""

LAKE_INVENTORY = f"""
SELECT table_name, count(*) FILTER (is_data) AS data_files,
    coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
    max(modified_at) FILTER (is_data) AS last_modified, count(*) FILTER (NOT is_data) AS other_files
FROM {_TABLE_FILES}
GROUP BY ALL
"""

LAKE_HOUR_FOLDER_INDEX = rf"""
SELECT table_name,
    try_strptime(
        regexp_extract(path, '^[^/]+/[^/]+/(year=\d{{4}}/month=\d\d/day=\d\d/hour=([01]\d|2[0-3]))/', 1),
        'year=%Y/month=%m/day=%d/hour=%H'
    ) AS folder_hour,
    count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes, count(*) FILTER (size_bytes = 0) AS empty_files
FROM {_TABLE_FILES}
WHERE is_data
GROUP BY ALL
"""

LAKE_STORAGE_REVIEW = f"""
SELECT *,
    (sum(total_bytes) OVER (PARTITION BY table_name, storage_class ORDER BY age_days DESC))::BIGINT
        AS bytes_this_old
FROM (
    SELECT table_name, storage_class,
        ((SELECT max(modified_at)::DATE FROM lake_objects) - modified_at::DATE)::INT AS age_days,
        count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes
    FROM {_TABLE_FILES} GROUP BY 1, 2, 3
)
"""

LAKE_PREVIEW = """
WITH listed AS (SELECT * FROM lake_operator_rows JOIN lake_objects USING (object_id))
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY path, object_id, row_no))::INT AS place,
    object_id, row_no, operator, postal_code, avg_signal_strength, avg_precision
FROM (
    (SELECT 'head' AS side, * FROM listed ORDER BY path, object_id, row_no LIMIT 5)
    UNION ALL
    (SELECT 'tail' AS side, * FROM listed ORDER BY path DESC, object_id DESC, row_no DESC LIMIT 5)
)
"""

KPI_HISTORY_ROLLUP = f"""
SELECT operator, postal_code, count(*) AS n, avg(signal) AS avg_signal_strength, avg(precision) AS avg_precision
FROM {CLEAN_ARCHIVE}
WHERE arrived_at >= '2024-12-16 06:00:00' AND arrived_at < '2024-12-23 18:00:00'
GROUP BY ALL
"""

STATUS_HISTORY_ROLLUP = """
SELECT *, status_count / nullif(sum(status_count) OVER (PARTITION BY day, postal_code), 0) AS share
FROM (
    SELECT written_at::DATE AS day, postal_code, status, sum(status_count)::BIGINT AS status_count,
        count(DISTINCT written_at) AS batches
    FROM lake_status_rows
    WHERE written_at >= '2024-12-25 06:00:00' AND written_at < '2024-12-29 18:00:00'
    GROUP BY ALL
)
"""

LAKE_HALF_WRITTEN_BATCHES = """
SELECT written_at, 'network-status' AS missing_table, count(*) AS stored_rows,
    count(DISTINCT object_id) AS stored_files
FROM lake_operator_rows ANTI JOIN lake_status_rows USING (written_at) GROUP BY written_at
UNION ALL
SELECT written_at, 'kpi-operator', count(*), count(DISTINCT object_id)
FROM lake_status_rows ANTI JOIN lake_operator_rows USING (written_at) GROUP BY written_at
"""

LAKE_MISSING_HOURS = """
WITH written AS (
    SELECT 'kpi-operator' AS table_name, date_trunc('hour', written_at) AS hour_start FROM lake_operator_rows
    UNION
    SELECT 'network-status', date_trunc('hour', written_at) FROM lake_status_rows
)
SELECT a.table_name, a.hour_start + INTERVAL 1 HOUR AS since, min(b.hour_start) AS until
FROM written AS a JOIN written AS b ON b.table_name = a.table_name AND b.hour_start > a.hour_start
GROUP BY ALL
HAVING since < until
"""

LAKE_REPLAYED_FILES = """
SELECT object_id, written_at, lag(object_id) OVER same AS previous_id, row_count
FROM (
    SELECT object_id, min(written_at) AS written_at, count(*) AS row_count,
        list_sort(list(struct_pack(operator, postal_code, avg_signal_strength, avg_precision))) AS content
    FROM lake_operator_rows GROUP BY object_id
)
WINDOW same AS (PARTITION BY content ORDER BY written_at, object_id)
QUALIFY written_at <= lag(written_at) OVER same + INTERVAL 10 MINUTE
"""

REPAIR_POSTAL_CODES = r"""
SELECT repaired AS postal_code, status, sum(status_count)::BIGINT AS status_count,
    coalesce(sum(status_count) FILTER (repaired IS DISTINCT FROM original), 0)::BIGINT AS changed_count
FROM (
    SELECT status, status_count, postal_code AS original,
        regexp_replace(trim(postal_code, ' '), '\.0$', '') AS digits,
        CASE WHEN regexp_full_match(digits, '\d{1,5}') THEN lpad(digits, 5, '0') END AS repaired
    FROM lake_status_rows
)
GROUP BY ALL
"""

_STATUS_COUNT_COLUMNS = ", ".join(
    f"coalesce(sum(status_count) FILTER (status = '{status}'), 0)::BIGINT AS {status}_count"
    for status in STATUSES
)

POSTAL_SCORECARD = f"""
SELECT postal_code, count(DISTINCT operator) AS operators,
    avg(avg_signal_strength) FILTER (isfinite(avg_signal_strength)) AS mean_batch_signal,
    avg(avg_precision) FILTER (isfinite(avg_precision)) AS mean_batch_precision,
    coalesce(sum(status_count), 0)::BIGINT AS reports, {_STATUS_COUNT_COLUMNS},
    coalesce(sum(status_count) FILTER (status NOT IN {STATUSES}), 0)::BIGINT AS other_count
FROM (SELECT * FROM lake_operator_rows UNION ALL BY NAME SELECT * FROM lake_status_rows)
GROUP BY ALL
"""

POSTAL_OUTAGE_EPISODES = """
WITH bad AS (
    SELECT postal_code, date_trunc('hour', written_at) AS hour_start,
        sum(status_count) FILTER (status = 'down') AS down, sum(status_count) AS total
    FROM lake_status_rows GROUP BY ALL HAVING down >= 2 AND down >= total / 2
), marked AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY postal_code ORDER BY hour_start)
        IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS opens
    FROM bad
)
SELECT postal_code, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours,
    sum(down)::BIGINT AS down_count, sum(total)::BIGINT AS reports
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY postal_code ORDER BY hour_start) AS episode FROM marked)
GROUP BY postal_code, episode
"""

LAKE_ARCHIVE_RECONCILIATION = f"""
WITH archived AS (
    SELECT date_trunc('hour', arrived_at) AS folder_hour, postal_code, status, count(*) AS a
    FROM {CLEAN_ARCHIVE} GROUP BY ALL
), stored AS (
    SELECT date_trunc('hour', written_at) AS folder_hour, postal_code, status, sum(status_count) AS s
    FROM lake_status_rows GROUP BY ALL
), groups AS (
    SELECT *, coalesce(a, 0) - coalesce(s, 0) AS gap
    FROM archived FULL JOIN stored USING (folder_hour, postal_code, status)
)
SELECT folder_hour, coalesce(sum(a), 0)::BIGINT AS archive_count, coalesce(sum(s), 0)::BIGINT AS stored_count,
    count(*) FILTER (gap <> 0) AS differing_groups, sum(greatest(gap, 0))::BIGINT AS missing_count,
    sum(greatest(-gap, 0))::BIGINT AS surplus_count,
    CASE WHEN count(s) = 0 THEN 'archive_only' WHEN count(a) = 0 THEN 'lake_only'
        WHEN differing_groups = 0 THEN 'match' ELSE 'differs' END AS verdict
FROM groups GROUP BY folder_hour
"""
