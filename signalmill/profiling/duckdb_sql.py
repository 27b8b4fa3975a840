"""DuckDB SQL equivalents of the exact profiling and chart queries."""

from signalmill.duckdb_sql import LOG_CELLS, number
from signalmill.schemas import LOG_COLUMNS, TEXT_FIELDS

_LOG_VALUES = f"{LOG_CELLS} UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(LOG_COLUMNS)}))"
_QUARTILES = "quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3"

LOG_DISTINCT_VALUES = f"""
SELECT DISTINCT column_name, value FROM {_LOG_VALUES} WHERE column_name IN ('network', 'operator', 'activity')
"""

LOG_DISTINCT_COUNTS = f"""
SELECT column_name, count(DISTINCT [value]) AS distinct_count
FROM {_LOG_VALUES}
WHERE column_name IN ('network', 'operator', 'activity', 'description')
GROUP BY ALL
"""

LOG_DESCRIBE_TEXT = f"""
SELECT column_name, count(value) AS filled, avg({number("value")}) AS mean,
    stddev_samp({number("value")}) AS stddev, min(value) AS min_text, max(value) AS max_text
FROM {_LOG_VALUES}
GROUP BY ALL
"""

TABLE_OVERVIEW_FOOTPRINT = """
WITH types AS (
    SELECT column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type,
        (count(*) OVER ())::INT AS total_columns
    FROM (DESCRIBE measurements)
)
SELECT *, round(size_bytes / 1048576, 2) AS size_mib
FROM (
    SELECT column_name, data_type, count(*) AS total_rows, total_columns, count(value) AS filled,
        sum(CASE WHEN value IS NULL THEN 0 WHEN data_type = 'string' THEN strlen(value)
                 WHEN data_type = 'float' THEN 4 ELSE 8 END)::BIGINT AS size_bytes
    FROM (SELECT COLUMNS(*)::VARCHAR FROM measurements)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    JOIN types USING (column_name)
    GROUP BY ALL
)
"""

DESCRIBE_NUMERIC = f"""
SELECT column_name, count(y) AS n, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min_value, {_QUARTILES},
    max(y) AS max_value
FROM (
    SELECT column_name, CASE WHEN isfinite(value) THEN value::DOUBLE END AS y
    FROM measurements UNPIVOT INCLUDE NULLS (value FOR column_name IN (signal, "precision"))
)
GROUP BY ALL
"""

DESCRIBE_CATEGORIES = f"""
SELECT column_name, sum(n)::BIGINT AS filled, count(value) AS unique_count,
    first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM (
    SELECT column_name, value, count(value) AS n
    FROM measurements UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(TEXT_FIELDS)}))
    GROUP BY column_name, value
)
GROUP BY ALL
"""

BAR_SERIES = """
SELECT x, count(*) AS segments, sum(y) AS total, coalesce(sum(y) FILTER (y > 0), 0) AS positive_total,
    coalesce(sum(y) FILTER (y < 0), 0) AS negative_total
FROM (SELECT operator AS x, avg_signal_strength AS y FROM lake_operator_rows)
WHERE x IS NOT NULL AND isfinite(y)
GROUP BY x
"""


def _signals_with_fences(group_col: str) -> str:
    return f"""(
        WITH points AS (SELECT *, {group_col} AS x, signal::DOUBLE AS y FROM measurements WHERE isfinite(signal))
        SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
            y BETWEEN low_fence AND high_fence AS inside
        FROM points JOIN (SELECT x, {_QUARTILES} FROM points GROUP BY x) USING (x)
    )"""


BOX_SUMMARY = f"""
SELECT x, count(*) AS n, q1, median, q3, min(y) FILTER (inside) AS whisker_low,
    max(y) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM {_signals_with_fences("postal_code")}
GROUP BY ALL
"""

BOX_OUTLIER_RECORDS = f"""
SELECT DISTINCT record_id, operator, signal, low_fence, high_fence,
    CASE WHEN y < low_fence THEN 'low' ELSE 'high' END AS side
FROM {_signals_with_fences("operator")}
WHERE NOT inside
"""

SCATTER_DENSITY = """
SELECT floor(signal::DOUBLE) AS x_from, floor(precision::DOUBLE / 5) * 5 AS y_from, count(*) AS points
FROM measurements
WHERE isfinite(signal) AND isfinite(precision)
GROUP BY ALL
"""
