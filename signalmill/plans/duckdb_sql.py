"""DuckDB reference SQL defining the expected results of the analyst queries."""

SQL_AVG_SIGNAL = """
SELECT operator, avg(signal) FILTER (NOT isnan(signal)) AS avg_signal FROM measurements GROUP BY ALL
"""

ADHOC_LAKE_SQL = """
SELECT postal_code, sum(status_count)::BIGINT AS down_reports,
    (SELECT avg(avg_signal_strength) FROM lake_operator_rows WHERE postal_code = s.postal_code) AS lake_signal,
    (SELECT avg(signal) FROM measurements WHERE postal_code = s.postal_code AND NOT isnan(signal))
        AS archive_signal
FROM lake_status_rows AS s
WHERE status = 'down'
GROUP BY postal_code
"""
