"""KPI reports over the log and the archive: totals, rankings, trends and feed load."""
