"""Sources and sinks: CSV logs, message topics, Parquet directories and the SQL catalog."""
