"""Mobile-network telemetry analytics on Spark: from CSV logs and message streams to KPI tables in a data lake."""

__version__ = "0.1.0"
