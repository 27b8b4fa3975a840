"""Data ingestion: log validation, publishing and data quality checks."""
