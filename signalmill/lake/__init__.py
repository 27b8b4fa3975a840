"""Inventory, audits, historical reports and maintenance for the KPI tables in the data lake."""
