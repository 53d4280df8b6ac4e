"""Data quality checks and reconciliation for the raw tables."""
