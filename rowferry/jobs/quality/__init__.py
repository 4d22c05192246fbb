"""Pre-load data quality checks on source tables."""
