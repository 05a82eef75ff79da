"""Read-only data quality checks for the source database and the lake."""
