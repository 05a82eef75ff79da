"""Incremental ingestion from the database into the lake."""
