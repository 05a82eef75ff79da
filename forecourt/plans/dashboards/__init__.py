"""Metrics for the two dashboards, and previews of a table's latest day."""
