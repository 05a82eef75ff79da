"""Structured Streaming jobs that keep the lake, the warehouse and live metrics up to date."""
