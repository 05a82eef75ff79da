"""Shared column expressions for load days, text processing and measures."""
