"""Batch jobs, with one package per functional area.

In each package, ``queries`` runs the jobs end to end without modifying their inputs, and ``sql``
defines equivalent DuckDB queries that the tests use as a reference.
"""
