"""Helpers for building small DataFrames and comparing results with DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SIGNIFICANT_DIGITS = 10


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def values(df, column):
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats so that summation order does not matter."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_round_if_float, row)) for row in rows)


def _round_if_float(value):
    return (
        float(f"{value:.{SIGNIFICANT_DIGITS}g}") if isinstance(value, float) else value
    )


def run_sql(export_path, sql):
    """Run DuckDB SQL over the tables of an export and return the cursor."""
    connection = duckdb.connect()
    for path in Path(export_path).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection.execute(sql)


def assert_matches_sql(actual_df, export_path, sql):
    expected = run_sql(export_path, sql)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def by_name(value):
    """Return a pytest parameter ID: the query function's name, or "sql" in place of SQL text."""
    return getattr(value, "__name__", "sql")
