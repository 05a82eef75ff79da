"""The dealership's operational database, read over JDBC or from a Parquet export."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from forecourt.sources.tables import Table, empty_df, require_schema

# Minimum number of id ranges per JDBC connection, used to balance row counts across partitions.
RANGES_PER_CONNECTION = 4

# Ranges with at most this many ids are listed in one query instead of being split repeatedly.
MAX_LISTED_IDS = 1000


class Database(Protocol):
    """The source database interface used by the jobs."""

    def read(self, table: Table) -> DataFrame:
        """Read all rows of ``table`` with its declared schema."""

    def read_above(self, table: Table, watermark: int) -> DataFrame | None:
        """Return the rows whose id is above ``watermark``, or None if there are none."""

    def layout(self, table: Table) -> StructType:
        """Return the actual schema of ``table``, which may differ from the declared one."""

    def check(self, table: Table) -> None:
        """Raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type."""


class IdRange(NamedTuple):
    """An inclusive id range and its row count."""

    first: int
    last: int
    rows: int


@dataclass(frozen=True)
class JdbcDatabase:
    """A live database, read over parallel JDBC connections with roughly equal row counts.

    Partition bounds are fixed before the read, so a retried task fetches the same id range and
    rows inserted during the read are picked up by the next run.
    """

    spark: SparkSession
    url: str = field(repr=False)
    driver_class: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    fetch_size: int = 100
    connections: int = 8

    def read(self, table: Table) -> DataFrame:
        df = self._read_where(table, "id IS NOT NULL")
        return empty_df(self.spark, table.schema) if df is None else df

    def read_above(self, table: Table, watermark: int) -> DataFrame | None:
        return self._read_where(table, f"id > {int(watermark)}")

    def layout(self, table: Table) -> StructType:
        return self._load(table.database_name).schema

    def check(self, table: Table) -> None:
        require_schema(self.layout(table), table)

    def _load(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        settings = {
            "driver": self.driver_class,
            "user": self.user,
            "password": self.password,
            "fetchsize": str(self.fetch_size),
        }
        properties = {
            name: value for name, value in settings.items() if value is not None
        }
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )

    def _read_where(self, table: Table, condition: str) -> DataFrame | None:
        ranges = self._count_ids(table, condition, piece="0")
        if not ranges:
            return None
        bounds = self._even_cuts(table, ranges[0])
        predicates = [
            f"id BETWEEN {low} AND {high - 1}" for low, high in pairwise(bounds)
        ]
        typed_columns = [
            col(column.name).cast(column.dataType).alias(column.name)
            for column in table.schema
        ]
        return self._load(table.database_name, predicates).select(*typed_columns)

    def _even_cuts(self, table: Table, full_range: IdRange) -> list[int]:
        """Return each JDBC partition's lower bound, followed by the exclusive upper bound.

        Ids may be sparse, so equal-width ranges would be skewed. Ranges with too many rows are
        split into smaller buckets and recounted, which needs only the primary key index.
        """
        num_buckets = self.connections * RANGES_PER_CONNECTION
        lower_bounds = {}
        cumulative_rows = 0
        pending = [full_range]
        while pending:
            min_id, max_id, row_count = pending.pop()
            if row_count > full_range.rows / num_buckets and min_id < max_id:
                bucket_width = max((max_id - min_id) // (2 * num_buckets), 1)
                bucket_expr = (
                    "id"
                    if row_count <= MAX_LISTED_IDS
                    else f"FLOOR(id / {bucket_width})"
                )
                pending += reversed(
                    self._count_ids(
                        table, f"id BETWEEN {min_id} AND {max_id}", bucket_expr
                    )
                )
            else:
                lower_bounds.setdefault(
                    cumulative_rows * self.connections // full_range.rows, min_id
                )
                cumulative_rows += row_count
        return [*lower_bounds.values(), full_range.last + 1]

    def _count_ids(self, table: Table, condition: str, piece: str) -> list[IdRange]:
        """Group the ids matching ``condition`` into ranges by the SQL expression ``piece``."""
        ids_sql = (
            f"SELECT id, {piece} AS piece FROM {table.database_name} WHERE {condition}"
        )
        counts_sql = (
            "SELECT MIN(id) AS first_id, MAX(id) AS last_id, COUNT(*) AS id_count"
            f" FROM ({ids_sql}) ids GROUP BY piece"
        )
        return sorted(
            IdRange(*map(int, row))
            for row in self._load(f"({counts_sql}) counts").collect()
        )


@dataclass(frozen=True)
class DatabaseExport:
    """A Parquet export of the database, with each table stored as ``src_<table>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self._path(table))

    def read_above(self, table: Table, watermark: int) -> DataFrame | None:
        df = self.read(table).filter(col("id") > watermark)
        return None if df.isEmpty() else df

    def layout(self, table: Table) -> StructType:
        return self.spark.read.parquet(self._path(table)).schema

    def check(self, table: Table) -> None:
        require_schema(self.layout(table), table)

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.source_name}.parquet"
