"""The data lake: a copy of each database table, partitioned by load day."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.days import Day, Days, collect_load_days, is_in_days
from forecourt.session import run_concurrently
from forecourt.sources.day_table import DayPartitionedTable
from forecourt.sources.files import Location
from forecourt.sources.layouts import recorded_schema
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import Table


class LakeReader(Protocol):
    """Read-only interface to a lake."""

    def read(self, table: Table, days: Days = None) -> DataFrame:
        """Read ``table`` with its load day columns, optionally filtered to ``days``."""

    def days(self, table: Table) -> list[Day]:
        """Return the load days for which ``table`` may have rows, oldest first."""


@dataclass(frozen=True)
class Lake:
    """A partitioned lake stored as ``<root>/<Table>/year=.../month=.../day=...``."""

    spark: SparkSession
    root: str

    def table(self, table: Table) -> DayPartitionedTable:
        root = Location(self.spark, self.root) / table.database_name
        return DayPartitionedTable(
            self.spark, root.path, recorded_schema(root) or table.lake_schema
        )

    def days(self, table: Table) -> list[Day]:
        return self.table(table).days()

    def read(self, table: Table, days: Days = None) -> DataFrame:
        return self.table(table).read(days)


@dataclass(frozen=True)
class LakeExport:
    """An unpartitioned lake export, with one ``lake_<table>.parquet`` dataset per table."""

    spark: SparkSession
    folder: str

    def read(self, table: Table, days: Days = None) -> DataFrame:
        path = f"{self.folder}/{table.lake_name}.parquet"
        df = self.spark.read.schema(table.lake_schema).parquet(path)
        return df if days is None else df.filter(is_in_days(days))

    def days(self, table: Table) -> list[Day]:
        return collect_load_days(self.read(table))

    def restore(self, *tables: Table, root: str | None = None) -> Lake:
        """Restore ``tables`` to a day-partitioned lake at ``root``, by default a scratch path."""
        lake = Lake(self.spark, root or new_scratch_path(self.spark, "lake"))
        run_concurrently(
            self.spark, lambda table: lake.table(table).create(self.read(table)), tables
        )
        return lake
