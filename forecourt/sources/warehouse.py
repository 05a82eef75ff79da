"""The warehouse: one day-partitioned table for each fact type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.days import DAY_COLUMNS, Days
from forecourt.functions.measures import with_unit_count
from forecourt.sources.day_table import DayPartitionedTable
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import Fact


@dataclass(frozen=True)
class Warehouse:
    """A warehouse stored as ``<root>/<table>/<kind>_year=.../<kind>_month=.../<kind>_day=...``."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse at a new scratch path."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, fact: Fact) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.root}/{fact.folder}", fact.schema, fact.day_columns
        )

    def counted_facts(self, fact: Fact, days: Days = None) -> DataFrame:
        """Read facts for reporting, optionally filtered to ``days``.

        Renames the partition columns to ``DAY_COLUMNS`` and adds a unit count to each row.
        """
        df = self.table(fact).read(days)
        return with_unit_count(
            df.withColumnsRenamed(dict(zip(fact.day_columns, DAY_COLUMNS)))
        )
