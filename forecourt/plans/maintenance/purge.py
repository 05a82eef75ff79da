"""Propagate customer deletions from the source database to the lake."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from forecourt.functions.days import DAY_COLUMNS, collect_load_days
from forecourt.functions.measures import null_to_zero
from forecourt.operators.frames import union_with_labels
from forecourt.operators.joins import lookup_join
from forecourt.plans.maintenance.repairs import exclude_rows
from forecourt.session import run_concurrently
from forecourt.sources.files import Location
from forecourt.sources.lake import Lake
from forecourt.sources.scratch import checkpointed, written
from forecourt.sources.tables import CUSTOMERS, REVIEWS, TRANSACTIONS, Table


class CustomerDataTable(NamedTuple):
    """A lake table that contains customer data, and its customer id column."""

    table: Table
    key: str


DEPENDENT_TABLES = (
    CustomerDataTable(TRANSACTIONS, "customer_id"),
    CustomerDataTable(REVIEWS, "customer_id"),
)
PARENT_TABLE = CustomerDataTable(CUSTOMERS, "id")


class LeftoverJournalError(RuntimeError):
    """Journal directories from interrupted runs may contain rows that must be purged."""


def purge_deleted_customers(current_customers: DataFrame, lake: Lake) -> DataFrame:
    """Purge customers deleted from the database, along with their transactions and reviews.

    Only affected day partitions are rewritten. The customer table is purged last because it
    determines which customers remain to be purged, so an interrupted run can be safely retried.

    On success, no file under the three tables contains a deleted customer's rows. This run does
    not own the journal directories left by interrupted runs. If any may contain such rows, it
    raises :class:`LeftoverJournalError` with their paths before modifying anything.

    Returns the before, removed and after row counts for each table and day.
    """
    leftover_journals = [
        (spec, lake.table(spec.table).leftovers())
        for spec in (PARENT_TABLE, *DEPENDENT_TABLES)
    ]
    lake_ids = lake.read(CUSTOMERS).select("id").distinct()
    deleted_ids = written(lake_ids.join(current_customers, "id", "left_anti"))
    blocking_paths = [
        path
        for spec, paths in leftover_journals
        for path in paths
        if _may_contain_deleted_customers(path, spec, deleted_ids)
    ]
    if blocking_paths:
        raise LeftoverJournalError(
            f"expire these folders, then purge again: {', '.join(blocking_paths)}"
        )

    def purge(spec: CustomerDataTable) -> tuple[str, DataFrame]:
        return spec.table.lake_name, _purge_table(
            lake, spec, deleted_ids.toDF(spec.key)
        )

    reports = [
        *run_concurrently(lake.spark, purge, DEPENDENT_TABLES),
        purge(PARENT_TABLE),
    ]
    return union_with_labels("table_name", dict(reports))


def _may_contain_deleted_customers(
    path: str, spec: CustomerDataTable, deleted_ids: DataFrame
) -> bool:
    """Return whether ``path`` contains a deleted customer's rows, or uncommitted files that might."""
    spark = deleted_ids.sparkSession
    if (Location(spark, path) / "_temporary").exists():
        return not deleted_ids.isEmpty()
    reader = spark.read.schema(f"{spec.key} bigint").option("recursiveFileLookup", True)
    journal_ids = reader.parquet(path).toDF("id").distinct()
    return not journal_ids.join(deleted_ids, "id", "left_semi").isEmpty()


def _purge_table(
    lake: Lake, spec: CustomerDataTable, deleted_ids: DataFrame
) -> DataFrame:
    table = lake.table(spec.table)
    join_keys = [spec.key]
    flagged_rows = lookup_join(
        table.read(), deleted_ids.withColumn("is_deleted", lit(True)), join_keys, "left"
    )
    counts_before = checkpointed(
        flagged_rows.groupBy(*DAY_COLUMNS).agg(
            count("*").alias("rows_before"), count("is_deleted").alias("rows_removed")
        )
    )
    affected_days = collect_load_days(counts_before.filter(col("rows_removed") > 0))
    table.rewrite_days(exclude_rows(table, affected_days, deleted_ids), affected_days)

    counts_after = (
        table.read().groupBy(*DAY_COLUMNS).agg(count("*").alias("rows_after"))
    )
    report = counts_before.join(counts_after, list(DAY_COLUMNS), "left")
    return report.withColumn("rows_after", null_to_zero("rows_after"))
