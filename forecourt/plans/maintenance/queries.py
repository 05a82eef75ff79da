"""Maintenance job entry points that run against a working copy of an exported lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.days import Day, DayLike
from forecourt.operators.frames import union_with_labels
from forecourt.plans.ingest.queries import EXECUTION_DATE
from forecourt.plans.inputs import InputSource, resolve_database, resolve_lake
from forecourt.plans.maintenance.dimensions import (
    customer_dimension,
    merge_customers,
    price_history,
    seed_customers,
)
from forecourt.plans.maintenance.purge import purge_deleted_customers
from forecourt.plans.maintenance.repairs import (
    append_missed_rows,
    apply_changes,
    deduplicate,
)
from forecourt.plans.warehouse.etl import backfill
from forecourt.plans.warehouse.refresh import refresh_stale_days
from forecourt.sources.database import DatabaseExport
from forecourt.sources.lake import LakeExport
from forecourt.sources.scratch import new_scratch_path, written
from forecourt.sources.tables import (
    CAR_MODELS,
    CUSTOMERS,
    REVIEW_FACT,
    REVIEWS,
    TRANSACTIONS,
)
from forecourt.sources.warehouse import Warehouse

ARCHIVE_CUTOFFS = ("2023-12-14", "2024-01-13")


def lake_missed_rows_repair(
    spark: SparkSession, export: str, execution_date: DayLike = EXECUTION_DATE
) -> DataFrame:
    """Append late-arriving reviews with ids below the watermark and return the appended rows."""
    day = Day.parse(execution_date)
    table = LakeExport(spark, export).restore(REVIEWS).table(REVIEWS)
    missed_rows = append_missed_rows(
        DatabaseExport(spark, export).read(REVIEWS), table, day
    )
    return table.read([day]).join(missed_rows, "id", "left_semi")


def lake_change_repair(spark: SparkSession, export: str) -> DataFrame:
    """Apply source updates and deletes to the lake's reviews and return the updated table."""
    table = LakeExport(spark, export).restore(REVIEWS).table(REVIEWS)
    apply_changes(DatabaseExport(spark, export).read(REVIEWS), table)
    return table.read()


def lake_deduplicate(spark: SparkSession, export: str) -> DataFrame:
    """Deduplicate the lake's transactions by id and return the rewritten table."""
    table = LakeExport(spark, export).restore(TRANSACTIONS).table(TRANSACTIONS)
    deduplicate(table)
    return table.read()


def review_warehouse_refresh(spark: SparkSession, export: str) -> DataFrame:
    """Backfill the review facts, deduplicate the lake's reviews, then refresh stale partitions."""
    lake_export = LakeExport(spark, export)
    warehouse = Warehouse.fresh(spark)
    backfill(lake_export, warehouse, [REVIEW_FACT])
    lake = lake_export.restore(CUSTOMERS, CAR_MODELS, REVIEWS)
    deduplicate(lake.table(REVIEWS))
    refresh_stale_days(lake, warehouse, REVIEW_FACT)
    return warehouse.table(REVIEW_FACT).read()


def deleted_customer_purge(spark: SparkSession, export: str) -> DataFrame:
    """Purge deleted customers from three lake tables and return row counts per table and day."""
    lake = LakeExport(spark, export).restore(CUSTOMERS, TRANSACTIONS, REVIEWS)
    return purge_deleted_customers(DatabaseExport(spark, export).read(CUSTOMERS), lake)


def customer_dimension_merge(spark: SparkSession, data: InputSource) -> DataFrame:
    """Seed the customer dimension from the lake, merge in the source rows and return the result."""
    dimension = customer_dimension(spark, new_scratch_path(spark, "customers"))
    seed_customers(dimension, resolve_lake(spark, data).read(CUSTOMERS))
    merge_customers(dimension, resolve_database(spark, data).read(CUSTOMERS))
    return dimension.read()


def model_price_history(spark: SparkSession, data: InputSource) -> DataFrame:
    """Write and return the name and price history of every car model."""
    history = price_history(resolve_lake(spark, data).read(CAR_MODELS))
    return written(history, new_scratch_path(spark, "prices"))
