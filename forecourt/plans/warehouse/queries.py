"""End-to-end warehouse jobs. Any output is written to the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.days import DAY_COLUMNS, Day, DayLike
from forecourt.operators.frames import union_with_labels
from forecourt.plans.inputs import InputSource, resolve_lake
from forecourt.plans.warehouse.audit import quarantine_dropped_facts, reconcile
from forecourt.plans.warehouse.etl import JoinStrategy, backfill, run_etl
from forecourt.plans.warehouse.facts import as_of_facts, same_day_facts
from forecourt.plans.warehouse.late_arrivals import LateArrivalBuffer
from forecourt.plans.warehouse.mart import merge_days, sales_mart
from forecourt.sources.day_table import DayPartitionedTable
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import FACTS, REVIEW_FACT, TRANSACTION_FACT, Fact
from forecourt.sources.warehouse import Warehouse

ETL_DATE = "2024-02-10"


def _backfill_fact_table(
    spark: SparkSession,
    data: InputSource,
    fact: Fact,
    matching: JoinStrategy = same_day_facts,
) -> DayPartitionedTable:
    warehouse = Warehouse.fresh(spark)
    backfill(resolve_lake(spark, data), warehouse, [fact], matching)
    return warehouse.table(fact)


def warehouse_daily_etl(
    spark: SparkSession, data: InputSource, execution_date: DayLike = ETL_DATE
) -> DataFrame:
    """Load one day into both fact tables and return their union."""
    warehouse = Warehouse.fresh(spark)
    run_etl(resolve_lake(spark, data), warehouse, execution_date)
    fact_dfs = {
        fact.kind: warehouse.counted_facts(fact).withColumnRenamed(
            fact.id_column, "fact_id"
        )
        for fact in FACTS
    }
    return union_with_labels("fact", fact_dfs).select(
        "fact",
        "fact_id",
        "customer_id",
        "customer_name",
        "model_id",
        "model_name",
        *TRANSACTION_FACT.measures,
        *REVIEW_FACT.measures,
        *DAY_COLUMNS,
    )


def transaction_warehouse(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return all transaction facts as a view over the lake, without writing anything."""
    return same_day_facts(resolve_lake(spark, data), TRANSACTION_FACT)


def review_warehouse(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return all review facts as a view over the lake, without writing anything."""
    return same_day_facts(resolve_lake(spark, data), REVIEW_FACT)


def transaction_facts_of_day(
    spark: SparkSession, data: InputSource, execution_date: DayLike = ETL_DATE
) -> DataFrame:
    """Return the transaction facts that the daily ETL would write (dry run)."""
    return same_day_facts(
        resolve_lake(spark, data), TRANSACTION_FACT, [Day.parse(execution_date)]
    )


def review_warehouse_as_of(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return review facts with names as of their load day, as a view over the lake."""
    return as_of_facts(resolve_lake(spark, data), REVIEW_FACT)


def transaction_warehouse_backfill(spark: SparkSession, data: InputSource) -> DataFrame:
    """Backfill the transaction fact table for every load day and read it back."""
    return _backfill_fact_table(spark, data, TRANSACTION_FACT).read()


def review_warehouse_backfill(spark: SparkSession, data: InputSource) -> DataFrame:
    """Backfill the review fact table for every load day and read it back."""
    return _backfill_fact_table(spark, data, REVIEW_FACT).read()


def transaction_warehouse_as_of(spark: SparkSession, data: InputSource) -> DataFrame:
    """Backfill the transaction fact table with names as of each load day and read it back."""
    return _backfill_fact_table(spark, data, TRANSACTION_FACT, as_of_facts).read()


def review_warehouse_late_dimensions(
    spark: SparkSession, data: InputSource
) -> DataFrame:
    """Release the reviews whose customer and model have arrived, and buffer the rest."""
    buffer = LateArrivalBuffer(spark, new_scratch_path(spark, "reviews"), REVIEW_FACT)
    buffer.admit(resolve_lake(spark, data))
    return buffer.released.read()


def warehouse_dropped_facts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Quarantine the rows dropped by the same-day join and return them with the reasons."""
    path = new_scratch_path(spark, "quarantine")
    return quarantine_dropped_facts(resolve_lake(spark, data), path).read()


def warehouse_reconciliation(spark: SparkSession, data: InputSource) -> DataFrame:
    """Reconcile daily row counts and revenue between the lake and the warehouse."""
    return reconcile(resolve_lake(spark, data))


def report_mart_refresh(
    spark: SparkSession, data: InputSource, daily_from: DayLike = ETL_DATE
) -> DataFrame:
    """Seed the sales mart with the days before ``daily_from``, then merge one day at a time.

    The latest day is submitted twice to simulate a rerun of its ETL.
    """
    transactions = _backfill_fact_table(spark, data, TRANSACTION_FACT)
    mart = sales_mart(spark, new_scratch_path(spark, "mart"))
    cutoff_day = Day.parse(daily_from)
    days = transactions.days()
    merge_days(mart, transactions, [day for day in days if day < cutoff_day])
    for day in [day for day in days if day >= cutoff_day] + days[-1:]:
        merge_days(mart, transactions, [day])
    return mart.read()
