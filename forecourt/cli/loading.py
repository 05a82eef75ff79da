"""Commands that load data into the lake and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.cli.options import (
    DATABASE,
    DATE,
    EXPORT,
    LAKE,
    MATCH,
    TARGET,
    WAREHOUSE,
    Run,
    make_argument_type,
    command,
    option,
)
from forecourt.plans.ingest.incremental import ingest_tables
from forecourt.plans.warehouse import etl as jobs
from forecourt.plans.warehouse.late_arrivals import LateArrivalBuffer
from forecourt.plans.warehouse.mart import merge_days, sales_mart
from forecourt.plans.warehouse.refresh import refresh_stale_days
from forecourt.sources.lake import LakeExport
from forecourt.sources.tables import (
    ALL_TABLES,
    FACTS,
    STAR_TABLES,
    TRANSACTION_FACT,
    table_named,
)

TABLES = option(
    "--table",
    "tables; all by default",
    type=make_argument_type(table_named),
    nargs="+",
    default=ALL_TABLES,
)
EVOLVE_SCHEMA = option(
    "--evolve", "follow added, dropped and widened columns", action="store_true"
)


@command(*DATABASE, LAKE, TABLES, DATE, EVOLVE_SCHEMA)
def ingest(run: Run) -> DataFrame:
    """Incrementally ingest new database rows into the lake."""
    table_names = [table.name for table in run.arguments.table]
    results = ingest_tables(
        run.database, run.lake_to_fill, table_names, run.day, run.arguments.evolve
    )
    return run.spark.createDataFrame(results)


@command(LAKE, WAREHOUSE, DATE, MATCH)
def etl(run: Run) -> None:
    """Load one daily partition of both fact tables."""
    jobs.run_etl(run.lake, run.warehouse_to_fill, run.day, run.matching)


@command(*DATABASE, LAKE, WAREHOUSE, DATE, MATCH)
def nightly(run: Run) -> DataFrame:
    """Ingest the warehouse's four source tables, then load that day's facts."""
    lake = run.lake_to_fill
    warehouse = run.warehouse_to_fill
    results = jobs.run_nightly(run.database, lake, warehouse, run.day, run.matching)
    return run.spark.createDataFrame(results)


@command(LAKE, WAREHOUSE, DATE, MATCH)
def catch_up(run: Run) -> None:
    """Load facts for the given day and every later load day."""
    jobs.catch_up(run.lake, run.warehouse_to_fill, run.day, run.matching)


@command(LAKE, WAREHOUSE, MATCH)
def backfill(run: Run) -> None:
    """Rebuild all partitions of both fact tables."""
    jobs.backfill(run.lake, run.warehouse_to_fill, matching=run.matching)


@command(LAKE, WAREHOUSE, MATCH)
def refresh(run: Run) -> None:
    """Rewrite only the warehouse partitions that are out of sync with the lake."""
    for fact in FACTS:
        refresh_stale_days(run.lake, run.warehouse, fact, run.matching)


@command(LAKE, TARGET, DATE.optional())
def release(run: Run) -> None:
    """Load facts whose customer and model dimension rows have arrived, and buffer the rest."""
    for fact in FACTS:
        buffer = LateArrivalBuffer(run.spark, f"{run.target}/{fact.source.name}", fact)
        if run.day:
            buffer.admit_day(run.lake, run.day)
        else:
            buffer.admit(run.lake)


@command(WAREHOUSE, TARGET)
def mart(run: Run) -> None:
    """Merge new warehouse partitions into the all-time sales mart."""
    transactions = run.warehouse.table(TRANSACTION_FACT)
    merge_days(sales_mart(run.spark, run.target), transactions, transactions.days())


@command(EXPORT, LAKE)
def restore(run: Run) -> None:
    """Restore lake tables from an export, partitioned by load day."""
    LakeExport(run.spark, run.arguments.export).restore(
        *STAR_TABLES, root=run.arguments.lake
    )


COMMANDS = (ingest, etl, nightly, catch_up, backfill, refresh, release, mart, restore)
