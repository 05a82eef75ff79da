"""Commands for database validation and lake maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.cli.options import (
    DATABASE,
    DATE,
    LAKE,
    TABLE,
    TARGET,
    WAREHOUSE,
    Run,
    make_argument_type,
    command,
    option,
)
from forecourt.functions.days import Day
from forecourt.plans.inputs import MissingInput
from forecourt.plans.maintenance import dimensions, repairs
from forecourt.plans.maintenance.purge import purge_deleted_customers
from forecourt.plans.quality import validation
from forecourt.plans.quality.changes import capture_changes
from forecourt.sources.archive import archive_days, rows_ever_loaded
from forecourt.sources.keyed_table import VersionLog
from forecourt.sources.tables import ALL_TABLES, CUSTOMERS, FACTS, Table, table_named

_TABLES_WITH_RULES = [table.name for table in validation.RULES]
TABLE_TO_VALIDATE = option(
    "--table", "a table that has rules", choices=_TABLES_WITH_RULES, required=True
)
CUTOFF = option(
    "--before",
    "the first day that stays",
    type=make_argument_type(Day.parse),
    required=True,
)


def _rows_to_keep(run: Run, table: Table) -> DataFrame:
    source_df = run.database.read(table)
    if source_df.isEmpty():
        raise MissingInput(
            f"the database has no {table.name}; following it would empty the lake"
        )
    return source_df


@command(*DATABASE, TABLE_TO_VALIDATE, TARGET)
def validate(run: Run) -> DataFrame:
    """Split a table into accepted and quarantined rows, and show the quarantined rows."""
    table = table_named(run.arguments.table)
    return validation.validate(run.database, table, run.target).quarantined


@command(*DATABASE, LAKE, TABLE)
def changes(run: Run) -> DataFrame:
    """Show inserted, late-arriving, updated and deleted database rows relative to the lake."""
    table = run.arguments.table
    return capture_changes(
        run.database.read(table), rows_ever_loaded(run.lake.table(table))
    )


@command(*DATABASE, LAKE, TABLE, DATE)
def append_missed(run: Run) -> DataFrame:
    """Append late-committed rows below the watermark to the lake."""
    table = run.arguments.table
    return repairs.append_missed_rows(
        run.database.read(table), run.lake.table(table), run.day
    )


@command(*DATABASE, LAKE, TABLE)
def apply_changes(run: Run) -> None:
    """Apply database updates and deletes to a lake table."""
    table = run.arguments.table
    repairs.apply_changes(_rows_to_keep(run, table), run.lake.table(table))


@command(LAKE, TABLE)
def deduplicate(run: Run) -> None:
    """Deduplicate a lake table by id, keeping the row from the earliest load day."""
    repairs.deduplicate(run.lake.table(run.arguments.table))


@command(LAKE, TABLE, TARGET)
def merge_folders(run: Run) -> DataFrame:
    """Write a compacted copy of a lake table with one unpadded partition directory per day."""
    compacted = repairs.compact_partitions(
        run.lake.table(run.arguments.table), run.target
    )
    return repairs.partition_inventory(compacted)


@command(LAKE, TABLE, CUTOFF, TARGET)
def archive(run: Run) -> None:
    """Move a lake table's old partitions to an archive partitioned by month."""
    archive_days(run.lake.table(run.arguments.table), run.arguments.before, run.target)


@command(*DATABASE, LAKE)
def purge(run: Run) -> DataFrame:
    """Remove deleted customers from the lake, along with their transactions and reviews."""
    return purge_deleted_customers(_rows_to_keep(run, CUSTOMERS), run.lake)


@command(*DATABASE, LAKE.optional(), TARGET)
def merge_customers(run: Run) -> None:
    """Merge database customers into the dimension, seeding a new one from the lake if given."""
    dimension = dimensions.customer_dimension(run.spark, run.target)
    if run.arguments.lake and not dimension.exists():
        dimensions.seed_customers(dimension, run.lake.read(CUSTOMERS))
    dimensions.merge_customers(dimension, run.database.read(CUSTOMERS))


@command(LAKE.optional(), WAREHOUSE.optional(), TARGET.optional())
def leftovers(run: Run) -> None:
    """List directories left by aborted runs and old versions. Run only while no job is writing."""
    tables = [VersionLog(run.spark, run.target)] if run.target else []
    if run.arguments.lake:
        tables += map(run.lake.table, ALL_TABLES)
    if run.arguments.warehouse:
        tables += map(run.warehouse.table, FACTS)
    for table in tables:
        for path in table.leftovers():
            print(path)


COMMANDS = (
    validate,
    changes,
    append_missed,
    apply_changes,
    deduplicate,
    merge_folders,
    archive,
    purge,
    merge_customers,
    leftovers,
)
