"""Entry points for the data quality checks. Outputs are written to the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from forecourt.operators.frames import union_with_labels
from forecourt.plans.inputs import InputSource, resolve_database, resolve_lake
from forecourt.plans.quality.changes import capture_changes
from forecourt.plans.quality.drift import compute_load_drift
from forecourt.plans.quality.profiles import profile_columns, load_inventory
from forecourt.plans.quality.repeats import (
    find_consecutive_duplicates,
    identity_clusters,
)
from forecourt.plans.quality.validation import RULES, validate
from forecourt.session import run_concurrently
from forecourt.sources.scratch import new_scratch_path, written
from forecourt.sources.tables import (
    ALL_TABLES,
    CUSTOMERS,
    STAR_TABLES,
    TRANSACTIONS,
    Table,
)


def source_validation(spark: SparkSession, data: InputSource) -> DataFrame:
    """Split source rows into accepted and quarantined sets and return every validation failure."""
    database = resolve_database(spark, data)
    output_path = new_scratch_path(spark, "validation")

    def validate_table(table: Table) -> tuple[str, DataFrame]:
        quarantined = validate(
            database, table, f"{output_path}/{table.name}"
        ).quarantined
        return table.source_name, quarantined.select("id", inline("problems"))

    return union_with_labels(
        "table_name", dict(run_concurrently(spark, validate_table, RULES))
    )


def source_column_profile(spark: SparkSession, data: InputSource) -> DataFrame:
    """Profile null counts, distinct counts and string lengths for all seven source tables."""
    database = resolve_database(spark, data)
    tables = {table.source_name: database.read(table) for table in ALL_TABLES}
    return profile_columns(tables)


def source_change_capture(spark: SparkSession, data: InputSource) -> DataFrame:
    """Write and return a change table of new, late-arriving, updated and deleted transactions."""
    source_df = resolve_database(spark, data).read(TRANSACTIONS)
    changes = capture_changes(source_df, resolve_lake(spark, data).read(TRANSACTIONS))
    return written(changes, new_scratch_path(spark, "changes"))


def lake_day_inventory(spark: SparkSession, data: InputSource) -> DataFrame:
    """Summarize each lake table by load day to detect missing loads, duplicate runs and reloads."""
    lake = resolve_lake(spark, data)
    return load_inventory({table.lake_name: lake.read(table) for table in STAR_TABLES})


def load_drift_monitor(spark: SparkSession, data: InputSource) -> DataFrame:
    """Measure each transaction load's drift from the previous seven to detect anomalous loads."""
    return compute_load_drift(resolve_lake(spark, data).read(TRANSACTIONS))


def double_entered_transactions(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find transactions that were probably submitted twice under different ids."""
    return find_consecutive_duplicates(resolve_database(spark, data).read(TRANSACTIONS))


def customer_identity_clusters(spark: SparkSession, data: InputSource) -> DataFrame:
    """Cluster customer records linked by shared email addresses or phone numbers."""
    return identity_clusters(resolve_database(spark, data).read(CUSTOMERS))
