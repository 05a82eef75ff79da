"""Handle late-arriving dimensions by buffering rows until their customer and model are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, when

from forecourt.functions.days import (
    DAY_COLUMNS,
    Day,
    DayLike,
    Days,
    collect_load_days,
    load_day,
)
from forecourt.operators.joins import star_join
from forecourt.operators.versions import history_start_day, value_as_of
from forecourt.plans.warehouse.facts import DIMENSION_REFS
from forecourt.sources.day_table import DayPartitionedTable
from forecourt.sources.lake import LakeReader
from forecourt.sources.scratch import new_scratch_folder, written
from forecourt.sources.tables import INTEGER, Fact

READY_COLUMNS = {f"ready_{part}": part for part in DAY_COLUMNS}


def with_ready_day(df: DataFrame, lake: LakeReader) -> DataFrame:
    """Add ``ready``, the first day on which a row, its customer and its model were all loaded.

    Dimension names are resolved as of that day. ``ready`` is null if either dimension is missing.
    """
    histories = (ref.name_histories(ref.loads(lake)) for ref in DIMENSION_REFS)
    joined_df = star_join(df, *histories, how="left")
    customer_start, model_start = (
        history_start_day(col(ref.role)) for ref in DIMENSION_REFS
    )
    ready_day = greatest(load_day(), customer_start, model_start)
    name_columns = {ref.name: value_as_of(ref.role, "ready") for ref in DIMENSION_REFS}
    return (
        joined_df.withColumn(
            "ready",
            when(customer_start.isNotNull() & model_start.isNotNull(), ready_day),
        )
        .withColumns(name_columns)
        .drop(*(ref.role for ref in DIMENSION_REFS))
    )


class LateArrivalBuffer:
    """Two tables under ``base_path``, both partitioned by the rows' original load day.

    Each lake row stays in ``waiting`` until its customer and model have arrived, and is then
    written to ``released`` as a fact.
    """

    def __init__(self, spark: SparkSession, base_path: str, fact: Fact):
        self.fact = fact
        schema = fact.schema
        for name in READY_COLUMNS:
            schema = schema.add(name, INTEGER)
        self.released = DayPartitionedTable(
            spark, f"{base_path}/released", schema, fact.day_columns
        )
        self.waiting = DayPartitionedTable(
            spark, f"{base_path}/waiting", fact.source.lake_schema
        )

    def admit_day(self, lake: LakeReader, execution_date: DayLike) -> list[Day]:
        """Process one load day and any days with newly ready rows; return the processed days."""
        ready_df = with_ready_day(self.waiting.read(), lake).filter(
            col("ready").isNotNull()
        )
        days = sorted({Day.parse(execution_date), *collect_load_days(ready_df)})
        self.admit(lake, days)
        return days

    def admit(self, lake: LakeReader, days: Days = None) -> None:
        """Route the lake rows of ``days`` (default: all) to the two tables, overwriting those days."""
        staging_dir = new_scratch_folder(self.waiting.spark, "arrivals")
        staged_df = written(
            with_ready_day(lake.read(self.fact.source, days), lake), staging_dir.path
        )
        ready_day = col("ready")
        dated_df = staged_df.withColumns(
            {name: ready_day[part] for name, part in READY_COLUMNS.items()}
        )
        facts_df = self.fact.shaped(
            dated_df.filter(ready_day.isNotNull()), *READY_COLUMNS
        )

        # Write the waiting table last so that, after a failure, it still shows the days to release.
        self.released.replace_days(facts_df, days)
        self.waiting.replace_days(staged_df.filter(ready_day.isNull()), days)
        staging_dir.remove()
