"""Warehouse ETL: daily loads, backfills and the nightly pipeline."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from forecourt.functions.days import Day, DayLike, Days, collect_load_days, is_after
from forecourt.operators.frames import union_by_name
from forecourt.plans.ingest.incremental import Ingested, ingest_tables
from forecourt.plans.warehouse.facts import as_of_facts, same_day_facts
from forecourt.session import run_concurrently
from forecourt.sources.database import Database
from forecourt.sources.lake import Lake, LakeReader
from forecourt.sources.tables import FACTS, STAR_TABLES, Fact
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class JoinStrategy(Protocol):
    def __call__(
        self, lake: LakeReader, fact: Fact, days: Days, by_day: bool = False
    ) -> DataFrame:
        """Build facts for ``days``, or for all days if ``None``.

        ``by_day`` lets the join cluster its output for a day-partitioned write.
        """


# Strategies for joining source rows to the customer and model dimensions.
JOIN_STRATEGIES: dict[str, JoinStrategy] = {
    "same-day": same_day_facts,
    "as-of": as_of_facts,
}


def write_facts(
    lake: LakeReader,
    warehouse: Warehouse,
    days: Days,
    facts: Sequence[Fact] = FACTS,
    matching: JoinStrategy = same_day_facts,
) -> None:
    """Overwrite the ``days`` partitions of each fact table, using a single join for all days.

    Other partitions are unchanged, so a run interrupted before, during or between writes is safe
    to retry. A day missing from a lake table produces no facts.
    """
    by_day = days is None or len(days) > 1

    def write_fact_table(fact: Fact) -> None:
        warehouse.table(fact).replace_days(matching(lake, fact, days, by_day), days)
        log.info(
            "%s: wrote %s", fact.folder, ", ".join(map(str, days or ())) or "all days"
        )

    run_concurrently(warehouse.spark, write_fact_table, facts)


def run_etl(
    lake: LakeReader,
    warehouse: Warehouse,
    execution_date: DayLike,
    matching: JoinStrategy = same_day_facts,
) -> None:
    """Run the daily ETL, writing the ``execution_date`` partition of both fact tables."""
    write_facts(lake, warehouse, [Day.parse(execution_date)], matching=matching)


def catch_up(
    lake: LakeReader,
    warehouse: Warehouse,
    since: DayLike,
    matching: JoinStrategy = same_day_facts,
) -> list[Day]:
    """Write ``since`` and every later day with transactions or reviews, and return these days."""
    start_day = Day.parse(since)
    later_rows = union_by_name(
        lake.read(fact.source).filter(is_after(start_day)) for fact in FACTS
    )
    days = [start_day, *collect_load_days(later_rows)]
    write_facts(lake, warehouse, days, matching=matching)
    return days


def backfill(
    lake: LakeReader,
    warehouse: Warehouse,
    facts: Sequence[Fact] = FACTS,
    matching: JoinStrategy = same_day_facts,
) -> None:
    """Rebuild all partitions of ``facts``, as if the ETL had run for every day."""
    write_facts(lake, warehouse, None, facts, matching)


def run_nightly(
    database: Database,
    lake: Lake,
    warehouse: Warehouse,
    execution_date: DayLike,
    matching: JoinStrategy = same_day_facts,
) -> list[Ingested]:
    """Ingest the warehouse's four source tables, then run the daily ETL if all succeed."""
    ingested = ingest_tables(
        database, lake, [table.name for table in STAR_TABLES], execution_date
    )
    run_etl(lake, warehouse, execution_date, matching)
    return ingested
