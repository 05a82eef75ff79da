"""Refresh stale warehouse partitions after the lake has been repaired or purged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from forecourt.functions.days import DAY_COLUMNS, Day, collect_load_days
from forecourt.operators.frames import union_with_labels, row_hash
from forecourt.plans.warehouse.etl import JoinStrategy, write_facts
from forecourt.plans.warehouse.facts import same_day_facts
from forecourt.sources.lake import LakeReader
from forecourt.sources.tables import Fact
from forecourt.sources.warehouse import Warehouse


def find_mismatched_days(
    stored_df: DataFrame, expected_df: DataFrame, fact: Fact
) -> DataFrame:
    """Return the days on which the facts differ, with ``stored_rows`` and ``expected_rows``.

    Each side is aggregated to a row count and a sum of 64-bit row hashes per day. This avoids
    shuffling fact rows, is independent of row order and still detects changed values.
    """
    side = col("side")
    checksum = row_hash(fact.schema.names)
    day_columns = (
        col(column).alias(alias) for column, alias in zip(fact.day_columns, DAY_COLUMNS)
    )
    return (
        union_with_labels("side", {"stored": stored_df, "expected": expected_df})
        .groupBy(*day_columns)
        .agg(
            count_if(side == "stored").alias("stored_rows"),
            count_if(side == "expected").alias("expected_rows"),
            F.sum(when(side == "stored", checksum).otherwise(-checksum)).alias(
                "difference"
            ),
        )
        .filter((col("difference") != 0) | (col("stored_rows") != col("expected_rows")))
        .drop("difference")
    )


def refresh_stale_days(
    lake: LakeReader,
    warehouse: Warehouse,
    fact: Fact,
    join_strategy: JoinStrategy = same_day_facts,
) -> list[Day]:
    """Rewrite the partitions whose stored facts no longer match the lake, and return their days.

    Other partitions are untouched, so downstream copies and derived data remain valid.
    """
    stale_days = collect_load_days(
        find_mismatched_days(
            warehouse.table(fact).read(), join_strategy(lake, fact, None), fact
        )
    )
    if stale_days:
        write_facts(lake, warehouse, stale_days, [fact], join_strategy)
    return stale_days
