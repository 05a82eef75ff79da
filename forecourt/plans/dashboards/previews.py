"""Latest-partition lookups and row previews for lake and warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    collect_list,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from forecourt.functions.days import DAY_COLUMNS, Day, is_in_days, load_day
from forecourt.functions.measures import null_to_zero
from forecourt.operators.ranking import get_top_n
from forecourt.operators.sizes import coalesce_if_small
from forecourt.sources.day_table import DayPartitionedTable

PREVIEW_ROW_COUNT = 10


def preview(rows: DataFrame, count: int = PREVIEW_ROW_COUNT) -> DataFrame:
    """Return the first ``count`` rows, sorted by all columns (nulls last) for determinism."""
    order_by = [asc_nulls_last(name) for name in rows.columns]
    return get_top_n(rows, order_by, count).select("place", *rows.columns)


def preview_latest_day(
    table: DayPartitionedTable, count: int = PREVIEW_ROW_COUNT
) -> DataFrame:
    """Preview a table's latest day partition, adding its total row count as ``day_rows``."""
    latest_df = table.read_newest_day()
    return preview(latest_df, count).withColumn(
        "day_rows", latest_df.agg(F.count("*")).scalar()
    )


def count_rows_per_day(rows: DataFrame) -> DataFrame:
    """Return ``row_count`` for each load day. On a stored table this reads only file footers."""
    return rows.groupBy(*DAY_COLUMNS).agg(F.count("*").alias("row_count"))


def _latest_day_rules() -> dict[str, Column]:
    return {
        "newest": F.max(load_day()),
        "separate_maxima": struct(*(F.max(part).alias(part) for part in DAY_COLUMNS)),
    }


def latest_rows(rows: DataFrame, rule: str = "newest") -> DataFrame:
    """Return the rows for the day selected by ``rule``; see :func:`latest_days` for the rules.

    The day is collected first so that the scan can use partition pruning.
    """
    days_df = coalesce_if_small(rows.select(*DAY_COLUMNS)).distinct()
    day = days_df.agg(_latest_day_rules()[rule]).first()[0]
    return rows.filter(is_in_days([Day(*day)] if day and day.year is not None else []))


def latest_days(rows: DataFrame) -> DataFrame:
    """Return the latest load day and its ``row_count`` under two rules, even for an empty table.

    ``newest`` is the maximum date. ``separate_maxima`` takes the maximum year, month and day
    independently, which can produce a future date when the data crosses a month boundary.
    """
    rules = _latest_day_rules()
    candidates = [
        struct(lit(name).alias("rule"), day.alias("on")) for name, day in rules.items()
    ]
    counts_by_day = map_from_entries(collect_list(struct(load_day(), "row_count")))
    return (
        count_rows_per_day(rows)
        .agg(array(*candidates).alias("choices"), counts_by_day.alias("calendar"))
        .select(inline("choices"), "calendar")
        .select(
            "rule",
            "on.*",
            null_to_zero(try_element_at("calendar", "on")).alias("row_count"),
        )
    )
