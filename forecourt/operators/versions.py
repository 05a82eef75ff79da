"""Deduplication and as-of lookups for lake tables with multiple row versions per ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, struct

from forecourt.functions.days import DAY_COLUMNS, LOAD_DAY_SQL, load_day
from forecourt.operators.sizes import coalesce_if_small
from forecourt.operators.skew import estimate_partition_count, with_group_aggregates


def latest_version(columns: Sequence[str]) -> Column:
    """Aggregate a group to a struct of its latest row's load day and ``columns``.

    Ties on the load day are broken by the greatest ``columns`` values, with nulls sorting lowest.
    """
    return F.max(struct(*DAY_COLUMNS, *columns))


def keep_earliest_loads(df: DataFrame) -> DataFrame:
    """Keep the rows from each ID's earliest load day, dropping those re-ingested on later days.

    The partition count scales with the row count. This bounds the memory used by the sort and by
    any downstream aggregation in the same stage.
    """
    first_day_df = with_group_aggregates(
        df, "id", estimate_partition_count(df), _first_day=F.min(load_day())
    )
    return first_day_df.filter(load_day() == col("_first_day")).drop("_first_day")


def build_value_history(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Return one row per ``key`` with a ``history`` array of ``(since, value)`` changes.

    Each load day uses its maximum ``value_column``, so a history has at most one entry per day.
    Facts can then be matched as of any day with an equi-join on the key instead of a range join.
    """
    loads_sql = (
        f"sort_array(collect_list(struct({LOAD_DAY_SQL} AS since, value))) AS loads"
    )
    changes_sql = "filter(loads, (load, n) -> n = 0 OR NOT load.value <=> get(loads, n - 1).value)"
    return (
        coalesce_if_small(df)
        .groupBy(key, *DAY_COLUMNS)
        .agg(expr(f"max({value_column}) AS value"))
        .groupBy(key)
        .agg(expr(loads_sql))
        .selectExpr(key, f"{changes_sql} AS history")
    )


def history_start_day(history: Column) -> Column:
    """Return the day of the first entry in ``history``."""
    return get(history, 0)["since"]


def value_as_of(history_column: str, day: str = LOAD_DAY_SQL) -> Column:
    """Return the value in ``history_column`` as of ``day``, or null before its first entry."""
    latest_entry = f"try_element_at({history_column}, -1)"
    as_of_entry = (
        f"try_element_at(filter({history_column}, change -> change.since <= {day}), -1)"
    )
    # Fast path: most rows come after the latest change, so they can skip the array scan.
    return expr(
        f"if({latest_entry}.since <= {day}, {latest_entry}, {as_of_entry}).value"
    )
