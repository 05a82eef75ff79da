"""Helpers for load days: the (year, month, day) partition a row was ingested into."""

from __future__ import annotations

import datetime
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    lit,
    struct,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from forecourt.operators.sizes import coalesce_if_small

DAY_COLUMNS = ("year", "month", "day")
LOAD_DAY_SQL = f"struct({', '.join(DAY_COLUMNS)})"
DAYS_PER_WEEK = 7


class Day(NamedTuple):
    """A load day. Days compare as tuples, so partitions with invalid dates still sort."""

    year: int
    month: int
    day: int

    @classmethod
    def parse(cls, value: DayLike) -> Day:
        """Parse an execution date; strings must be valid dates in YYYY-MM-DD format."""
        if isinstance(value, Day):
            return value
        if isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
            value = datetime.date.fromisoformat(value)
        if not isinstance(value, datetime.date):
            raise ValueError(
                f"the execution date must be written as YYYY-MM-DD, not {value!r}"
            )
        return cls(value.year, value.month, value.day)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}-{self.day:02d}"


DayLike = Day | datetime.date | str

# The load days a job processes; None means all days.
Days = Collection[Day] | None


def load_day() -> Column:
    """Return a row's load day as a struct that can be compared and sorted."""
    return struct(*DAY_COLUMNS)


def is_in_days(days: Collection[Day], columns: Sequence[str] = DAY_COLUMNS) -> Column:
    """Return a filter for rows in ``days`` that supports predicate pushdown."""
    if not days:
        return lit(False)
    in_lists = (", ".join(map(str, sorted(set(values)))) for values in zip(*days))
    predicates = [f"{name} IN ({in_list})" for name, in_list in zip(columns, in_lists)]
    if len(days) > 1:
        in_list = ", ".join(f"'{year}/{month}/{day}'" for year, month, day in days)
        predicates.append(f"concat_ws('/', {', '.join(columns)}) IN ({in_list})")
    return expr(" AND ".join(predicates))


def is_after(day: Day, columns: Sequence[str] = DAY_COLUMNS) -> Column:
    """Return a filter for rows after ``day`` that supports predicate pushdown."""
    year, month, day_of_month = map(col, columns)
    later_in_year = (month > day.month) | (
        (month == day.month) & (day_of_month > day.day)
    )
    return (year > day.year) | ((year == day.year) & later_in_year)


def is_before(day: Day, columns: Sequence[str] = DAY_COLUMNS) -> Column:
    """Return a filter for rows before ``day``."""
    return ~(is_in_days([day], columns) | is_after(day, columns))


def lookup_by_load_day(values_by_day: Mapping[Day, int]) -> Column:
    """Look up the value for a row's load day, returning null if there is none."""

    # Spark map lookups are linear scans, so nest the maps by year and month to keep each small.
    def build_map_sql(days: Iterator[Day], level: int = 0) -> str:
        if level == len(DAY_COLUMNS):
            return f"{values_by_day[next(days)]}L"
        groups = groupby(days, itemgetter(level))
        entries = ", ".join(
            f"{key}, {build_map_sql(group, level + 1)}" for key, group in groups
        )
        return f"map({entries})"

    if not values_by_day:
        return lit(None).cast("bigint")
    year, month, day = map(col, DAY_COLUMNS)
    return expr(build_map_sql(iter(sorted(values_by_day))))[year][month][day]


def load_date() -> Column:
    """Return a row's load day as a date, or null if it is not a valid date."""
    midnight = try_make_timestamp_ntz(*map(col, DAY_COLUMNS), lit(0), lit(0), lit(0))
    return when(
        col("year").between(datetime.MINYEAR, datetime.MAXYEAR), midnight.cast("date")
    )


def week_start_date(date: Column) -> Column:
    """Return the Monday of the week containing ``date``."""
    return date_sub(date, weekday(date))


def collect_load_days(df: DataFrame) -> list[Day]:
    """Collect the distinct load days of ``df``, oldest first. The date range bounds the size."""
    days = coalesce_if_small(df.select(*DAY_COLUMNS)).distinct()
    return sorted(Day(*row) for row in days.collect())
