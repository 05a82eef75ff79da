"""Skew-resistant joins between fact tables and dimensions of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from forecourt.functions.days import DAY_COLUMNS
from forecourt.operators.day_tasks import DAY_TASK, DayPartitioner
from forecourt.operators.frames import unique_column_name
from forecourt.operators.sizes import (
    fits_shuffle_partitions,
    is_broadcastable,
    choose_join_strategy,
)
from forecourt.operators.skew import HotKeys, deterministic_salt

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


class Dimension(NamedTuple):
    """A dimension table and its join keys, which must match the fact columns by name and type.

    ``repeats`` marks a dimension that may have any number of rows per key. ``then`` is a transform
    applied right after the join, so that a large column can be reduced before the next shuffle.
    ``day_tasks`` controls the join's partitioning and is set by :func:`with_day_partitioning`.
    """

    rows: DataFrame
    keys: Sequence[str]
    repeats: bool = False
    then: Callable[[DataFrame], DataFrame] | None = None
    day_tasks: DayPartitioner | None = None


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Run :func:`star_join` with a single dimension that has few rows per key."""
    return star_join(facts, Dimension(dimension, keys), how=how)


def star_join(
    facts: DataFrame, *dimensions: Dimension, how: JoinType = "inner"
) -> DataFrame:
    """Equi-join ``facts`` to each dimension in turn, with the same result as plain joins.

    Small dimensions are broadcast. Larger ones use a shuffle join with hot keys salted; the facts
    need no sorting as long as each partition of the dimension fits in memory. Hot keys for all
    dimensions are detected in a single scan of the facts.
    """
    if how != "inner" and any(dimension.repeats for dimension in dimensions):
        raise ValueError(
            "a dimension with repeated keys can only take part in an inner join"
        )
    broadcast_flags = [is_broadcastable(dimension.rows) for dimension in dimensions]
    shuffle_keys = [
        dim.keys
        for dim, use_broadcast in zip(dimensions, broadcast_flags)
        if not use_broadcast
    ]
    hot_keys_per_join = HotKeys.find_each(facts, shuffle_keys)
    joined = facts
    base_salt_column = unique_column_name("_scatter", facts)
    salt_column = unique_column_name("_salt", facts)
    if is_salted := any(hot_keys_per_join):
        joined = facts.withColumn(base_salt_column, deterministic_salt(facts))
    for dimension, use_broadcast in zip(dimensions, broadcast_flags):
        if use_broadcast:
            joined = joined.join(broadcast(dimension.rows), list(dimension.keys), how)
        else:
            hot_keys = replace(hot_keys_per_join.pop(0), salt=salt_column)
            joined = _salted_join(
                hot_keys.spread(joined, col(base_salt_column)), dimension, hot_keys, how
            )
        if dimension.then:
            joined = dimension.then(joined)
    return joined.drop(base_salt_column) if is_salted else joined


def with_day_partitioning(
    facts: DataFrame, dimensions: Sequence[Dimension]
) -> Sequence[Dimension]:
    """Configure ``dimensions`` so an inner :func:`star_join` ends up partitioned by load day.

    The join returns the same rows plus a ``DAY_TASK`` column, and can be written without another
    shuffle. The dimensions are returned unchanged if all are broadcast, or if any has hot keys,
    since join fan-out could then far exceed a day's fact row count.
    """
    large_dims = {
        i: dim for i, dim in enumerate(dimensions) if not is_broadcastable(dim.rows)
    }
    dim_hot_keys = (
        HotKeys.find(dim.rows, dim.keys) for dim in large_dims.values() if dim.repeats
    )
    if not large_dims or any(dim_hot_keys):
        return dimensions
    daily_dims = {
        i: dim for i, dim in large_dims.items() if set(DAY_COLUMNS) <= set(dim.keys)
    }
    partitioner = DayPartitioner.to_hold(
        facts, *(dim.rows for dim in daily_dims.values())
    )
    if partitioner is None:
        return dimensions
    if (last_index := max(large_dims)) not in daily_dims:
        daily_dims[last_index] = _expand_dimension_by_day(facts, large_dims[last_index])
    result = list(dimensions)
    for i, dim in daily_dims.items():
        # The dimension has no hot keys, so the join can skip checking it again.
        result[i] = dim._replace(
            repeats=False, day_tasks=replace(partitioner, write=i == last_index)
        )
    return result


def _expand_dimension_by_day(facts: DataFrame, dimension: Dimension) -> Dimension:
    """Replicate each dimension row for every load day on which its key appears in ``facts``.

    Each key is looked up at most once per day, so there are no hot keys. The only fact columns
    available to ``then`` are the join keys and the load day.
    """
    daily_keys = facts.select(*dimension.keys, *DAY_COLUMNS).distinct()
    expanded = daily_keys.join(
        dimension.rows.hint(choose_join_strategy(dimension.rows)), list(dimension.keys)
    )
    return Dimension(
        dimension.then(expanded) if dimension.then else expanded, daily_keys.columns
    )


def _salted_join(
    facts: DataFrame, dimension: Dimension, hot_keys: HotKeys, how: JoinType
) -> DataFrame:
    keys = list(dimension.keys)
    if facts.select(*keys).dtypes != dimension.rows.select(*keys).dtypes:
        raise TypeError(f"the join keys {keys} must have the same types on both sides")
    left = facts
    right = hot_keys.replicate(dimension.rows)
    salt_columns = hot_keys.salt_columns
    if dimension.repeats:
        # For keys that are hot in the dimension, salt the dimension and replicate the facts.
        dim_hot_keys = HotKeys.find(dimension.rows, keys).besides(hot_keys)
        left = dim_hot_keys.replicate(left)
        right = dim_hot_keys.spread(right)
        salt_columns += dim_hot_keys.salt_columns
    elif dimension.day_tasks:
        return dimension.day_tasks.join(left, right, keys + salt_columns).drop(
            *salt_columns
        )
    elif fits_shuffle_partitions(dimension.rows):
        right = right.hint("shuffle_hash")
    return left.join(right, keys + salt_columns, how).drop(*salt_columns)
