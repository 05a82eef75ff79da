"""DataFrame helpers for unions, checksums and subtotals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from itertools import compress, product
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    count,
    explode,
    lag,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash that is sensitive to null position and sums without overflow."""
    return xxhash64(to_json(struct(*columns))).cast("decimal(20,0)")


def checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    return tuple(df.agg(count("*"), F.sum(row_hash(df.columns))).first())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_labels(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`union_by_name`, but prepend ``label_column`` with each row's source name."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def in_every_subtotal(rows: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Replicate each row for every grouping set of ``axes``, setting excluded axes to null.

    Like ``grouping_id``, ``rolled_up`` is a bitmask of the excluded axes. Unlike ``cube``, this
    preserves the input partitioning, so a downstream aggregation may avoid a shuffle.
    """
    expanded = rows.withColumn("rolled_up", explode(lit(list(range(2 ** len(axes))))))
    is_grouped = {
        name: bit_get("rolled_up", lit(bit)) == 0 for bit, name in enumerate(axes[::-1])
    }
    return expanded.withColumns(
        {name: when(is_grouped[name], col(name)) for name in axes}
    )


def flag_first_in_subtotals(
    entity_keys: Sequence[str], axes: Sequence[str]
) -> list[Column]:
    """Return one flag per ``rolled_up`` value, marking each entity's first row in that subtotal.

    Summing a subtotal's flags gives its distinct count of ``entity_keys``. A sort is reused for
    every grouping set that is a prefix of its ordering, so the eight grouping sets of three axes
    need only three sorts.
    """
    rotations = [[*axes[start:], *axes[:start]] for start in range(len(axes))]
    flags = []
    for mask in product((True, False), repeat=len(axes)):
        group_keys = list(compress(axes, mask))
        matching_orders = (
            order
            for order in rotations
            if set(order[: len(group_keys)]) == set(group_keys)
        )
        window = Window.partitionBy(*entity_keys).orderBy(
            *next(matching_orders, [*group_keys, *axes])
        )
        key_changes = (
            ~lag(name).over(window).eqNullSafe(col(name)) for name in group_keys
        )
        flags.append(reduce(or_, key_changes, row_number().over(window) == 1))
    return flags
