"""Window functions, such as running sums and lag, over sequences too large for one task.

A standard window shuffles all rows of a key to one task. This module splits long sequences into
contiguous slices. The window is evaluated within each slice, and a second window over one summary
row per slice carries state across slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lag,
    lit,
    log1p,
    max_by,
    signum,
    spark_partition_id,
    struct,
)

from forecourt.functions.measures import null_to_zero
from forecourt.operators.frames import union_by_name
from forecourt.operators.skew import HotKeys
from forecourt.sources.scratch import Store, written

GROUP = "_group"
SLICE = "_slice"

# Log-scale buckets per factor of e when slicing by value; each is about three percent wide.
BANDS_PER_LOG_UNIT = 32
NULL_BAND = 2**31 - 1


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function split into a per-slice result and state carried across slices."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative sum through the current row, treating nulls as 0."""
    return SlicedWindowFunction(
        inside=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: null_to_zero(local) + null_to_zero(carry),
    )


def position() -> SlicedWindowFunction:
    """Compute the 1-based row number within each sequence."""
    return running_sum(lit(1))


def running_max(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative maximum through the current row, ignoring nulls."""
    return SlicedWindowFunction(
        inside=lambda window: F.max(value).over(_cumulative_frame(window)),
        summary=F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def previous_row(order_column: str, *columns: str) -> SlicedWindowFunction:
    """Lag ``order_column`` and ``columns`` by one row, as a struct; null for the first row."""
    row = struct(order_column, *columns)
    return SlicedWindowFunction(
        inside=lambda window: lag(row).over(window),
        summary=max_by(row, order_column),
        carry=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def sequence_sum(value: Column) -> SlicedWindowFunction:
    """Compute the sum over the whole sequence, repeated on each of its rows."""
    return SlicedWindowFunction(
        inside=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda local, carry: coalesce(carry, local),
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``key`` and sorted by ``order``.

    ``short`` holds the unsliced sequences, and ``slices`` holds the long ones split into slices.
    """

    key: str
    order: Sequence[Column]
    short: DataFrame | None = None
    slices: DataFrame | None = None

    @classmethod
    def by_id(cls, df: DataFrame, key: str, order_column: str) -> Sequences:
        """Build one sequence per non-null ``key``, ordered by a unique numeric column.

        Non-skewed keys need one scan and one shuffle, however many columns are added. Rows with
        hot keys are materialised to a table and sliced at quantiles of ``order_column``. Each
        sequence therefore comes from a single read, even if the source changes concurrently.
        """
        df = df.filter(col(key).isNotNull())
        hot_keys = HotKeys.find(df, [key])
        if not hot_keys:
            return cls(key, [col(order_column)], short=df)
        hot_rows = written(df.filter(hot_keys.is_hot))
        num_slices = sum(hot_keys.pieces.values())
        quantiles = hot_rows.approxQuantile(
            order_column, [i / num_slices for i in range(num_slices)], 0.5 / num_slices
        )
        splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol=order_column, outputCol=SLICE
        ).transform(hot_rows)
        slices = bucketed.withColumn(SLICE, col(SLICE).cast("int"))
        return cls(key, [col(order_column)], df.filter(~hot_keys.is_hot), slices)

    @classmethod
    def by_value(
        cls,
        df: DataFrame,
        value: Column,
        tiebreakers: Sequence[Column] = (),
        per: Sequence[str] = (),
    ) -> Sequences:
        """Order aggregated rows by ascending ``value``, nulls last, overall or ``per`` group.

        The slices are fixed log-scale buckets, so no statistics have to be computed up front.
        """
        bucket = floor(signum(value) * log1p(F.abs(value)) * BANDS_PER_LOG_UNIT)
        slices = df.withColumns(
            {GROUP: _null_safe_group_key(per), SLICE: coalesce(bucket, lit(NULL_BAND))}
        )
        return cls(GROUP, [value, *tiebreakers], slices=slices)

    @classmethod
    def by_range(
        cls,
        df: DataFrame,
        order_by: Sequence[Column],
        per: Sequence[str] = (),
        store: Store = written,
    ) -> Sequences:
        """Order rows by ``order_by``, which must have no ties, overall or ``per`` group.

        The slices are range partitions, so they are evenly sized for any value distribution. They
        are materialised because recomputing the shuffle would sample different boundaries.
        """
        partitioned = df.repartitionByRange(*per, *order_by)
        slices = store(partitioned.withColumn(SLICE, spark_partition_id()))
        return cls(
            GROUP, order_by, slices=slices.withColumn(GROUP, _null_safe_group_key(per))
        )

    @property
    def rows(self) -> DataFrame:
        dfs = (df for df in (self.short, self.slices) if df is not None)
        return union_by_name(df.drop(GROUP, SLICE) for df in dfs)

    def with_columns(self, **columns: SlicedWindowFunction) -> Sequences:
        """Add the named window columns. Subsequent calls can reference them."""
        return replace(
            self,
            short=None if self.short is None else self._along_short(columns),
            slices=None if self.slices is None else self._along_slices(columns),
        )

    def _along_short(self, columns: Mapping[str, SlicedWindowFunction]) -> DataFrame:
        window = Window.partitionBy(self.key).orderBy(*self.order)
        null_carry = lit(None)
        return self.short.withColumns(
            {
                name: func.combine(func.inside(window), null_carry)
                for name, func in columns.items()
            }
        )

    def _along_slices(self, columns: Mapping[str, SlicedWindowFunction]) -> DataFrame:
        local_window = Window.partitionBy(self.key, SLICE).orderBy(*self.order)
        carry_window = Window.partitionBy(self.key).orderBy(SLICE)
        local_exprs = {}
        summary_exprs = []
        carry_exprs = {}
        combined_exprs = {}
        for name, func in columns.items():
            carry_column = f"_carried_{name}"
            local_exprs[name] = func.inside(local_window)
            summary_exprs.append(func.summary.alias(carry_column))
            carry_exprs[carry_column] = func.carry(col(carry_column), carry_window)
            combined_exprs[name] = func.combine(col(name), col(carry_column))

        slice_summaries = self.slices.groupBy(self.key, SLICE).agg(*summary_exprs)
        return (
            self.slices.withColumns(local_exprs)
            .join(slice_summaries.withColumns(carry_exprs), [self.key, SLICE], "left")
            .withColumns(combined_exprs)
            .drop(*carry_exprs)
        )


def _null_safe_group_key(per: Sequence[str]) -> Column:
    """Combine the grouping columns into a single key in which nulls compare equal."""
    return struct(*per) if per else lit(0)
