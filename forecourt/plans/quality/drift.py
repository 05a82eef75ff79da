"""Volume and distribution drift of daily transaction loads against a rolling baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    grouping,
    posexplode,
    try_divide,
    when,
)

from forecourt.functions.days import DAY_COLUMNS, load_day
from forecourt.operators.sequences import Sequences, running_sum, sequence_sum
from forecourt.sources.scratch import written

BASELINE_LOADS = 7


def compute_load_drift(
    transactions: DataFrame, baseline_loads: int = BASELINE_LOADS
) -> DataFrame:
    """Compare each load day with a baseline of the preceding ``baseline_loads`` non-empty days.

    ``volume_ratio`` is the day's row count divided by the baseline's daily average.
    ``amount_distance`` is the Kolmogorov-Smirnov statistic for the two amount distributions, and
    ``payment_distance`` is the total variation distance between the payment method distributions.
    All metrics are exact, and null if either side has no data to compare.

    A single scan counts amounts and payment methods per day; all later steps use those counts.
    """
    day_cols = list(DAY_COLUMNS)
    amount = col("amount")
    method = col("payment_method")
    counts = written(
        transactions.groupingSets(
            [[*day_cols, amount], [*day_cols, method]], *day_cols, amount, method
        ).agg(count("*").alias("rows"), (grouping(method) == 1).alias("is_amount"))
    )
    method_counts = counts.filter(~col("is_amount"))
    amount_counts = counts.filter(amount.isNotNull())

    # One row per day is small enough for an unpartitioned window and a broadcast.
    day_window = Window.orderBy(*day_cols)
    baseline_window = day_window.rowsBetween(-baseline_loads, -1)
    load_stats = method_counts.groupBy(*day_cols).agg(F.sum("rows").alias("row_count"))
    load_stats = load_stats.select(
        "*",
        (col("row_count") / avg("row_count").over(baseline_window)).alias(
            "volume_ratio"
        ),
        F.sum("row_count").over(baseline_window).alias("baseline_rows"),
        collect_list(load_day())
        .over(day_window.rowsBetween(0, baseline_loads))
        .alias("counts_for"),
    )
    load_stats = broadcast(written(load_stats))

    current_count = col("own")
    baseline_count = col("baseline")
    cumulative = Sequences.by_value(
        _counts_with_baseline(amount_counts, load_stats, "amount"), amount, per=day_cols
    )
    cumulative = cumulative.with_columns(
        own_so_far=running_sum(current_count),
        own_total=sequence_sum(current_count),
        baseline_so_far=running_sum(baseline_count),
        baseline_total=sequence_sum(baseline_count),
    )
    cdf_diff = _abs_share_diff(
        "own_so_far", "own_total", "baseline_so_far", "baseline_total"
    )
    amount_drift = cumulative.rows.groupBy(*day_cols).agg(
        F.max(cdf_diff).alias("amount_distance")
    )
    payment_drift = (
        _counts_with_baseline(method_counts, load_stats, "payment_method")
        .join(load_stats, day_cols)
        .groupBy(*day_cols)
        .agg(
            (
                F.sum(_abs_share_diff("own", "row_count", "baseline", "baseline_rows"))
                / 2
            ).alias("payment")
        )
    )
    return (
        load_stats.select(*day_cols, "row_count", "volume_ratio")
        .join(payment_drift.join(amount_drift, day_cols, "left"), day_cols)
        .select(*day_cols, "row_count", "volume_ratio", "amount_distance", "payment")
        .withColumnRenamed("payment", "payment_distance")
    )


def _counts_with_baseline(
    counts: DataFrame, load_stats: DataFrame, value_col: str
) -> DataFrame:
    """Return current-day (``own``) and ``baseline`` row counts per day and ``value_col`` value."""
    exploded = counts.join(load_stats, list(DAY_COLUMNS)).select(
        value_col, "rows", posexplode("counts_for").alias("loads_later", "target")
    )
    row_count = col("rows")
    is_current_load = col("loads_later") == 0
    return exploded.groupBy(*(f"target.{name}" for name in DAY_COLUMNS), value_col).agg(
        F.sum(when(is_current_load, row_count).otherwise(0)).alias("own"),
        F.sum(when(is_current_load, 0).otherwise(row_count)).alias("baseline"),
    )


def _abs_share_diff(
    count_col: str, total_col: str, baseline_count_col: str, baseline_total_col: str
) -> Column:
    return F.abs(
        try_divide(count_col, total_col)
        - try_divide(baseline_count_col, baseline_total_col)
    )
