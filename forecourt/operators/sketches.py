"""Approximate heavy-hitter detection in a single pass with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# A sketch that tracks m values overcounts by at most 2.625 / m of its rows, and may miss a value
# with twice that frequency. These sizes, divided by the support threshold (``share``), keep both
# errors within a quarter of that threshold.
TRACKED_VALUES = 21
REPORTED_VALUES = 8

# Spark's sketch tracks fewer than a million values, which sets a lower bound on the support.
MIN_SUPPORT = TRACKED_VALUES / 999_999

# Per-partition sketches are first merged in this many groups, so no task has to merge them all.
MERGE_GROUPS = 128


def frequent_values(rows: DataFrame, value: Column, share: float) -> DataFrame:
    """Return the heavy hitters as ``value``, ``estimate`` and ``total`` (the exact row count).

    The result includes every value that occurs in at least ``share`` of the rows and none below
    half of that, so it has at most ``2 / share`` values. The error of each estimated count is at
    most ``share * total / 4``.
    """
    k, max_tracked = (
        lit(math.ceil(n / share)) for n in (REPORTED_VALUES, TRACKED_VALUES)
    )
    sketch = call_function("approx_top_k_accumulate", col("value"), max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    frequent_items = F.filter(
        top_k, lambda item: item["count"] >= 0.75 * share * col("total")
    )
    return (
        rows.select(
            value.alias("value"), (spark_partition_id() % MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total"))
        .select(inline(frequent_items).alias("value", "estimate"), "total")
    )
