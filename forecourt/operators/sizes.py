"""Size checks for choosing between a plan optimized for small DataFrames and one that scales.

All checks compare the optimizer's size estimate with ``spark.sql.autoBroadcastJoinThreshold``, so
setting it to -1 selects the large-data plans everywhere. None of them triggers a Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.session import shuffle_partitions

# Sorting and text parsing cost far more than passing rows through, so CPU-intensive tasks are
# sized at this fraction of the broadcast threshold.
HEAVY_WORK_SHARE = 1 / 20


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def fits_shuffle_partitions(df: DataFrame) -> bool:
    """Return whether each shuffle partition of ``df`` fits in memory, assuming no skew."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(
        df
    ) * shuffle_partitions(df.sparkSession)


def choose_join_strategy(df: DataFrame, times: int = 1) -> str:
    """Return the hint for the cheapest safe join strategy with ``df`` as the smaller side.

    Every broadcast passes through the driver, so when a join is repeated ``times`` times with new
    data of this size, the combined size must be within the threshold.
    """
    if _estimate_size_bytes(df) * times <= _get_broadcast_threshold(df):
        return "broadcast"
    return "shuffle_hash" if fits_shuffle_partitions(df) else "merge"


def is_tiny(df: DataFrame) -> bool:
    """Return whether ``df`` is too small to be worth parallelizing, even for CPU-intensive work."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df) * HEAVY_WORK_SHARE


def estimate_parallelism(df: DataFrame) -> int:
    """Estimate the task count for CPU-intensive work, capped at the shuffle partition count."""
    num_partitions = 1 + _estimate_size_bytes(df) // max(
        int(_get_broadcast_threshold(df) * HEAVY_WORK_SHARE), 1
    )
    return min(num_partitions, shuffle_partitions(df.sparkSession))


def repartition_for_compute(df: DataFrame) -> DataFrame:
    """Repartition a table that Spark would read with few tasks, unless it is tiny or large."""
    if is_tiny(df) or not fits_shuffle_partitions(df):
        return df
    return df.repartition(estimate_parallelism(df))


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a broadcastable table to one partition so that grouping it needs no shuffle."""
    return df.coalesce(1) if is_broadcastable(df) else df


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether every leaf relation in the plan of ``df`` is within the broadcast threshold.

    The optimizer estimates a join as the product of its sides, so prefer this check after joins.
    """
    leaves = _get_optimized_plan(df).collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return max(sizes) <= _get_broadcast_threshold(df)


def advisory_partition_rows(df: DataFrame) -> int:
    """Estimate how many uncompressed rows of ``df`` fit in the AQE advisory partition size."""
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    size_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return max(size_bytes // df._jdf.schema().defaultSize(), 1)


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _estimate_size_bytes(df: DataFrame) -> int:
    return _get_optimized_plan(df).stats().sizeInBytes()


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
