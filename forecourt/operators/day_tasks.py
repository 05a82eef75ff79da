"""Joins partitioned by load day, so that a day-partitioned write needs no extra shuffle."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from forecourt.functions.days import DAY_COLUMNS, Day, lookup_by_load_day
from forecourt.functions.measures import null_to_zero
from forecourt.operators.frames import union_by_name
from forecourt.operators.sizes import advisory_partition_rows
from forecourt.operators.skew import MAX_PARTITIONS, ROWS_PER_PARTITION
from forecourt.session import shuffle_partitions, max_concurrent_tasks

# Partition ID column. A DataFrame with this column is already partitioned by day.
DAY_TASK = "_day_task"


@dataclass(frozen=True)
class DayPartitioner:
    """Assigns load days to partitions: small days share one, and large days span several.

    ``fit_memory`` indicates that a whole partition fits in memory. If ``write`` is false, the
    output feeds another shuffle, so rows are partitioned by join key only, with the same
    partition count.
    """

    of_day: Mapping[Day, range]
    count: int
    fit_memory: bool
    write: bool = True

    @classmethod
    def to_hold(cls, *dfs: DataFrame) -> DayPartitioner | None:
        """Allocate partitions in proportion to each day's row count.

        Return None if the input is empty or any row has a null day. Only one count per day is
        collected, so driver memory is bounded by the number of days.
        """
        df = union_by_name(dfs)
        count_rows = df.groupBy(*DAY_COLUMNS).count().collect()
        row_counts = {Day(*day): row_count for *day, row_count in count_rows}
        if not row_counts or any(None in day for day in row_counts):
            return None
        spark = df.sparkSession
        advisory_rows = advisory_partition_rows(df)
        capacity = min(
            advisory_rows,
            math.ceil(sum(row_counts.values()) / max_concurrent_tasks(spark)),
        )
        partitions_by_day, num_partitions = _assign_days_to_partitions(
            row_counts, capacity
        )
        while num_partitions > _get_max_partitions(spark):
            capacity = math.ceil(capacity * 1.1)
            partitions_by_day, num_partitions = _assign_days_to_partitions(
                row_counts, capacity
            )
        return cls(
            partitions_by_day,
            num_partitions,
            fit_memory=capacity <= max(advisory_rows, ROWS_PER_PARTITION),
        )

    def join(
        self, facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Co-partition both sides and inner join on ``keys``, which must include the load day."""
        if not self.write:
            left, right = (
                df.repartition(self.count, *keys) for df in (facts, dimension)
            )
            return left.join(right, list(keys))
        first_partition = lookup_by_load_day(
            {day: ids.start for day, ids in self.of_day.items()}
        )
        num_partitions = lookup_by_load_day(
            {day: len(ids) for day, ids in self.of_day.items()}
        )
        partition_id = null_to_zero(
            first_partition + pmod(xxhash64(*keys), num_partitions)
        ).cast("int")
        left, right = (
            df.withColumn(DAY_TASK, partition_id).repartitionById(self.count, DAY_TASK)
            for df in (facts, dimension)
        )
        # Put the day columns first so the write can reuse a sort-merge join's ordering.
        join_keys = list(dict.fromkeys([*DAY_COLUMNS, *keys, DAY_TASK]))
        return left.join(
            right.hint("shuffle_hash" if self.fit_memory else "merge"), join_keys
        )


def _assign_days_to_partitions(
    row_counts: Mapping[Day, int], capacity: int
) -> tuple[dict[Day, range], int]:
    """Return each day's partition IDs and the partition count, at ``capacity`` rows each."""
    partitions_by_day = {}
    num_partitions = 0
    remaining_capacity = 0
    for day in sorted(row_counts, key=lambda day: (row_counts[day], day)):
        required_partitions = math.ceil(row_counts[day] / capacity)
        if row_counts[day] > remaining_capacity:
            num_partitions = num_partitions + required_partitions
            remaining_capacity = capacity
        remaining_capacity -= row_counts[day]
        partitions_by_day[day] = range(
            num_partitions - required_partitions, num_partitions
        )
    return partitions_by_day, num_partitions


def _get_max_partitions(spark: SparkSession) -> int:
    """Return the partition limit, staying within the bypass merge threshold if the session does.

    Above that threshold, Spark buffers shuffle output in memory.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    configured = shuffle_partitions(spark)
    return (
        bypass_threshold
        if configured <= bypass_threshold
        else max(configured, MAX_PARTITIONS)
    )
