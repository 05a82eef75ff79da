"""Hot key detection and data skew mitigation for joins and aggregations."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from forecourt.operators.sizes import is_tiny
from forecourt.operators.sketches import MIN_SUPPORT, frequent_values
from forecourt.session import shuffle_partitions, max_concurrent_tasks

# Salt buckets are hash-partitioned, so each partition needs several to balance the load.
SALT_BUCKETS_PER_PARTITION = 8

# A task can sort and group this many narrow rows several times within a few hundred MB.
ROWS_PER_PARTITION = 400_000

# Beyond this many partitions, shuffle blocks get too small, so the partitions grow instead.
MAX_PARTITIONS = 50_000


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate how many partitions are needed for each to fit in memory, in full task waves.

    AQE sizes partitions by compressed bytes, but narrow rows take many times that space once
    sorted or hashed. This uses the row count instead, which for Parquet reads no column data.
    """
    if is_tiny(rows):
        return 1
    spark = rows.sparkSession
    task_slots = max_concurrent_tasks(spark)
    waves = max(math.ceil(rows.count() / (ROWS_PER_PARTITION * task_slots)), 1)
    return min(waves * task_slots, max(MAX_PARTITIONS, shuffle_partitions(spark)))


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` whose row count exceeds half of an average partition.

    ``pieces`` maps each hot key to its number of salt buckets, a power of two proportional to its
    row count. The keys, at most four per partition, are stored as hashes, so null and composite
    keys need no special handling. Which keys are detected affects only performance, never results.
    """

    columns: Sequence[str]
    pieces: Mapping[int, int]
    salt: str = "_salt"

    @classmethod
    def find(
        cls, rows: DataFrame, columns: Sequence[str], tasks: int | None = None
    ) -> HotKeys:
        """Detect hot keys in one scan of the key columns, skipping the scan for tiny inputs.

        ``tasks`` is the target shuffle partition count, used if it exceeds the session's setting.
        """
        return cls.find_each(rows, [columns], tasks)[0]

    @classmethod
    def find_each(
        cls, rows: DataFrame, keys: Sequence[Sequence[str]], tasks: int | None = None
    ) -> list[HotKeys]:
        """Like :meth:`find`, but for several sets of key columns in a single scan."""
        bucket_counts: list[dict[int, int]] = [{} for _ in keys]
        if keys and not is_tiny(rows):
            total_partitions = max(
                tasks or 0, shuffle_partitions(rows.sparkSession)
            ) * len(keys)
            tagged_hashes = [
                expr(_hash_sql(key)) * len(keys) + i for i, key in enumerate(keys)
            ]
            values = (
                explode(array(*tagged_hashes)) if len(keys) > 1 else tagged_hashes[0]
            )
            frequent_df = frequent_values(
                rows, values, max(0.5 / total_partitions, MIN_SUPPORT)
            )
            for value, estimate, total in frequent_df.collect():
                key_hash, key_index = divmod(value, len(keys))
                num_buckets = (
                    SALT_BUCKETS_PER_PARTITION * total_partitions * estimate / total
                )
                bucket_counts[key_index][key_hash] = 2 ** math.ceil(
                    math.log2(num_buckets)
                )
        return [cls(columns, counts) for columns, counts in zip(keys, bucket_counts)]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def besides(self, other: HotKeys) -> HotKeys:
        """Return the hot keys that are not in ``other``, with a separate salt column."""
        remaining = {
            key: count for key, count in self.pieces.items() if key not in other.pieces
        }
        return replace(self, pieces=remaining, salt=f"{other.salt}_2")

    @property
    def is_hot(self) -> Column:
        return self._is_among(self.pieces) if self else lit(False)

    @property
    def salt_columns(self) -> list[str]:
        """The extra join keys for joining the outputs of :meth:`spread` and :meth:`replicate`."""
        return [self.salt] if self else []

    def spread(self, rows: DataFrame, salt_expr: Column | None = None) -> DataFrame:
        """Salt hot-key rows using ``salt_expr``, which defaults to :func:`deterministic_salt`."""
        if not self:
            return rows
        salt_expr = deterministic_salt(rows) if salt_expr is None else salt_expr
        return rows.withColumn(self.salt, pmod(salt_expr, self._piece_count()))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per salt bucket."""
        if not self:
            return rows
        return rows.withColumn(
            self.salt, explode(sequence(lit(0), self._piece_count() - 1))
        )

    def _piece_count(self) -> Column:
        # Spark scans maps linearly but hashes IN lists, so use one IN list per bucket count.
        count_expr = when(~self.is_hot, 1)
        for num_buckets in sorted(set(self.pieces.values()), reverse=True):
            keys = (key for key in self.pieces if self.pieces[key] == num_buckets)
            count_expr = count_expr.when(self._is_among(keys), num_buckets)
        return count_expr.otherwise(1)

    def _is_among(self, keys: Iterable[int]) -> Column:
        return expr(
            f"{_hash_sql(self.columns)} IN ({', '.join(map(str, sorted(keys)))})"
        )


def _hash_sql(columns: Sequence[str]) -> str:
    """Return SQL for a 56-bit hash of ``columns``, which leaves room for a small tag."""
    quoted_columns = ", ".join(f"`{name}`" for name in columns)
    return f"shiftrightunsigned(xxhash64({quoted_columns}), 8)"


def deterministic_salt(rows: DataFrame) -> Column:
    """Return a salt that can vary between duplicate rows and is stable across task retries.

    Rows read directly from Parquet use their row index in the file, which preserves predicate
    pushdown. Other rows use their bigint (ID) columns and partition ID.
    """
    if _has_row_index_metadata(rows):
        metadata = rows.metadataColumn("_metadata")
        return F.hash(metadata["file_size"], metadata["row_index"])
    id_columns = (col(f"`{name}`") for name, dtype in rows.dtypes if dtype == "bigint")
    return F.hash(spark_partition_id(), *id_columns)


def _has_row_index_metadata(rows: DataFrame) -> bool:
    metadata = rows._jdf.queryExecution().analyzed().metadataOutput()
    return (
        metadata.size() == 1
        and "row_index" in metadata.head().dataType().catalogString()
    )


def with_group_aggregates(
    rows: DataFrame, key: str, tasks: int | None = None, **aggregates: Column
) -> DataFrame:
    """Add the named per-``key`` aggregates to every row. Null keys form one group.

    Non-skewed keys use one shuffle and a window. Hot-key rows are not shuffled: their aggregates,
    one row for each of a bounded number of keys, are added with a broadcast join.

    ``tasks`` sets the number of shuffle partitions; by default AQE chooses it.
    """
    hot_keys = HotKeys.find(rows, [key], tasks)
    window_exprs = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    cold_df = rows.filter(~hot_keys.is_hot) if hot_keys else rows
    cold_df = (cold_df.repartition(tasks, key) if tasks else cold_df).withColumns(
        window_exprs
    )
    if not hot_keys:
        return cold_df
    hot_df = rows.filter(hot_keys.is_hot).withColumn("_key", struct(key))
    hot_agg_df = hot_df.groupBy("_key").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return cold_df.unionByName(hot_df.join(broadcast(hot_agg_df), "_key").drop("_key"))
