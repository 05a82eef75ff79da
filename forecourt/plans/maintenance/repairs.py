"""Lake repairs for late-arriving, stale and duplicate rows, and for fragmented partitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    row_number,
    struct,
    substring_index,
)

from forecourt.functions.days import DAY_COLUMNS, Day, DayLike, collect_load_days
from forecourt.operators.frames import checksum, union_by_name
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import get_top_n
from forecourt.operators.sizes import is_broadcastable
from forecourt.plans.ingest.incremental import greatest_id
from forecourt.sources.archive import rows_ever_loaded
from forecourt.sources.day_table import DayPartitionedTable
from forecourt.sources.scratch import written


def append_missed_rows(
    source_df: DataFrame, table: DayPartitionedTable, execution_date: DayLike
) -> DataFrame:
    """Append and return late-arriving source rows with ids below the watermark.

    Rows above the watermark are left for the next ingest, so the watermark does not advance.
    """
    day = Day.parse(execution_date)
    table.recover()
    watermark = greatest_id(table)
    if watermark is None:
        return source_df.limit(0)
    loaded_ids = rows_ever_loaded(table).select("id").distinct()
    missed_rows = written(
        source_df.filter(col("id") < watermark).join(loaded_ids, "id", "left_anti")
    )
    if not missed_rows.isEmpty():
        table.append_to_day(missed_rows, day)
    return missed_rows


def apply_changes(source_df: DataFrame, table: DayPartitionedTable) -> list[Day]:
    """Apply source updates and deletes to a lake table and return the rewritten days.

    Every lake row is compared with its source row, regardless of load day. Changed rows take the
    source values but stay in their original partition, so a corrected amount is attributed to the
    day of the sale. Ids missing from the lake are left for the ingest job.
    """
    table.recover()
    load_keys = ["id", *DAY_COLUMNS]
    row_struct = struct(*source_df.columns)
    joined = lookup_join(
        table.read(),
        source_df.select("id", row_struct.alias("current")),
        ["id"],
        "left",
    )
    changes = joined.filter(~row_struct.eqNullSafe(col("current")))
    changes = written(changes.select(*load_keys, "current").dropDuplicates(load_keys))

    days = collect_load_days(changes)
    rows_to_update = lookup_join(
        table.read(days), changes.dropna(subset="current"), load_keys
    )
    updated_rows = rows_to_update.withColumns(
        {name: col("current")[name] for name in source_df.columns}
    )
    updates_by_day = table.grouped_by_day(updated_rows.drop("current"))
    table.rewrite_days(
        union_by_name(
            [exclude_rows(table, days, changes.select(*load_keys)), updates_by_day]
        ),
        days,
    )
    return days


def deduplicate(table: DayPartitionedTable) -> list[Day]:
    """Keep one row per id, on its first load day, and return the days that were rewritten.

    Among the rows of that day the first in the order of their values stays, nulls last. A pass
    over the ids alone finds the surplus rows. Only their days are read in full, and only the rows
    of their ids are sorted.
    """
    table.recover()
    load_keys = ["id", *DAY_COLUMNS]
    is_reload = row_number().over(Window.partitionBy("id").orderBy(*DAY_COLUMNS)) > 1
    load_counts = (
        table.read().groupBy(*load_keys).count().withColumn("is_reload", is_reload)
    )
    duplicates = written(load_counts.filter(col("is_reload") | (col("count") > 1)))

    days = collect_load_days(duplicates)
    rows = table.read(days)
    tiebreakers = [
        asc_nulls_last(name) for name in rows.columns if name not in load_keys
    ]
    first_day_duplicates = lookup_join(
        rows, duplicates.filter(~col("is_reload")), load_keys, "left_semi"
    )
    deduplicated = table.grouped_by_day(
        get_top_n(first_day_duplicates, tiebreakers, 1, per=["id"])
    )
    table.rewrite_days(
        union_by_name(
            [exclude_rows(table, days, duplicates.select(*load_keys)), deduplicated]
        ),
        days,
    )
    return days


def exclude_rows(
    table: DayPartitionedTable, days: Collection[Day], excluded_keys: DataFrame
) -> DataFrame:
    """Anti-join the rows of ``days`` on all columns of ``excluded_keys``, ready for a rewrite."""
    remaining_rows = lookup_join(
        table.read(days), excluded_keys, excluded_keys.columns, "left_anti"
    )
    # A broadcast join preserves the input partitioning, so no shuffle is needed in that case.
    return (
        remaining_rows
        if is_broadcastable(excluded_keys)
        else table.grouped_by_day(remaining_rows)
    )


def compact_partitions(
    table: DayPartitionedTable, target_path: str
) -> DayPartitionedTable:
    """Write a compacted copy to a new ``target_path``, with one unpadded partition path per day.

    The source table is unchanged, so readers can switch over once the copy is complete. A rerun
    completes or verifies the copy, and fails if either table has changed since.
    """
    compacted = DayPartitionedTable(
        table.spark, target_path, table.schema, table.day_columns
    )
    table.recover()
    is_rerun = compacted.root.exists()
    compacted.create(table.read())
    if is_rerun and checksum(compacted.read()) != checksum(table.read()):
        raise FileExistsError(
            f"{target_path} no longer matches {table.root.path}; name a new target"
        )
    return compacted


def partition_inventory(table: DayPartitionedTable) -> DataFrame:
    """Count rows, distinct ids and data files per partition directory, without normalizing paths."""
    partition_depth = len(DAY_COLUMNS)
    relative_path = substring_index("_metadata.file_path", "/", -partition_depth - 1)
    return (
        table.read()
        .withColumn("file", relative_path)
        .groupBy(
            substring_index("file", "/", partition_depth).alias("folder"), *DAY_COLUMNS
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            count_distinct("file").cast("int").alias("file_count"),
        )
    )
