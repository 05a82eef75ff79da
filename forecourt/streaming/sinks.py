"""Exactly-once sinks that write micro-batches to tables.

Spark replays an unfinished batch after a restart, so each table records its committed batches.
A stream's checkpoint is stored inside its table's folder, which keeps the two in sync.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forecourt.sources.day_table import DayPartitionedTable
from forecourt.sources.files import Location
from forecourt.sources.keyed_table import KeyedTable
from forecourt.streaming.following import require_sources_not_rewritten


def _foreach_batch_writer(
    stream_df: DataFrame, root: Location, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    def validate_and_write(df: DataFrame, batch_id: int) -> None:
        require_sources_not_rewritten(root)
        write_batch(df, batch_id)

    checkpoint = root / "_checkpoint"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint.path
    ).foreachBatch(validate_and_write)


def _is_batch_committed(table: KeyedTable, batch_id: int) -> bool:
    return table.notes().get("batch", -1) >= batch_id


def append_sink(
    stream_df: DataFrame,
    table: DayPartitionedTable,
    append_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Call ``append_batch(df, batch_name)`` for each micro-batch.

    The callback must pass the batch name on to the table's append to keep the write idempotent.
    """
    return _foreach_batch_writer(
        stream_df,
        table.root,
        lambda df, batch_id: append_batch(df, f"batch-{batch_id}"),
    )


def upsert_sink(agg_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the rows of a streaming aggregation that changed in each micro-batch."""

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if _is_batch_committed(table, batch_id):
            # Spark commits a batch's state only when its rows are consumed, so run a no-op write.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, batch=batch_id)

    return _foreach_batch_writer(agg_df, table.root, write_batch).outputMode("update")


def fold_sink(
    stream_df: DataFrame,
    table: KeyedTable,
    merge_batch: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataStreamWriter:
    """Overwrite a small summary table with ``merge_batch(summary_df, batch_df)`` on each batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not _is_batch_committed(table, batch_id):
            table.replace(merge_batch(table.read(), batch_df), batch=batch_id)

    return _foreach_batch_writer(stream_df, table.root, write_batch)
