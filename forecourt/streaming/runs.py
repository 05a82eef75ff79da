"""Start streaming queries, either to process a backlog and stop or to run indefinitely."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.session import shuffle_partitions

# Maximum input bytes per task in a micro-batch.
BATCH_BYTES_PER_TASK = 64 * 2**20

# Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch, so a backlog is processed in bounded steps."""
    return BATCH_BYTES_PER_TASK * shuffle_partitions(spark)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    interval: str | None = None,
    tasks: int | None = None,
) -> StreamingQuery:
    """Start or resume a query from its checkpoint, triggering at ``interval``, e.g. ``"1 minute"``.

    Without ``interval``, the query stops once it has caught up. ``tasks`` sets the number of state
    partitions, which is fixed on the first run and defaults to the shuffle partition count.
    ``STATE_SETTINGS`` apply where the session has no value. The session config is restored once
    the query has started.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _start_lock:
        settings = {
            name: spark.conf.get(name, value) for name, value in STATE_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            tasks or shuffle_partitions(spark)
        )
        with _temporary_conf(spark, settings):
            return writer.trigger(**trigger).start()


def run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, tasks: int | None = None
) -> None:
    """Process all data that has arrived since the last run, then stop, like a scheduled job."""
    start(spark, writer, tasks=tasks).awaitTermination()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
