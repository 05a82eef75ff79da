"""Stream Parquet files from a landing folder, and replay a table as such a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from forecourt.operators.sizes import estimate_parallelism
from forecourt.session import max_concurrent_tasks
from forecourt.sources.scratch import new_scratch_folder
from forecourt.streaming.runs import max_batch_bytes, run_until_caught_up

REPLAY_BATCH_COUNT = 3


def read_file_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", max_batch_bytes(spark))
        .parquet(folder)
    )


class Replay:
    """Replays a table as a file stream, in several batches and in no particular order.

    Rows with equal values in the ``together`` columns arrive in the same batch.
    """

    def __init__(
        self,
        rows: DataFrame,
        together: Sequence[str] = (),
        deliveries: int = REPLAY_BATCH_COUNT,
    ):
        spark = rows.sparkSession
        folder = new_scratch_folder(spark, "replay")
        bucket = pmod(xxhash64(*(together or rows.columns)), lit(deliveries))
        rows.withColumn("delivery", bucket).write.partitionBy("delivery").parquet(
            folder.path
        )
        self._waiting = list(folder.children())
        self._inbox = folder / "inbox"
        self._inbox.make_folder()
        self.stream = read_file_stream(spark, self._inbox.path, rows.schema)
        self.tasks = max(estimate_parallelism(rows), max_concurrent_tasks(spark))

    def deliver(self) -> bool:
        """Move the next batch into the landing folder. Return False if none remain."""
        if not self._waiting:
            return False
        batch_folder = self._waiting.pop(0)
        batch_folder.move_to(self._inbox / batch_folder.name)
        return True


def run_replay(spark: SparkSession, writer: DataStreamWriter, *replays: Replay) -> None:
    """Run a query over all replay batches, stopping and resuming after each like a scheduled job.

    Unlike a live stream, a replay has a known size, which sets the number of state partitions.
    """
    while any([replay.deliver() for replay in replays]):
        run_until_caught_up(spark, writer, max(replay.tasks for replay in replays))
