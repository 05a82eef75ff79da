"""A day-partitioned Parquet table that can recover from interrupted writes."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from forecourt.functions.days import DAY_COLUMNS, Day, Days
from forecourt.operators.day_tasks import DAY_TASK
from forecourt.operators.sizes import has_small_inputs
from forecourt.session import run_concurrently, max_concurrent_tasks
from forecourt.sources.files import Location, ManagedFolder
from forecourt.sources.tables import empty_df

log = logging.getLogger(__name__)

COMMIT_MARKER = "_seal.json"
FIRST_BATCH = "created"


class DayPartitionedTable:
    """A table with Hive-style ``year=2024/month=2/day=5`` partitions for any Parquet reader.

    Appends and rewrites stage their rows under ``_journal``, which readers ignore, and then write
    a commit marker. Only committed entries are applied to the partitions, and every write first
    replays the committed entries left by an interrupted run. A write therefore takes effect
    completely or not at all. Concurrent writers are not supported.

    Zero-padded partition values, such as ``month=02``, are read as the same day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_columns: Sequence[str] = DAY_COLUMNS,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self.day_columns = tuple(day_columns)

    def days(self) -> list[Day]:
        """List the days that have a partition, oldest first, without opening any data files."""
        return sorted({day for day, _ in self._day_folders()})

    def newest_day(self) -> Day | None:
        """Return the latest day that has rows, or None if the table is empty."""
        non_empty_days = (
            day for day in reversed(self.days()) if not self.read([day]).isEmpty()
        )
        return next(non_empty_days, None)

    def read(self, days: Days = None) -> DataFrame:
        """Read ``days`` (default: all); return an empty DataFrame if the table does not exist.

        Other partitions are pruned before their files are listed.
        """
        if days is None:
            paths = [self.root.path] if self.root.exists() else []
        else:
            paths = [partition.path for _, partition in self._day_folders(days)]
        if not paths:
            return empty_df(self.spark, self.schema)
        reader = self._reader().option("basePath", self.root.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def read_newest_day(self) -> DataFrame:
        day = self.newest_day()
        return self.read([day] if day else [])

    def read_stream(self, max_batch_bytes: int) -> DataFrame:
        """Stream existing and newly appended rows. Rewritten partitions are delivered again."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return reader.parquet(self.root.path).select(*self.schema.names)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. Repeated calls are no-ops; raise if another table exists."""
        self.recover()
        if self.days() and not self._receipt(FIRST_BATCH).exists():
            raise FileExistsError(f"{self.root.path} already holds a table")
        self.append(df, FIRST_BATCH)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows that have day columns. Naming the ``batch`` makes the write idempotent."""
        self._write(self.grouped_by_day(df), batch=batch)

    def append_to_day(self, df: DataFrame, day: Day, batch: str | None = None) -> None:
        """Append rows to partition ``day``. Each task writes its own file, avoiding a shuffle."""
        partition_values = {
            name: lit(value) for name, value in zip(self.day_columns, day)
        }
        self._write(df.withColumns(partition_values), batch=batch)

    def replace_days(self, df: DataFrame, days: Days = None) -> None:
        """Overwrite the partitions for ``days`` (default: the whole table) with ``df``.

        Use this for rows derived from other tables. After a failure, rerun the same write.
        """
        self.recover()
        is_single_day = days is not None and len(days) == 1
        self._overwrite(df if is_single_day else self.grouped_by_day(df), days)

    def rewrite_days(self, df: DataFrame, days: Collection[Day]) -> None:
        """Like :meth:`replace_days`, but for rows read from this table.

        These rows cannot be recomputed after a failure, so they are staged in the journal. ``df``
        should keep the day partitioning it was read with, or go through :meth:`grouped_by_day`.
        """
        if days:
            self._write(df, replaces=sorted(days))

    def move_days(
        self, days: Collection[Day], target: str, partition_by: Sequence[str]
    ) -> None:
        """Append the rows of ``days`` to the Parquet table ``target`` and truncate those days.

        One commit covers both steps, so a failure cannot lose or permanently duplicate rows.
        """
        self.recover()
        staging_dir = ManagedFolder(Location(self.spark, target) / "_journal", "entry")
        self._stage(
            self.read(days).hint("rebalance", *partition_by), staging_dir, partition_by
        )
        truncated_df = empty_df(self.spark, self.schema)
        self._write(
            truncated_df, replaces=sorted(days), moves=[(staging_dir.path, target)]
        )
        staging_dir.remove()

    def grouped_by_day(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that small days produce few files and large days use many tasks."""
        if DAY_TASK in df.columns:
            return df
        if has_small_inputs(df):
            # Creating partition directories dominates the write time, so spread it over all tasks.
            return df.repartition(max_concurrent_tasks(self.spark), *self.day_columns)
        return df.hint("rebalance", *self.day_columns)

    def recover(self) -> None:
        """Replay the committed journal entries left by an interrupted run."""
        for entry in (self.root / "_journal").children():
            if (entry / COMMIT_MARKER).exists():
                self._apply(entry)

    def leftovers(self) -> list[str]:
        """Run recovery, then list orphaned journal directories for a retention policy to delete."""
        self.recover()
        return [entry.path for entry in (self.root / "_journal").children()]

    def _reader(self) -> DataFrameReader:
        strict_options = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
        return self.spark.read.schema(self.schema).options(**strict_options)

    def _day_folders(self, days: Days = None) -> list[tuple[Day, Location]]:
        value_globs = ["*"] * len(self.day_columns)
        if days:
            value_globs = [
                "{" + ",".join(f"*{n}" for n in set(values)) + "}"
                for values in zip(*days)
            ]
        pattern = "/".join(
            f"{name}={glob}" for name, glob in zip(self.day_columns, value_globs)
        )
        partitions = [
            (_parse_partition_day(partition), partition)
            for partition in self.root.glob(pattern)
        ]
        return [
            (day, partition)
            for day, partition in partitions
            if days is None or day in days
        ]

    def _receipt(self, name: str) -> Location:
        return self.root / "_receipts" / name

    def _write(
        self,
        df: DataFrame,
        batch: str | None = None,
        replaces: Sequence[Day] = (),
        moves: Sequence[tuple[str, str]] = (),
    ) -> None:
        self.recover()
        if batch and self._receipt(batch).exists():
            log.info("%s already holds the batch %r", self.root.path, batch)
            return
        entry = ManagedFolder(self.root / "_journal", "entry")
        self._stage(
            df.select(*self.schema.names), entry, () if replaces else self.day_columns
        )
        commit = {"name": batch or entry.name, "replaces": replaces, "moves": moves}
        (entry / COMMIT_MARKER).write_json(commit)
        self._apply(entry)
        entry.remove()

    def _stage(
        self, df: DataFrame, entry: Location, partition_by: Sequence[str]
    ) -> None:
        df.write.partitionBy(*partition_by).parquet(entry.path)

    def _apply(self, entry: Location) -> None:
        commit = (entry / COMMIT_MARKER).read_json()
        applied_marker = self._receipt(commit["name"])
        if applied_marker.exists():
            return
        for staging_path, target in commit.get("moves", ()):
            Location(self.spark, staging_path).move_contents_to(
                Location(self.spark, target)
            )
        if commit["replaces"]:
            (self.root / "_rewrites" / uuid.uuid4().hex).write_json(commit["replaces"])
            days = [Day(*parts) for parts in commit["replaces"]]
            self._overwrite(self._reader().parquet(entry.path), days)
        else:
            entry.move_contents_to(self.root)
        applied_marker.write_json(commit)

    def _overwrite(self, df: DataFrame, days: Days) -> None:
        old_file_by_partition = {
            partition: next(partition.children(), None)
            for _, partition in self._day_folders(days)
        }
        writer = df.select(*self.schema.names).write.partitionBy(*self.day_columns)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.root.path
        )

        # Dynamic overwrite replaces only partitions that receive rows. Truncate any that still hold
        # an old file: either the day has no rows now, or the directory name is zero-padded.
        truncated_df = empty_df(self.spark, self.schema).drop(*self.day_columns)
        stale_paths = [
            partition.path
            for partition, file in old_file_by_partition.items()
            if file and file.exists()
        ]
        run_concurrently(
            self.spark,
            lambda path: truncated_df.write.mode("overwrite").parquet(path),
            stale_paths,
        )


def rewrite_count(root: Location) -> int:
    """Return a counter that increases whenever the table at ``root`` starts applying a rewrite."""
    return len(list((root / "_rewrites").children()))


def _parse_partition_day(partition: Location) -> Day:
    return Day(
        *(int(part.partition("=")[2]) for part in partition.path.split("/")[-3:])
    )
