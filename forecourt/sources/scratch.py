"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import is_local, setting
from forecourt.sources.files import Location, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]

_lock = threading.RLock()
_workspaces: dict[str, ManagedFolder] = {}


def shared_scratch_folder(spark: SparkSession) -> Location:
    """This application's part of the folder named in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine falls back to a temporary folder.
    """
    context = spark.sparkContext
    with _lock:
        if context.getCheckpointDir() is None:
            folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
            if not folder and not is_local(spark):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="forecourt-"))
        return Location(spark, context.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a unique location in the shared scratch folder."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _workspaces:
            _workspaces[app_id] = ManagedFolder(shared_scratch_folder(spark), "work")
        return ManagedFolder(_workspaces[app_id], label)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path for a table that is read after the job returns."""
    return new_scratch_folder(spark, label).path


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch folders. Call only once no DataFrame depends on them."""
    with _lock:
        workspace = _workspaces.pop(spark.sparkContext.applicationId, None)
    if workspace is not None:
        workspace.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that several downstream steps can reuse the result."""
    shared_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table and read it back.

    Unlike a checkpoint, the table gives the optimizer accurate size statistics. ``path`` defaults
    to a new scratch path.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes intermediate results, which are deleted on exit.

    A materialized step no longer needs its shuffle files, so eager shuffle cleanup is enabled in
    the block. The final result must not depend on these tables: save it with :func:`written`.
    """
    folder = new_scratch_folder(spark, "steps")
    try:
        with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
            yield lambda rows: written(rows, ManagedFolder(folder, "rows").path)
    finally:
        folder.remove()
