"""Read a lake table as a stream and detect when a repair rewrites its partitions.

A file stream sees only new files, so it would treat a rewritten partition as new rows and
double-count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.sources.day_table import DayPartitionedTable, rewrite_count
from forecourt.sources.files import Location
from forecourt.streaming.runs import max_batch_bytes

TRACKED_SOURCES = "_followed"


class SourceRewrittenError(RuntimeError):
    """Days of a table were rewritten after a stream had begun to follow it."""


def read_table_stream(source: DayPartitionedTable, target_path: str) -> DataFrame:
    """Stream existing and new rows of ``source`` for the query that writes to ``target_path``.

    The source's rewrite count is recorded in the target. If that count changes, the stream fails
    before writing its next batch.
    """
    root = Location(source.spark, target_path)
    tracking_file = root / TRACKED_SOURCES / source.root.name
    if not tracking_file.exists():
        tracking_file.write_json(
            {"path": source.root.path, "rewrites": rewrite_count(source.root)}
        )
    require_sources_not_rewritten(root)
    return source.read_stream(max_batch_bytes(source.spark))


def require_sources_not_rewritten(target: Location) -> None:
    """Raise :class:`SourceRewrittenError` if a source tracked by ``target`` has been rewritten."""
    for source in map(Location.read_json, (target / TRACKED_SOURCES).children()):
        if rewrite_count(Location(target.spark, source["path"])) != source["rewrites"]:
            raise SourceRewrittenError(
                f"days of {source['path']} were rewritten after {target.path} began to follow it;"
                " start the stream again with a new target"
            )
