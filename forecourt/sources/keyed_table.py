"""A versioned Parquet table with one row per key. Each write commits a new version."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from forecourt.sources.files import Location, ManagedFolder
from forecourt.sources.tables import empty_df

PART = "rows"

# Compact the newest parts into one when a version would exceed this many parts.
MAX_PARTS = 16


class Version(NamedTuple):
    """A table snapshot: its part folders, oldest first, and its commit metadata."""

    number: int
    parts: list[str]
    notes: dict[str, Any]


class VersionLog:
    """The commit log in a table's ``_versions`` folder, with one JSON file per version."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self._seen: int | None = None

    def current(self) -> Version:
        """Return the latest version, numbered from 0, or version -1 for an unwritten table.

        The log folder is listed only once; later calls probe for newer version files.
        """
        if self._seen is None:
            names = (file.name for file in (self.root / "_versions").children())
            self._seen = max(
                (int(name.removesuffix(".json")) for name in names), default=-1
            )
        while self._file(self._seen + 1).exists():
            self._seen += 1
        if self._seen < 0:
            return Version(-1, [], {})
        return Version(**self._file(self._seen).read_json())

    def commit(self, version: Version) -> None:
        """Commit ``version``, failing if another writer has already committed the same number."""
        self._file(version.number).write_json(version._asdict())

    def leftovers(self) -> list[str]:
        """List parts the current version does not reference, for a retention policy to expire."""
        active_parts = self.current().parts
        return [
            part.path
            for part in self.root.glob(f"{PART}-*")
            if part.name not in active_parts
        ]

    def _file(self, number: int) -> Location:
        return self.root / "_versions" / f"{number:012d}.json"


class KeyedTable:
    """A keyed table for dimensions, summaries and streaming results.

    Each write adds a part folder, then commits a version that lists the active parts. Commits are
    atomic: if a writer fails at any point, readers see either the old version or the new one.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.versions = VersionLog(spark, path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.keys = list(keys)

    def exists(self) -> bool:
        return bool(self.versions.current().parts)

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest commit."""
        return self.versions.current().notes

    def read(self) -> DataFrame:
        return self._merged(self.versions.current().parts)

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``df``, committing ``metadata`` in the same version."""
        next_number = self.versions.current().number + 1
        self.versions.commit(Version(next_number, [self._write_part(df)], metadata))

    def upsert(self, df: DataFrame, **metadata: Any) -> None:
        """Upsert ``df``, which must have one row per key, without rewriting the whole table."""
        current = self.versions.current()
        parts = [*current.parts, self._write_part(df)]
        if len(parts) > MAX_PARTS:
            parts = self._folded(parts)
        self.versions.commit(Version(current.number + 1, parts, metadata))

    def _folded(self, parts: list[str]) -> list[str]:
        """Compact the newest parts, skipping leading parts larger than all later ones combined."""
        sizes = [(self.root / part).size() for part in parts]
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        start = next(candidates, len(parts) - 2)
        return [*parts[:start], self._write_part(self._merged(parts[start:]))]

    def _write_part(self, df: DataFrame) -> str:
        part = ManagedFolder(self.root, PART)
        df.to(self.schema).write.parquet(part.path)
        return part.name

    def _merged(self, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        dfs = [reader.parquet((self.root / part).path) for part in parts]
        if len(dfs) <= 1:
            return dfs[0] if dfs else empty_df(self.spark, self.schema)
        indexed_dfs = (
            df.withColumn("_part", lit(index)) for index, df in enumerate(dfs)
        )
        values = struct(*(name for name in self.schema.names if name not in self.keys))
        return (
            reduce(DataFrame.unionByName, indexed_dfs)
            .groupBy(*self.keys)
            .agg(max_by(values, "_part").alias("_values"))
            .select(*self.keys, "_values.*")
            .select(*self.schema.names)
        )
