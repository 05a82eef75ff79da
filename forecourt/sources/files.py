"""Path utilities for any Hadoop-compatible file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_within(self, directory: Location) -> bool:
        """Return whether this is ``directory`` or a descendant, comparing fully qualified paths."""
        own_path, dir_path = (
            loc._file_system.makeQualified(loc._hadoop_path)
            for loc in (self, directory)
        )
        return f"{own_path.toString()}/".startswith(f"{dir_path.toString()}/")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def glob(self, pattern: str) -> Iterator[Location]:
        """Return the paths under this directory that match ``pattern`` at call time."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or ()
        return (
            Location(self.spark, statuses[i].getPath().toString())
            for i in range(len(statuses))
        )

    def children(self) -> Iterator[Location]:
        """List the entries visible to Spark readers: those not starting with ``_`` or ``.``."""
        return self.glob("[!_.]*")

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def move_contents_to(self, target: Location) -> None:
        """Merge this directory's entries into ``target``; new subdirectories move in one rename."""
        for child in self.children():
            destination = target / child.name
            if self._file_system.isDirectory(destination._hadoop_path):
                child.move_contents_to(destination)
            else:
                child.move_to(destination)

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        parent_path = self.path.rpartition("/")[0]
        temp_file = Location(self.spark, f"{parent_path}/_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class ManagedFolder(Location):
    """A directory with a unique random name. These are the only paths the library deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
