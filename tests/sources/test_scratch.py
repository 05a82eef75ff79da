from types import SimpleNamespace

import pytest

from forecourt.sources.files import Location
from forecourt.sources.scratch import (
    clear_scratch,
    shared_scratch_folder,
    new_scratch_path,
    written,
)


class FakeClusterContext:
    """Minimal stub of a cluster SparkContext for ``shared_scratch_folder``."""

    master = "yarn"
    folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_shared_scratch_folder_uses_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=FakeClusterContext(), conf={"spark.checkpoint.dir": "/all"}
    )
    assert shared_scratch_folder(cluster_session).path == "/all"


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_scratch_folder(
            SimpleNamespace(sparkContext=FakeClusterContext(), conf={})
        )


def test_clear_scratch_removes_only_scratch_folders(spark):
    path = new_scratch_path(spark, "numbers")
    sibling_folder = shared_scratch_folder(spark) / "neighbour"
    sibling_folder.make_folder()
    assert written(spark.range(3), path).count() == 3
    clear_scratch(spark)
    assert sibling_folder.exists() and not Location(spark, path).exists()
