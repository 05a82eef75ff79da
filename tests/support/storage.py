"""Helpers for inspecting table files on disk and injecting crashes into running jobs."""

from contextlib import contextmanager
from pathlib import Path

import pytest

CRASH_MESSAGE = "stopped by the test"


class SimulatedCrash(RuntimeError):
    """Raised to simulate a process crash."""


def list_data_files(table, pattern="[!_]*/**/*.parquet"):
    """Return file paths relative to the table root, by default only those visible to readers."""
    root = Path(table.root.path)
    return {str(path.relative_to(root)) for path in root.glob(pattern)}


def list_day_partitions(table):
    return {str(Path(file).parent) for file in list_data_files(table)}


def stopping_at(owner, method, when=lambda *args: True):
    """Inject and expect a crash before the first call to ``method`` that satisfies ``when``."""
    original = getattr(owner, method)

    def crash_before_call(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash(CRASH_MESSAGE)
        return original(*args, **kwargs)

    return _patch_and_expect_crash(owner, method, crash_before_call)


def stopping_after(owner, method):
    """Inject and expect a crash immediately after ``method`` completes."""
    original = getattr(owner, method)

    def crash_after_call(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedCrash(CRASH_MESSAGE)

    return _patch_and_expect_crash(owner, method, crash_after_call)


@contextmanager
def _patch_and_expect_crash(owner, method, replacement):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, replacement)
        with pytest.raises(Exception, match=CRASH_MESSAGE):
            yield


def nth_call(n):
    """Return a predicate for :func:`stopping_at` that is true from the nth call onward."""
    calls = []

    def should_crash(*args):
        calls.append(args)
        return len(calls) >= n

    return should_crash
