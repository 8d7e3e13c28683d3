"""Fault injection that simulates a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from growthmart.sources import folders


@contextmanager
def stop_at_commit(number: int, once_marked: bool = False) -> Iterator[None]:
    """Inject a failure at the ``number``-th commit and assert that the block raises it.

    All data files are written before the failure. The commit marker is written only if ``once_marked`` is set.
    """
    original_write_note = folders.write_note
    commit_counter = count(1)

    def write_or_fail(spark, path, text=""):
        should_fail = "/_commits/" in path and next(commit_counter) == number
        if once_marked or not should_fail:
            original_write_note(spark, path, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(folders, "write_note", write_or_fail)
        yield
