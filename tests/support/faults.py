"""Fault injection for simulating a job failure during a commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from routebook.folders import Journal


@contextmanager
def stopped_at_commit(commit_number: int) -> Iterator[None]:
    """Fail the block's n-th table commit after its files are written and before they are published."""
    commit_counter = count(1)
    original_publish = Journal.publish

    def publish_or_fail(journal: Journal, version: int, entry: dict) -> None:
        if "partitions" in entry and next(commit_counter) == commit_number:
            raise OSError("stopped by the test")
        original_publish(journal, version, entry)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Journal, "publish", publish_or_fail)
        yield
