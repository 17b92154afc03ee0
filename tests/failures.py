"""Fault injection for simulating a job crash at a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from footfall.storage import files


@contextmanager
def expect_failure_at_commit(
    table_folder: str, written: bool = False
) -> Iterator[None]:
    """Inject a failure just before a table commit, or just after it if ``written``, and expect the block to raise."""
    original_write = files.write_note

    def write_or_fail(spark, path: str, content: dict) -> None:
        should_fail = (
            path.endswith(f"{table_folder}/_journal.json") and "pending" in content
        )
        if written or not should_fail:
            original_write(spark, path, content)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(files, "write_note", write_or_fail)
        yield
