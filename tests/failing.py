"""Fault injection for failing a job immediately before or after it publishes a snapshot."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from wattledger.sources.tables import Snapshot, StoredTable


class WriteFailureInjector:
    def __init__(self, monkeypatch: pytest.MonkeyPatch) -> None:
        self._planned: dict[str, bool] = {}
        original_publish = StoredTable._publish

        def patched_publish(table: StoredTable, snapshot: Snapshot) -> None:
            published = self._planned.pop(table.path, None)
            if published is not False:
                original_publish(table, snapshot)
            if published is not None:
                raise OSError("stopped by the test")

        monkeypatch.setattr(StoredTable, "_publish", patched_publish)

    @contextmanager
    def at(self, table_path: str, published: bool) -> Iterator[pytest.ExceptionInfo]:
        """Fail the table's next write after its files are on disk, and assert the block raises."""
        self._planned[table_path] = published
        with pytest.raises(Exception) as exc_info:
            yield exc_info
        assert (
            table_path not in self._planned
        ), f"failed for another reason: {exc_info.value}"
