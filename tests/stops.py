"""Fault injection helpers that crash a job just before or after a table commit."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

from tidebook.storage.stored_table import VersionedTable


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def _inject_crash(table_name: str, number: int, committed: bool) -> Iterator[None]:
    original_commit = VersionedTable._commit

    def commit_with_crash(table: VersionedTable, batch_number: int, *args) -> None:
        should_crash = table.path.endswith(table_name) and batch_number == number
        if committed or not should_crash:
            original_commit(table, batch_number, *args)
        if should_crash:
            raise SimulatedCrash

    with patch.object(VersionedTable, "_commit", commit_with_crash):
        yield


def crash_before_commit(
    table_name: str = "", number: int = 1
) -> AbstractContextManager:
    """Simulate a crash after a table's batch is written but before it is committed."""
    return _inject_crash(table_name, number, committed=False)


def crash_after_commit(table_name: str = "", number: int = 1) -> AbstractContextManager:
    """Simulate a crash after a table's batch is committed but before control returns to the caller."""
    return _inject_crash(table_name, number, committed=True)
