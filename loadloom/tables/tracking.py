"""Capture changes to a view over stored tables and append them to an archive table."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from loadloom.operators.edits import EditLog
from loadloom.operators.join_view import JoinView
from loadloom.tables.keyed import KeyedTable
from loadloom.tables.table import Table

_OFFSET_PREFIX = "drain-"


class _ConsumerCheckpoint(NamedTuple):
    number: int
    position: list[int]


class ViewTracker:
    """A single consumer of a view's changes. Tracking starts when the archive is initialized.

    ``view`` receives the change log of each of the ``tables`` and returns a projection or join.
    Consumer offsets, one version per table, are stored in the label of the last ``archive`` write.
    Rows and offsets therefore commit atomically, so a crash cannot lose or duplicate changes.
    """

    def __init__(
        self,
        tables: Sequence[KeyedTable],
        view: Callable[..., EditLog | JoinView],
        archive: Table,
    ) -> None:
        self.archive = archive
        self._tables = tables
        self._view = view
        if not self._last_drain():
            offsets = self._versions()
            self._store(self._changes(offsets, offsets).limit(0), offsets)

    def pending(self) -> DataFrame:
        """Return the net changes since the last drain without consuming them."""
        return self._changes(self._last_drain().position, self._versions())

    def has_data(self) -> bool:
        """Return whether the view has net changes since the last drain."""
        return (
            self._last_drain().position != self._versions()
            and not self.pending().isEmpty()
        )

    def drain(self, only: Column | None = None) -> None:
        """Archive pending changes under the next ``drain_no`` and advance the offsets.

        If ``only`` is given, changes that do not match it are skipped permanently.
        """
        start_offsets = self._last_drain().position
        end_offsets = self._versions()
        if start_offsets != end_offsets:
            changes = self._changes(start_offsets, end_offsets)
            self._store(changes if only is None else changes.where(only), end_offsets)

    def _changes(
        self, start_offsets: Sequence[int], end_offsets: Sequence[int]
    ) -> DataFrame:
        logs = map(KeyedTable.since, self._tables, start_offsets, end_offsets)
        return self._view(*logs).changes().drop("commit_no")

    def _store(self, changes: DataFrame, offsets: Sequence[int]) -> None:
        drain_no = checkpoint.number + 1 if (checkpoint := self._last_drain()) else 0
        label = _OFFSET_PREFIX + "-".join(map(str, [drain_no, *offsets]))
        self.archive.append(changes.select(lit(drain_no).alias("drain_no"), "*"), label)

    def _versions(self) -> list[int]:
        return [table.version() for table in self._tables]

    def _last_drain(self) -> _ConsumerCheckpoint | None:
        for write in self.archive.newest_first():
            if write.label.startswith(_OFFSET_PREFIX):
                drain_no, *offsets = map(
                    int, write.label.removeprefix(_OFFSET_PREFIX).split("-")
                )
                return _ConsumerCheckpoint(drain_no, offsets)
        return None
