"""The root directory for a job's tables and streaming checkpoints."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import localtimestamp

from loadloom.filesystem import Location
from loadloom.functions.columns import quoted
from loadloom.scratch import new_scratch_path
from loadloom.tables.keyed import KeyedTable, read_stored_key
from loadloom.tables.table import Table


class _View(NamedTuple):
    table_paths: set[str]
    point_at_latest: Callable[[], None]


_views: dict[tuple[SparkSession, str], _View] = {}


@dataclass(frozen=True)
class Warehouse:
    """Named tables stored under ``path``. A job rerun with the same path resumes from that state."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse for a single run in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str, defaults: Mapping[str, Column] | None = None) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        path = f"{self.path}/{name}"
        return Table(
            self.spark, path, defaults, after_write=lambda: _refresh_views(path)
        )

    def keyed_table(
        self, name: str, key: Sequence[str], clustered_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a handle to the named keyed table, which may not exist yet."""
        return KeyedTable(self.table(name), key, clustered_by=clustered_by)

    def archive(self, name: str) -> Table:
        """Return an archive table for changes, with ``deleted_at`` defaulting to the archive time."""
        return self.table(name, defaults={"deleted_at": localtimestamp()})

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a keyed or unkeyed table at ``version``, defaulting to the latest."""
        table = self.table(name)
        key = read_stored_key(table)
        return (KeyedTable(table, key) if key else table).read(version)

    def create_view(
        self, name: str, tables: Sequence[str], definition: Callable[..., DataFrame]
    ) -> None:
        """Register a temporary view by applying ``definition`` to the given existing tables.

        The view is refreshed whenever this application writes to one of those tables, so reading
        it by name always returns current data, including through SQL views built on top of it.
        """

        def refresh_view() -> None:
            definition(*map(self.read, tables)).createOrReplaceTempView(quoted(name))

        refresh_view()
        paths = {self.table(table).path for table in tables}
        _views[self.spark, name.lower()] = _View(paths, refresh_view)

    def publish_tables(self) -> None:
        """Register every table as a temporary view of the same name; see ``create_view``."""
        for name in Location(self.spark, self.path).names_in("."):
            if self.table(name).version():
                self.create_view(name, [name], lambda df: df)

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must stay with the stream's output tables."""
        return f"{self.path}/_checkpoints/{stream_name}"


def _refresh_views(table_path: str) -> None:
    for view in list(_views.values()):
        if table_path in view.table_paths:
            view.point_at_latest()
