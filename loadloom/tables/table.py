"""A versioned Parquet table with atomic, idempotent writes and time travel.

Each write goes to a new Parquet directory, ``<version>/<replace|append>.<label>.<random>``, and is
committed once Spark creates its ``_SUCCESS`` marker. Files are never overwritten or deleted, so a
table can be replaced by a query that reads it, and a failed job leaves only an orphaned directory
that readers ignore. Concurrent writers are not supported.

No operation scans the full history. The latest version is found by binary search and labels by
marker directories. Appends are also compacted, so a read lists a logarithmic number of directories.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadloom.filesystem import Location
from loadloom.literals import create_literal_df
from loadloom.operators.mutations import delete_where, update_where

REPLACE = "replace"
APPEND = "append"
_MERGED = "merged"
APPENDS_PER_MERGE = 32
_LABEL_PATTERN = r"[\w-]*"
_FOLDER_NAME_PATTERN = re.compile(
    rf"({REPLACE}|{APPEND}|{_MERGED})\.({_LABEL_PATTERN})\.\w+"
)


class Write(NamedTuple):
    """A committed write; ``path`` is a plain Parquet directory."""

    version: int
    mode: str
    label: str
    path: str


class Table:
    """A versioned table stored at ``path``; ``defaults`` fill columns omitted from a write.

    A write's ``label`` is an idempotency key: if it is already committed, nothing is computed.
    This makes job retries and micro-batch replays safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        defaults: Mapping[str, Column] | None = None,
        after_write: Callable[[], None] = lambda: None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._defaults = dict(defaults or {})
        self._location = Location(spark, path)
        self._after_write = after_write
        self._writes: dict[int, Write] = {}
        self._latest = 0
        self._schemas: dict[str, StructType] = {}

    def version(self) -> int:
        """Return the latest version, or 0 if the table does not exist."""
        step = 1
        while self.write_of(self._latest + step):
            self._latest, step = self._latest + step, step * 2
        while step := step // 2:
            self._latest += step if self.write_of(self._latest + step) else 0
        return self._latest

    def write_of(self, version: int) -> Write | None:
        """Return the committed write for ``version``, if any."""
        if version not in self._writes and (
            committed := self._finished(version, REPLACE, APPEND)
        ):
            if len(committed) > 1:
                raise RuntimeError(
                    f"two writers both made version {version} of {self.path}"
                )
            self._writes[version] = committed[0]
        return self._writes.get(version)

    def newest_first(self) -> Iterator[Write]:
        """Lazily iterate over committed writes, newest first."""
        return map(self.write_of, range(self.version(), 0, -1))

    def find(self, label: str) -> Write | None:
        """Return the committed write with this label, if any."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-', unlike {label!r}"
            )
        attempted_versions = (
            self._location.names_in(f"_labels/{label}") if label else []
        )
        writes = (self.write_of(int(version)) for version in attempted_versions)
        return next((write for write in writes if write and write.label == label), None)

    def parts(self, version: int | None = None) -> list[Write]:
        """Return the writes that make up a version: the last replace and the appends after it."""
        latest_version = self.version()
        cursor = latest_version if version is None else version
        parts = []
        if not 0 < cursor <= latest_version:
            reason = f"has no version {version}" if latest_version else "does not exist"
            raise LookupError(f"the table {self.path} {reason}")
        while cursor and not (parts and parts[-1].mode == REPLACE):
            compacted = (
                self._finished(cursor, _MERGED)
                if cursor % APPENDS_PER_MERGE == 0
                else []
            )
            parts.append(compacted[0] if compacted else self.write_of(cursor))
            cursor = int(compacted[0].label) if compacted else cursor - 1
        return parts[::-1]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self.rows_of(self.parts(version))

    def rows_of(self, writes: Sequence[Write]) -> DataFrame:
        """Read the rows from the given writes, which must share a schema."""
        first_path = writes[0].path
        if first_path not in self._schemas:
            self._schemas[first_path] = self.spark.read.parquet(first_path).schema
        return self.spark.read.schema(self._schemas[first_path]).parquet(
            *(w.path for w in writes)
        )

    def replace(self, rows: DataFrame, label: str = "") -> Write:
        """Create the table, or replace its data and schema."""
        return self.find(label) or self._write(
            self._with_defaults(rows), REPLACE, label
        )

    def create_if_absent(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist; otherwise do not evaluate them."""
        if not self.version():
            self.replace(rows)

    def declare(self, columns: StructType | str) -> Self:
        """Create an empty table, if absent, with ``columns`` plus any columns with defaults."""
        self.create_if_absent(create_literal_df(self.spark, [], columns))
        return self

    def append(self, rows: DataFrame, label: str = "") -> Write:
        """Append rows, creating the table if needed. Column names and types must match."""
        if existing_write := self.find(label):
            return existing_write
        rows = self._with_defaults(rows)
        if self.version():
            expected_dtypes = self.rows_of([next(self.newest_first())]).dtypes
            if sorted(rows.dtypes) != sorted(expected_dtypes):
                raise ValueError(
                    f"{self.path} has the columns {expected_dtypes}, not {rows.dtypes}"
                )
        return self._write(rows, APPEND, label)

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> Write:
        """Update columns in the rows where ``condition`` is true."""
        return self.replace(update_where(self.read(), condition, assignments))

    def delete(self, condition: Column) -> Write:
        """Delete the rows where ``condition`` is true."""
        return self.replace(delete_where(self.read(), condition))

    def truncate(self) -> Write:
        """Delete all rows, preserving the schema and version history."""
        return self.replace(self.read().limit(0))

    def restore(self, version: int) -> Write:
        """Roll back to ``version`` by writing a new version."""
        return self.replace(self.read(version))

    def _finished(self, version: int, *modes: str) -> list[Write]:
        version_dir = f"{version:06d}"
        return [
            Write(version, match[1], match[2], f"{self.path}/{version_dir}/{name}")
            for name in self._location.names_in(version_dir)
            if (match := _FOLDER_NAME_PATTERN.fullmatch(name))
            and match[1] in modes
            and self._location.holds(f"{version_dir}/{name}/_SUCCESS")
        ]

    def _with_defaults(self, rows: DataFrame) -> DataFrame:
        missing_defaults = {
            c: value for c, value in self._defaults.items() if c not in rows.columns
        }
        return rows.withColumns(missing_defaults) if missing_defaults else rows

    def _write(self, rows: DataFrame, mode: str, label: str) -> Write:
        version = self.version() + 1
        if label:
            Location(self.spark, f"{self.path}/_labels/{label}/{version}").create()
        write = self._store(rows, version, mode, label)
        if version % APPENDS_PER_MERGE == 0:
            self._merge_appends(version)
        self._after_write()
        return write

    def _merge_appends(self, version: int) -> None:
        """Compact the last 32, 32**2, ... appends into one, labeled with the preceding version."""
        span = APPENDS_PER_MERGE
        while version % (span * APPENDS_PER_MERGE) == 0:
            span *= APPENDS_PER_MERGE
        parts = self.parts(version)
        base_version = max(
            version - span, parts[0].version if parts[0].mode == REPLACE else 0
        )
        if len(appends := [part for part in parts if part.version > base_version]) > 1:
            self._store(self.rows_of(appends), version, _MERGED, str(base_version))

    def _store(self, rows: DataFrame, version: int, mode: str, label: str) -> Write:
        path = f"{self.path}/{version:06d}/{mode}.{label}.{uuid.uuid4().hex[:12]}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        self._schemas[path] = rows.schema
        return Write(version, mode, label, path)
