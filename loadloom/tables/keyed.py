"""A merge-on-read table with a primary key, stored as a snapshot plus subsequent deltas.

Only changed rows are written. Changes between two versions are derived from these deltas,
without comparing full snapshots.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from loadloom.operators.conform import require_unique_key
from loadloom.operators.edits import ORDER, RowLog
from loadloom.operators.mutations import update_where
from loadloom.operators.periods import COMMIT, DELETED, INSERT
from loadloom.scratch import materialize
from loadloom.tables.table import APPEND, Table

COMPACT_AFTER_WRITES = 100


def read_stored_key(storage: Table) -> list[str] | None:
    """Return the key from the Parquet schema metadata, or ``None`` if the table is not keyed."""
    schema = storage.read(version=1).schema
    return schema[DELETED].metadata.get("key") if DELETED in schema.names else None


class KeyedTable:
    """A table with a unique, non-null ``key``. Mutations return the version they created.

    The table is compacted into a new snapshot after ``compact_after`` writes to bound read cost.

    With ``clustered_by``, snapshots are range-partitioned on those columns and sorted by key within
    each file. A lookup by either then reads only a few files, or a few pages per file.
    """

    def __init__(
        self,
        storage: Table,
        key: Sequence[str],
        compact_after: int = COMPACT_AFTER_WRITES,
        clustered_by: Sequence[str] = (),
    ) -> None:
        self.storage = storage
        self.key = list(key)
        self._compact_after = compact_after
        self._clustered_by = clustered_by

    def version(self) -> int:
        """Return the latest version, or 0 if the table does not exist."""
        return self.storage.version()

    def create_if_absent(self, df: DataFrame, trusted: bool = False) -> None:
        """Write the initial snapshot if the table does not exist. Reject null or duplicate keys.

        Set ``trusted`` to skip key validation and avoid a shuffle.
        """
        if not self.version():
            self._store_snapshot(df if trusted else require_unique_key(df, self.key))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._log(version, version).state()

    def since(self, version: int, end_version: int | None = None) -> RowLog:
        """Return the edits after ``version``, squashed into one commit on top of that version."""
        return self._log(version, end_version).netted(after=version)

    def changes(self, version: int, end_version: int | None = None) -> DataFrame:
        """Return net changes after ``version``, with ``action``, ``is_update`` and ``row_id``."""
        return self.since(version, end_version).changes().drop("commit_no")

    def merge(self, df: DataFrame, label: str = "") -> int:
        """Upsert rows, deleting those flagged ``DELETED``. Keys are assumed to be unique."""
        delta_df = df if DELETED in df.columns else df.withColumn(DELETED, lit(False))
        write = self.storage.append(
            delta_df.withColumn(COMMIT, lit(self.version() + 1)), label
        )
        if self.version() - self.storage.parts()[0].version >= self._compact_after:
            self.compact()
        return write.version

    def insert(self, df: DataFrame) -> DataFrame:
        """Insert all rows, or none if any key conflicts, and return the conflicting keys.

        Each conflict has a ``row_count`` and the first applicable ``problem``: 'null_key',
        'already_loaded' or 'repeated_key'. The first successful insert creates the table.
        """
        key_counts = df.groupBy(*self.key).agg(count("*").alias("row_count"))
        existing_keys = (self.read() if self.version() else df.limit(0)).select(
            *self.key
        )
        conflict_reason = (
            when(reduce(or_, map(isnull, self.key)), "null_key")
            .when(col("_is_known"), "already_loaded")
            .when(col("row_count") > 1, "repeated_key")
        )
        conflicts = materialize(
            key_counts.join(
                existing_keys.withColumn("_is_known", lit(True)), self.key, "left"
            )
            .select(*self.key, conflict_reason.alias("problem"), "row_count")
            .dropna(subset="problem")
        )
        if conflicts.isEmpty():
            if self.version():
                self.merge(df)
            self.create_if_absent(df, trusted=True)
        return conflicts

    def upsert(self, df: DataFrame, label: str = "") -> int:
        """Validate that keys are unique and non-null, then upsert the rows."""
        return self.merge(require_unique_key(df, self.key), label)

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> int:
        """Update non-key columns in the rows where ``condition`` is true."""
        if set(assignments) & set(self.key):
            raise ValueError("an update cannot set a column of the key")
        return self.merge(
            update_where(self.read().where(condition), lit(True), assignments)
        )

    def delete(self, condition: Column) -> int:
        """Delete the rows where ``condition`` is true; rows where it is null are kept."""
        return self.merge(self.read().where(condition).withColumn(DELETED, lit(True)))

    def truncate(self) -> int:
        """Delete all rows, recording each deletion as a change."""
        return self.delete(lit(True))

    def replace(self, df: DataFrame) -> int:
        """Replace the table's contents with ``df``, writing only the rows that differ."""
        diff = RowLog.between(self.read(), require_unique_key(df, self.key), self.key)
        return self.merge(diff.outcome())

    def restore(self, version: int) -> int:
        """Roll back to ``version`` by writing a new version."""
        # Restore the pre-image of each change and delete inserted rows, which have no pre-image.
        is_insert = col("action") == INSERT
        rollback_df = self.changes(version).where(~(is_insert & col("is_update")))
        return self.merge(
            rollback_df.withColumn(DELETED, is_insert).drop(
                "action", "is_update", "row_id"
            )
        )

    def compact(self) -> None:
        """Write the current rows as a snapshot, preserving the data and version history."""
        self._store_snapshot(self.read())

    def _store_snapshot(self, df: DataFrame) -> None:
        if self._clustered_by:
            partitioned_df = df.repartitionByRange(
                *dict.fromkeys([*self._clustered_by, *self.key])
            )
            df = partitioned_df.sortWithinPartitions(*self.key)
        metadata_columns = {DELETED: lit(False), COMMIT: lit(self.version() + 1)}
        self.storage.replace(
            df.withColumns(metadata_columns).withMetadata(DELETED, {"key": self.key})
        )

    def _log(self, start_version: int | None, end_version: int | None) -> RowLog:
        """Return the base snapshot of ``start_version`` plus later deltas up to ``end_version``."""
        snapshot = self.storage.parts(start_version)[0]
        last_version = self.storage.parts(end_version)[-1].version
        writes = map(
            self.storage.write_of, range(snapshot.version + 1, last_version + 1)
        )
        appends = [write for write in writes if write.mode == APPEND]
        base_df = self.storage.rows_of([snapshot])
        edits = self.storage.rows_of(appends) if appends else base_df.limit(0)
        return RowLog(
            base_df.drop(COMMIT, DELETED),
            edits.withColumn(ORDER, col(COMMIT)),
            self.key,
        )
