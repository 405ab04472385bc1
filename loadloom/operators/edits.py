"""Apply an edit log to a keyed table to get its state at any commit and its change feed.

Edits are applied in ``commit_no``, ``edit_id`` order, regardless of storage order or duplicates.
Each operation first aggregates the edits by key, so even a heavily edited key costs only one row
per commit.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, last, lit, max_by, struct, when
from pyspark.sql.types import StringType

from loadloom.functions.columns import is_true, named
from loadloom.operators.joins import is_in_keys
from loadloom.operators.periods import (
    COMMIT,
    DELETED,
    periods_to_changes,
    periods_after,
    to_periods,
)

ORDER = "_order"
# The two commits of a netted log. Settled edits form the baseline and are not reported as changes.
_SETTLED, _PENDING = 0, 1


@dataclass(frozen=True)
class EditLog(ABC):
    """A ``base`` snapshot with a unique, non-null ``key``, and the ``edits`` made after it."""

    base: DataFrame
    edits: DataFrame
    key: list[str]
    is_netted: bool = False

    @abstractmethod
    def state(self) -> DataFrame:
        """Return the table with all edits applied."""

    @abstractmethod
    def outcome(self) -> DataFrame:
        """Return the final row for each edited key, with a ``DELETED`` flag."""

    @abstractmethod
    def _versions(self) -> DataFrame:
        """Return the base rows plus the version of each edited row at the end of each commit."""

    def until(self, commit: int) -> Self:
        """Return the log up to and including ``commit``."""
        return replace(self, edits=self.edits.where(self._commit_no() <= commit))

    def netted(self, after: int | None = None) -> Self:
        """Return a log of the net changes since commit ``after``, or since the base if omitted.

        All later edits are collapsed into a single commit, so changes that cancel out disappear.
        """
        commit = when(self._commit_no() <= after, _SETTLED).otherwise(_PENDING)
        return replace(
            self, edits=self.edits.withColumn(COMMIT, commit), is_netted=True
        )

    def edited_keys(self) -> DataFrame:
        """Return the key of every edit that is not settled, including duplicates."""
        edits = (
            self.edits.where(col(COMMIT) == _PENDING) if self.is_netted else self.edits
        )
        return edits.select(*self.key)

    def edited_rows(self) -> Self:
        """Return the log with its base rows filtered to the edited keys."""
        return self.where(is_in_keys(self.edited_keys()))

    def where(self, condition: Column) -> Self:
        """Return the log with its base rows filtered by ``condition``."""
        return replace(self, base=self.base.where(condition))

    def periods(self, identity: Sequence[str] = ()) -> DataFrame:
        """Return the validity periods of all rows; see ``loadloom.operators.periods``."""
        periods = to_periods(self._versions(), self.key, identity)
        return periods_after(periods, _SETTLED) if self.is_netted else periods

    def changes(self) -> DataFrame:
        """Return each commit's changes as DELETE and INSERT rows."""
        return periods_to_changes(self.edited_rows().periods(), self.key)

    def _commit_no(self) -> Column:
        if self.is_netted:
            raise ValueError(
                "a netted log no longer knows its commits; cut it before netting it"
            )
        return col(COMMIT)

    def _columns(self) -> list[Column]:
        return [named(name) for name in self.base.columns]


class RowLog(EditLog):
    """A log of full-row upserts and deletes, where the latest edit for each key wins."""

    @classmethod
    def of(cls, base: DataFrame, edits: DataFrame, key: Sequence[str]) -> Self:
        """Build from edits with the base columns and an ``op``: 'insert', 'update' or 'delete'."""
        valid_edits = edits.where(col("op").isin("insert", "update", "delete"))
        return cls(
            base,
            valid_edits.select(*map(named, base.columns), *_edit_metadata_columns()),
            list(key),
        )

    @classmethod
    def between(cls, old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> Self:
        """Build a single-commit log by diffing two snapshots of a table."""
        values = struct(*(named(name) for name in old_df.columns if name not in key))
        joined_df = old_df.select(*key, values.alias("_old")).join(
            new_df.select(*key, values.alias("_new")), list(key), "full"
        )
        edits = joined_df.where(~col("_old").eqNullSafe(col("_new"))).select(
            *key, "_new.*", col("_new").isNull().alias(DELETED)
        )
        return cls(
            old_df, edits.withColumns({COMMIT: lit(1), ORDER: lit(1)}), list(key)
        )

    def select(self, *columns: str) -> Self:
        """Project the log onto the key and ``columns``. Edits to other columns have no effect."""
        return replace(self, base=self.base.select(*self.key, *map(named, columns)))

    def state(self) -> DataFrame:
        unedited_df = self.base.join(
            self.edits.select(*self.key).distinct(), self.key, "left_anti"
        )
        upserted_df = self.outcome().where(~col(DELETED)).drop(DELETED)
        return unedited_df.unionByName(upserted_df).select(*self._columns())

    def outcome(self) -> DataFrame:
        return self._last_edit(self.key)

    def _versions(self) -> DataFrame:
        return self.base.withColumn(DELETED, lit(False)).unionByName(
            self._last_edit([*self.key, COMMIT]), allowMissingColumns=True
        )

    def _last_edit(self, group_cols: list[str]) -> DataFrame:
        values = [named(name) for name in self.base.columns if name not in self.key]
        latest = max_by(struct(*values, DELETED), ORDER)
        return (
            self.edits.groupBy(*group_cols)
            .agg(latest.alias("_last"))
            .select(*group_cols, "_last.*")
        )


class FieldLog(EditLog):
    """A log of edits that update one string column of an existing row or permanently delete it."""

    @classmethod
    def of(cls, base: DataFrame, edits: DataFrame, key: Sequence[str]) -> Self:
        """Build from edits: ``op`` is 'delete', or 'update' with ``field_name`` and ``new_value``.

        Updates to columns missing from ``base`` are filtered out at the scan, so to track a subset
        of a table's columns, select them first.
        """
        is_update = (col("op") == "update") & col("field_name").isin(
            get_editable_columns(base, key)
        )
        valid_edits = edits.where(is_update | (col("op") == "delete"))
        return cls(
            base,
            valid_edits.select(
                *key, "field_name", "new_value", *_edit_metadata_columns()
            ),
            list(key),
        )

    def state(self) -> DataFrame:
        return self._patched("left").where(~is_true(col(DELETED))).drop(DELETED)

    def outcome(self) -> DataFrame:
        return self.edited_rows()._patched("inner")

    def _versions(self) -> DataFrame:
        originals = self.base.select(
            *self.key, struct(*self._columns()).alias("_original")
        )
        history_df = originals.unionByName(
            self._patches([*self.key, COMMIT]), allowMissingColumns=True
        )
        key_window = Window.partitionBy(*self.key).orderBy(COMMIT)
        running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
        forward_fill_cols = [
            "_original",
            *map(_patch_column_name, get_editable_columns(self.base, self.key)),
        ]
        latest = {
            name: last(named(name), ignorenulls=True).over(running_window)
            for name in forward_fill_cols
        }
        return (
            history_df.withColumns(
                {**latest, DELETED: is_true(F.max(DELETED).over(running_window))}
            )
            .where(col("_original").isNotNull())
            .select(*self._values(col("_original")), COMMIT, DELETED)
        )

    def _patched(self, how: str) -> DataFrame:
        joined_df = self.base.join(self._patches(self.key), self.key, how)
        return joined_df.select(*self._values(struct(*self._columns())), DELETED)

    def _patches(self, group_cols: list[str]) -> DataFrame:
        """Return each column's latest update, as a struct to tell 'set to null' from no update."""
        update = struct(ORDER, "new_value")
        patches = [
            F.max(when(col("field_name") == name, update)).alias(
                _patch_column_name(name)
            )
            for name in get_editable_columns(self.base, self.key)
        ]
        return self.edits.groupBy(*group_cols).agg(
            bool_or(DELETED).alias(DELETED), *patches
        )

    def _values(self, original: Column) -> list[Column]:
        values = {name: original[name] for name in self.base.columns}
        values.update({name: named(name) for name in self.key})
        for name in get_editable_columns(self.base, self.key):
            patch = named(_patch_column_name(name))
            values[name] = when(patch.isNull(), values[name]).otherwise(
                patch["new_value"]
            )
        return [value.alias(name) for name, value in values.items()]


def get_editable_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the columns that a single-column update can set: the non-key string columns."""
    return [
        f.name for f in df.schema if f.dataType == StringType() and f.name not in key
    ]


def _edit_metadata_columns() -> list[Column]:
    return [
        col("commit_no").alias(COMMIT),
        struct("commit_no", "edit_id").alias(ORDER),
        (col("op") == "delete").alias(DELETED),
    ]


def _patch_column_name(column: str) -> str:
    return f"_set_{column}"
