"""A view that joins a fact table to a dimension while both are being edited."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from loadloom.operators.edits import EditLog, RowLog
from loadloom.operators.joins import HotKeys, find_hot_keys, is_in_keys, salted_join
from loadloom.operators.periods import (
    filter_changed_periods,
    join_periods,
    periods_to_changes,
)
from loadloom.scratch import materialize


@dataclass(frozen=True)
class JoinView:
    """An inner join on the dimension's key, a single column that is also in the fact table.

    Both logs share the same commit sequence. A view row is identified by the keys of both sides, so
    a fact whose join key changes is reported as a delete and an insert, not an update.
    """

    facts: RowLog
    dimension: EditLog

    @property
    def on(self) -> str:
        """The name of the join key column."""
        (column,) = self.dimension.key
        return column

    def until(self, commit: int) -> Self:
        """Return the view with both logs limited to edits up to and including ``commit``."""
        return JoinView(self.facts.until(commit), self.dimension.until(commit))

    def netted(self, after: int | None = None) -> Self:
        """Return the view with all commits later than ``after`` collapsed into one."""
        return JoinView(self.facts.netted(after), self.dimension.netted(after))

    def hot_partners(self) -> HotKeys:
        """Find hot join keys across the base facts and their edits, scanning only that column."""
        join_keys = self.facts.base.select(self.on).union(
            self.facts.edits.select(self.on)
        )
        return find_hot_keys(join_keys, self.on)

    def state(self) -> DataFrame:
        """Return the view's rows with all edits applied."""
        return salted_join(
            self.facts.state(),
            self.dimension.state(),
            self.on,
            self.facts.key,
            self.hot_partners(),
        )

    def changes(self) -> DataFrame:
        """Return each commit's changes to the view, from edits on either side of the join.

        Rows that no edit can affect are filtered out at the scans on both sides.
        """
        fact_periods = materialize(self._affected_facts().periods(identity=[self.on]))
        dimension = self._affected_dimension(fact_periods)
        hot_keys = find_hot_keys(fact_periods, self.on)
        periods = join_periods(
            fact_periods, dimension.periods(), self.on, self.facts.key, hot_keys
        )
        return periods_to_changes(periods, [*self.facts.key, self.on])

    def _affected_facts(self) -> RowLog:
        """Filter the facts to rows that are edited or that reference an edited dimension row."""
        referencing_df = self.facts.base.where(is_in_keys(self.dimension.edited_keys()))
        unedited_df = referencing_df.join(
            self.facts.edited_keys().distinct(), self.facts.key, "left_anti"
        )
        return replace(
            self.facts, base=self.facts.edited_rows().base.unionByName(unedited_df)
        )

    def _affected_dimension(self, fact_periods: DataFrame) -> EditLog:
        """Filter the dimension to rows that are edited or that a changed fact references."""
        join_keys = (
            filter_changed_periods(fact_periods)
            .select(self.on)
            .union(self.dimension.edited_keys())
        )
        return self.dimension.where(is_in_keys(join_keys))
