"""Track ingested files in a ledger so that each file is loaded exactly once."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from loadloom.functions.parsing import is_full_match
from loadloom.operators.joins import HotKeys, find_hot_keys, salted_join
from loadloom.sources.stage import Stage
from loadloom.tables.table import Table, Write

ESTIMATED_LINE_BYTES = 60


@dataclass(frozen=True)
class LoadRun(Stage):
    """A stage limited to one run's registered files (``entered``), with the run's write label."""

    stage: Stage
    entered: DataFrame
    hot: HotKeys
    number: int
    label: str

    def matching(self, pattern: str) -> Self:
        matched_files = self.entered.where(is_full_match(col("file_name"), pattern))
        return replace(self, stage=self.stage.matching(pattern), entered=matched_files)

    def file_names(self) -> DataFrame:
        return self.entered.select("file_name")

    def lines(self) -> DataFrame:
        return self.restrict(self.stage.lines(), "line_pos")

    def numbered_lines(self, keep_blank: bool = False) -> DataFrame:
        return self.restrict(self.stage.numbered_lines(keep_blank), "line_no")

    def restrict(self, df: DataFrame, salt_column: str = "file_name") -> DataFrame:
        """Filter ``df`` to the rows whose ``file_name`` belongs to this run."""
        return salted_join(
            df, self.entered, "file_name", [salt_column], self.hot, "left_semi"
        )


def load_once(
    stage: Stage, ledger: Table, target: Table, load_files: Callable[[LoadRun], None]
) -> None:
    """Call ``load_files`` with any files whose names are not yet in the ledger.

    A run registers its files in the ledger, then loads exactly those. It must label its writes and
    write ``target`` last. If it fails earlier, the next call resumes it before listing new files.
    """

    def complete_run(entry: Write) -> None:
        if target.find(entry.label):
            return
        files = ledger.rows_of([entry])
        # Prune the listing by the run's earliest modification time to avoid rereading old files.
        (min_mtime,) = files.agg(F.min(unix_micros("last_modified"))).first()
        hot_keys = find_hot_keys(
            files, "file_name", weight=col("size_bytes") / ESTIMATED_LINE_BYTES
        )
        load_files(
            LoadRun(
                stage.modified_since(min_mtime or 0),
                files,
                hot_keys,
                entry.version,
                entry.label,
            )
        )

    new_files = stage.files()
    if ledger.version():
        complete_run(next(ledger.newest_first()))
        new_files = new_files.join(ledger.read(), "file_name", "left_anti")
        if new_files.isEmpty():
            return
    run_number = ledger.version() + 1
    complete_run(
        ledger.append(
            new_files.withColumn("load_run", lit(run_number)), f"run-{run_number}"
        )
    )
