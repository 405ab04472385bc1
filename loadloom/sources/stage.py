"""A stage is a set of landed text files that can be queried in place or loaded.

``Folder`` reads the files directly. ``LineTable`` reads files whose lines were already captured
in a table. Jobs accept either.
"""

import fnmatch
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ltrim, octet_length, shiftright

from loadloom.functions.parsing import is_full_match
from loadloom.operators.numbering import running_sums

# Positions are unique within a file, so a block of 2^20 positions has at most that many lines.
LINE_BLOCK_BITS = 20


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return ltrim(line) == ""


class Stage(ABC):
    """A set of text files, each identified by its ``file_name``."""

    @abstractmethod
    def matching(self, pattern: str) -> Self:
        """Filter to files whose name fully matches a regular expression."""

    def matching_glob(self, glob: str) -> Self:
        """Filter to files whose name matches a case-sensitive glob such as ``*1.csv``."""
        return self.matching(fnmatch.translate(glob))

    def modified_since(self, unix_micros: int) -> Self:
        """Exclude files known to have been last modified before the given timestamp."""
        return self

    @abstractmethod
    def file_names(self) -> DataFrame:
        """Return one row per file, with its ``file_name``."""

    def files(self) -> DataFrame:
        """Return ``file_name``, ``size_bytes`` and, if known, ``last_modified`` for each file."""
        size = F.sum(octet_length("line") + 1).alias("size_bytes")
        sizes_df = self.lines().groupBy("file_name").agg(size)
        return sizes_df.withColumn("last_modified", lit(None).cast("timestamp"))

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return every ``line`` with its ``file_name`` and a sort key ``line_pos``."""

    @abstractmethod
    def numbered_lines(self, keep_blank: bool = False) -> DataFrame:
        """Return ``file_name``, ``line`` and a 1-based ``line_no`` within each file.

        Blank lines are dropped before numbering unless ``keep_blank`` is set.
        """


@dataclass(frozen=True)
class LineTable(Stage):
    """A stage backed by a table of ``file_name``, ``line`` and an integer ``line_pos``."""

    rows: DataFrame

    def matching(self, pattern: str) -> Self:
        return LineTable(self.rows.where(is_full_match(col("file_name"), pattern)))

    def file_names(self) -> DataFrame:
        return self.rows.select("file_name").distinct()

    def lines(self) -> DataFrame:
        return self.rows.select("file_name", "line_pos", "line")

    def numbered_lines(self, keep_blank: bool = False) -> DataFrame:
        lines_df = (
            self.lines() if keep_blank else self.lines().where(~is_blank(col("line")))
        )
        return _with_line_numbers(lines_df).drop("line_pos")

    def number_among_all(self, subset_df: DataFrame) -> DataFrame:
        """Add the file-wide ``line_no`` to a subset of ``lines``, dropping blank ones.

        The text of lines outside the subset is not shuffled.
        """
        positions_df = self.lines().where(~is_blank(col("line"))).drop("line")
        return (
            _with_line_numbers(positions_df)
            .join(subset_df, ["file_name", "line_pos"])
            .drop("line_pos")
        )


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    return running_sums(
        lines_df,
        {"line_no": lit(1)},
        within=["file_name"],
        order=["line_pos"],
        block=shiftright("line_pos", LINE_BLOCK_BITS),
    )
