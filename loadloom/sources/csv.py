"""Parse the lines of staged CSV files into positional fields.

Spark's CSV reader cannot number rows, supports only one null marker, skips at most one line and
silently repairs malformed quotes. Loads must account for every line, so fields are parsed with
built-in expressions instead.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring_index,
    when,
)

from loadloom.functions.parsing import is_full_match
from loadloom.operators.projection import with_columns_no_pushdown
from loadloom.sources.stage import Stage, is_blank

# Columns that identify the source of a row. They also define the row order.
LINEAGE_COLUMNS = ("file_name", "file_row_number")


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for a delimited file format.

    Blank lines are dropped, then the first ``skip_lines`` of each file. If ``quote`` is set, fields
    may be quoted per RFC 4180; otherwise quotes are ordinary characters. Values are not trimmed.
    A field is null if it is missing, one of the ``null_markers``, or empty and unquoted.
    """

    separator: str = ","
    skip_lines: int = 0
    quote: str | None = None
    null_markers: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or (
            self.quote is not None and len(self.quote) != 1
        ):
            raise ValueError("the separator and the quote are one character each")
        if self.separator == self.quote:
            raise ValueError("the separator and the quote must differ")
        if self.skip_lines < 0:
            raise ValueError("skip_lines cannot be negative")

    def is_well_quoted(self, record: Column) -> Column:
        """Check that every quote opens a field, closes it, or is escaped by doubling inside it."""
        if self.quote is None:
            return lit(True)
        pattern = self._field_pattern()
        is_valid = is_full_match(
            record, f"{pattern}(?:{re.escape(self.separator)}{pattern})*+"
        )
        return ~record.contains(self.quote) | is_valid

    def split(self, record: Column) -> Column:
        """Split a record into raw fields, quotes included. Return null for malformed quoting."""
        separator = re.escape(self.separator)
        plain_fields = F.split(record, separator)
        if self.quote is None:
            return plain_fields
        quoted_fields = regexp_extract_all(
            concat(lit(self.separator), record),
            lit(f"{separator}({self._field_pattern()})"),
        )
        return when(~record.contains(self.quote), plain_fields).when(
            self.is_well_quoted(record), quoted_fields
        )

    def value(self, field: Column) -> Column:
        """Parse a raw field by unquoting it and applying the null rules."""
        text = when(field != "", field)
        if self.quote is not None:
            inner_text = field.substr(lit(2), length(field) - 2)
            unquoted = replace(inner_text, lit(self.quote * 2), lit(self.quote))
            text = when(field.startswith(self.quote), unquoted).otherwise(text)
        return when(~text.isin(*self.null_markers), text) if self.null_markers else text

    def first_value(self, record: Column) -> Column:
        """Parse the first field, without splitting the rest of the record where possible."""
        if self.quote is None:
            return self.value(substring_index(record, self.separator, 1))
        return self.value(get(self.split(record), 0))

    def _field_pattern(self) -> str:
        # Possessive quantifiers keep Java's regex engine from recursing on very long fields.
        quote = re.escape(self.quote)
        separator = re.escape(self.separator)
        quoted_pattern = f"{quote}[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+{quote}"
        return f"(?:{quoted_pattern}|[^{quote}{separator}]*+)"


def read_data_lines(stage: Stage, csv: CsvFormat) -> DataFrame:
    """Read the lines after the header as ``file_name``, 1-based ``file_row_number``, ``line``."""
    return skip_header_lines(stage.numbered_lines(), csv).select(
        *LINEAGE_COLUMNS, "line"
    )


def skip_header_lines(numbered_df: DataFrame, csv: CsvFormat) -> DataFrame:
    """Drop header lines and replace ``line_no`` with a 1-based ``file_row_number``."""
    df = numbered_df.withColumn("file_row_number", col("line_no") - csv.skip_lines)
    return df.where(col("line_no") > csv.skip_lines).drop("line_no")


def split_lines(lines_df: DataFrame, csv: CsvFormat, names: Sequence[str]) -> DataFrame:
    """Parse the leading fields of ``line`` into the columns ``names`` and add ``field_count``.

    The count and all fields are null for a line with malformed quoting.
    """
    fields = col("_fields")
    values = {name: csv.value(get(fields, index)) for index, name in enumerate(names)}
    return (
        with_columns_no_pushdown(lines_df, {"_fields": csv.split(col("line"))})
        .withColumns({**values, "field_count": array_size(fields)})
        .drop("_fields")
    )


def scan_csv(stage: Stage, csv: CsvFormat, fields: Sequence[str] | int) -> DataFrame:
    """Query files in place, returning the lineage columns and the leading fields as strings.

    ``fields`` is either the column names or a column count, which generates f1, f2 and so on. It
    may specify more or fewer fields than a line has.
    """
    names = (
        [f"f{n}" for n in range(1, fields + 1)] if isinstance(fields, int) else fields
    )
    parsed_df = split_lines(read_data_lines(stage, csv), csv, names)
    return parsed_df.select(*LINEAGE_COLUMNS, *names)


def count_data_lines(lines_df: DataFrame, csv: CsvFormat) -> DataFrame:
    """Return ``file_name`` and ``row_count`` for each file with data lines, batch or streaming.

    The count does not depend on which lines are skipped, so no line numbering is needed.
    """
    return (
        lines_df.where(~is_blank(col("line")))
        .groupBy("file_name")
        .agg((count("*") - csv.skip_lines).alias("row_count"))
        .where(col("row_count") > 0)
    )
