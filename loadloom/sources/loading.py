"""Validate CSV lines against a declared layout and apply an error-handling policy.

A load can reject individual lines, skip each file that has an error, or abort a whole group of
files. Statuses are computed by aggregation, so a large file is validated by many tasks in parallel.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, min_by, when
from pyspark.sql.types import StringType, StructType, VarcharType

from loadloom.functions.columns import named
from loadloom.operators.conform import cast_rows
from loadloom.operators.joins import find_hot_keys, salted_join
from loadloom.scratch import materialize
from loadloom.sources.csv import LINEAGE_COLUMNS, CsvFormat, split_lines

LOADED = "LOADED"
SKIPPED = "SKIPPED"
ABORTED = "ABORTED"


@dataclass(frozen=True)
class CsvLayout:
    """A CSV format and the schema of its fields, in file order."""

    csv: CsvFormat
    fields: StructType
    exact_width: bool = True

    def check(self, lines_df: DataFrame) -> DataFrame:
        """Parse each data line into typed fields and add its first ``error``, or null if valid.

        Errors are 'quoting', 'field_count', or a field violation such as 'missing_id' or 'bad_id'.
        Only string fields can be empty; for other types an empty value is null even when quoted.
        """
        string_types = (StringType, VarcharType)
        non_string_names = [
            f.name for f in self.fields if not isinstance(f.dataType, string_types)
        ]
        parsed_df = split_lines(lines_df, self.csv, self.fields.names).withColumns(
            {name: when(named(name) != "", named(name)) for name in non_string_names}
        )
        error = when(col("field_count").isNull(), "quoting")
        if self.exact_width:
            error = error.when(col("field_count") != len(self.fields), "field_count")
        error = error.otherwise(
            concat("violation.problem", lit("_"), "violation.column_name")
        )
        columns = [*LINEAGE_COLUMNS, *map(named, self.fields.names), "line"]
        return cast_rows(parsed_df, self.fields).select(*columns, error.alias("error"))


def materialize_validated_lines(validated_df: DataFrame) -> DataFrame:
    """Materialize validated lines for reuse, keeping the raw text only for invalid lines."""
    rejected_text = when(col("error").isNotNull(), col("line"))
    return materialize(validated_df.withColumn("line", rejected_text))


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation, with their lineage columns."""
    return validated_df.where(col("error").isNull()).drop("line", "error")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lineage columns, raw text and error of each line that failed validation."""
    rejected_df = validated_df.where(col("error").isNotNull())
    return rejected_df.select(*LINEAGE_COLUMNS, "line", "error")


def build_file_report(validated_df: DataFrame, file_names_df: DataFrame) -> DataFrame:
    """Report the status, counts and first error of each file, even one without data lines."""
    error_row = when(col("error").isNotNull(), col("file_row_number"))
    # Pre-aggregate by error type so that the costlier min_by sees only a few rows per file.
    error_counts_df = validated_df.groupBy("file_name", "error").agg(
        count("*").alias("lines"),
        count("error").alias("errors"),
        F.min(error_row).alias("first"),
    )
    grouped_by_file = (
        error_counts_df.unionByName(file_names_df, allowMissingColumns=True)
        .fillna(0, ["lines", "errors"])
        .groupBy("file_name")
    )
    is_valid = F.sum("errors") == 0
    return grouped_by_file.agg(
        when(is_valid, LOADED).otherwise(SKIPPED).alias("status"),
        F.sum("lines").alias("rows_parsed"),
        when(is_valid, F.sum("lines")).otherwise(0).alias("rows_loaded"),
        F.sum("errors").alias("errors_seen"),
        F.min("first").alias("first_error_row"),
        min_by("error", "first").alias("first_error"),
    )


def build_load_report(file_report_df: DataFrame, load_key: Column) -> DataFrame:
    """Aggregate ``build_file_report`` output by load. One invalid line aborts its whole load."""
    is_valid = F.sum("errors_seen") == 0
    return file_report_df.groupBy(load_key).agg(
        when(is_valid, LOADED).otherwise(ABORTED).alias("status"),
        count("*").alias("file_count"),
        F.sum("rows_parsed").alias("rows_parsed"),
        F.sum("errors_seen").alias("bad_lines"),
        when(is_valid, F.sum("rows_parsed")).otherwise(0).alias("rows_loaded"),
    )


def get_loaded_rows(
    validated_df: DataFrame, report_df: DataFrame, unit: str = "file_name"
) -> DataFrame:
    """Return typed rows of the files, or other units, marked loaded in a materialized report."""
    rejected_df = report_df.where(col("status") != LOADED).select(unit)
    hot_keys = find_hot_keys(report_df, unit, weight=col("rows_parsed"))
    return salted_join(
        validated_df.drop("line", "error"),
        rejected_df,
        unit,
        LINEAGE_COLUMNS,
        hot_keys,
        "left_anti",
    )
