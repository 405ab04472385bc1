"""Process text fragments from the first field of many CSV files, mixed with null markers.

These jobs load the fragments with their lineage, reconcile line counts and reassemble the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    current_timestamp,
    min_by,
    when,
)

from loadloom.operators.ordered_lists import (
    VALUES_PER_PART,
    concat_in_order,
    concat_in_parts,
)
from loadloom.sources.csv import LINEAGE_COLUMNS, CsvFormat, read_data_lines
from loadloom.sources.datasets import read_captured_folder
from loadloom.sources.stage import Stage, is_blank
from loadloom.tables.catalog import create_session_table
from loadloom.tables.ledger import LoadRun, load_once
from loadloom.tables.table import APPEND
from loadloom.tables.warehouse import Warehouse

FOLDER = "fragments"
# Strings that data producers use for a missing value.
NULL_MARKERS = ("NULL", "totally_empty")
FORMAT = CsvFormat(skip_lines=1, null_markers=NULL_MARKERS)


def create_first_field_table(stage: Stage, warehouse: Warehouse) -> DataFrame:
    """Create ``first_fields``, if absent, from the first field of every non-blank line.

    Headers and null markers are included.
    """
    lines = stage.lines().where(~is_blank(col("line")))
    table = warehouse.table("first_fields")
    table.create_if_absent(
        lines.select(CsvFormat().first_value(col("line")).alias("val"))
    )
    return table.read()


def load_fragments(stage: Stage, warehouse: Warehouse) -> DataFrame:
    """Append fragments from new files with their lineage and load time, then delete the nulls.

    The deleted rows remain available in the previous table version.
    """
    table = warehouse.table("fragments")

    def load(run: LoadRun) -> None:
        fragments = _read_fragments(run).select(
            col("fragment").alias("result"),
            col("file_name").alias("filename"),
            "file_row_number",
            current_timestamp().alias("loaded_at"),
        )
        table.append(fragments, run.label)

    load_once(stage, warehouse.table("fragment_files"), table, load)
    if next(table.newest_first()).mode == APPEND:
        table.delete(col("result").isNull())
    return table.read()


def whole_text(stage: Stage) -> DataFrame:
    """Concatenate all fragments in file and row order into the session table ``whole_text``.

    A single value is limited to 2 GB; ``concat_fragments_in_chunks`` has no such limit.
    """
    text = concat_in_order(
        _read_fragments(stage).dropna(), "fragment", " ", LINEAGE_COLUMNS
    )
    return create_session_table(text.toDF("col1", "fragment_count"), "whole_text")


def concat_fragments_by_file(stage: Stage) -> DataFrame:
    """Concatenate each file's fragments, returning an empty string for files with none."""
    file_texts = concat_in_order(
        _read_fragments(stage), "fragment", " ", ["file_row_number"], ["file_name"]
    )
    return (
        stage.file_names()
        .join(file_texts, "file_name", "left")
        .fillna({"fragment": "", "value_count": 0})
        .toDF("file_name", "full_text", "fragment_count")
    )


def concat_fragments_in_chunks(
    stage: Stage, fragments_per_chunk: int = VALUES_PER_PART
) -> DataFrame:
    """Concatenate any number of fragments into numbered chunks.

    Joining the chunks with spaces gives the full text.
    """
    chunks = concat_in_parts(
        _read_fragments(stage),
        "fragment",
        " ",
        LINEAGE_COLUMNS,
        per_part=fragments_per_chunk,
    )
    return chunks.withColumnRenamed("value_count", "fragment_count")


def reconcile_line_counts(stage: Stage) -> DataFrame:
    """Count the blank, header, null-valued and loaded lines in each file.

    To use a single aggregation, the header is counted as data, then subtracted from its category.
    """
    is_blank_line = is_blank(col("line"))
    has_value = FORMAT.first_value(col("line")).isNotNull()
    header_has_value = min_by(has_value, when(~is_blank_line, col("line_pos")))

    def count_data_rows(with_value: bool) -> Column:
        header_count = header_has_value.eqNullSafe(with_value).cast("bigint")
        return count_if(~is_blank_line & (has_value == with_value)) - header_count

    return (
        stage.lines()
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            count_if(is_blank_line).alias("blank_lines"),
            bool_or(~is_blank_line).cast("bigint").alias("header_lines"),
            count_data_rows(with_value=False).alias("junk_rows"),
            count_data_rows(with_value=True).alias("loaded_rows"),
        )
    )


def _read_fragments(stage: Stage) -> DataFrame:
    """Read each data line's lineage and ``fragment``, which is null for missing values."""
    return read_data_lines(stage, FORMAT).select(
        *LINEAGE_COLUMNS, FORMAT.first_value(col("line")).alias("fragment")
    )


def reassemble_text_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the text of each captured fragment file."""
    return concat_fragments_by_file(read_captured_folder(spark, data_dir, FOLDER))


def reassemble_text_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the text of all captured fragment files in chunks of 1,000 fragments."""
    return concat_fragments_in_chunks(read_captured_folder(spark, data_dir, FOLDER))


def file_texts_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble each captured file's text, of any length, in chunks of 1,000 fragments."""
    fragments = _read_fragments(read_captured_folder(spark, data_dir, FOLDER))
    return concat_in_parts(
        fragments, "fragment", " ", ["file_row_number"], within=["file_name"]
    )


def fragment_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the line counts of the captured fragment files."""
    return reconcile_line_counts(read_captured_folder(spark, data_dir, FOLDER))
