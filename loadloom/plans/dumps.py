"""Validate CSV contact dumps and load them into raw or typed tables with lineage."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    min_by,
    struct,
)
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from loadloom.functions.parsing import is_full_match, parse_decimal
from loadloom.operators.conform import with_patterns
from loadloom.operators.joins import find_hot_keys, salted_join
from loadloom.operators.projection import union_all, with_columns_no_pushdown
from loadloom.scratch import materialize, scratch_released
from loadloom.sources.csv import (
    LINEAGE_COLUMNS,
    CsvFormat,
    skip_header_lines,
    read_data_lines,
    scan_csv,
)
from loadloom.sources.datasets import read_captured_folder
from loadloom.sources.loading import (
    CsvLayout,
    get_rejected_lines,
    get_valid_rows,
    materialize_validated_lines,
)
from loadloom.sources.stage import LineTable, Stage, is_blank
from loadloom.tables.ledger import LoadRun, load_once
from loadloom.tables.warehouse import Warehouse

FOLDER = "dumps"
FORMAT = CsvFormat(skip_lines=1)
# Exports have the same fields, preceded by a title line and a header.
EXPORT_FORMAT = CsvFormat(separator=";", skip_lines=2)
# The header agreed with data producers, and the file name pattern for the typed load.
EXPECTED_HEADER = "id,first_name,last_name,catch_phrase,timestamp"
DATA_FILE_PATTERN = r".*?week3_data.*?.csv"
# The accepted id format, and the CSV format of each landing folder.
ID_PATTERN = r"-?[0-9]{1,30}([.][0-9]+)?"
FORMATS_BY_PATTERN = {"dumps/.*": FORMAT, "exports/.*": EXPORT_FORMAT}

DUMP_SCHEMA = StructType(
    [
        StructField("id", DecimalType(38, 0)),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("catch_phrase", StringType()),
        StructField("time_stamp", DateType()),
    ]
)
LAYOUT = CsvLayout(FORMAT, with_patterns(DUMP_SCHEMA, id=ID_PATTERN), exact_width=False)


def read_raw_rows(stage: Stage, csv_format: CsvFormat = FORMAT) -> DataFrame:
    """Read the five fields of each data line as strings, with file name and row number."""
    return scan_csv(stage, csv_format, DUMP_SCHEMA.names)


def load_raw(stage: Stage, warehouse: Warehouse) -> DataFrame:
    """Load every file into ``dump_raw`` as strings. No line is rejected."""
    table = warehouse.table("dump_raw")
    table.replace(read_raw_rows(stage))
    return table.read()


def load_typed(
    stage: Stage, warehouse: Warehouse, pattern: str = DATA_FILE_PATTERN
) -> DataFrame:
    """Append the new dumps whose names match a pattern; see ``append_typed``."""
    return append_typed(stage, warehouse, {pattern: FORMAT}).drop("load_run")


def append_typed(
    stage: Stage,
    warehouse: Warehouse,
    formats: Mapping[str, CsvFormat] = FORMATS_BY_PATTERN,
) -> DataFrame:
    """Append new files to ``dump_typed``, selecting each file's CSV format by name pattern.

    Rows are tagged with their ``load_run``. Invalid lines go to ``dump_quarantine``. Both writes
    are idempotent.
    """
    table = warehouse.table("dump_typed")

    def load(run: LoadRun) -> None:
        with scratch_released():
            lines_by_format = [
                replace(LAYOUT, csv=csv_format).check(
                    read_data_lines(run.matching(pattern), csv_format)
                )
                for pattern, csv_format in formats.items()
            ]
            validated = materialize_validated_lines(union_all(lines_by_format))
            warehouse.table("dump_quarantine").append(
                get_rejected_lines(validated), run.label
            )
            table.append(
                get_valid_rows(validated).withColumn("load_run", lit(run.number)),
                run.label,
            )

    filtered_stage = stage.matching("|".join(f"(?:{pattern})" for pattern in formats))
    load_once(filtered_stage, warehouse.table("dump_typed_files"), table, load)
    return table.read()


def load_new_files(stage: Stage, warehouse: Warehouse) -> None:
    """Append raw rows to ``dump_history`` from files not yet recorded in ``dump_files``."""
    ledger = warehouse.table("dump_files")
    history = warehouse.table("dump_history")
    load_once(
        stage,
        ledger,
        history,
        lambda run: history.append(read_raw_rows(run), run.label),
    )


def get_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return each file in the ledger with its load run and its row count in ``dump_history``."""
    counts = warehouse.table("dump_history").read().groupBy("file_name").count()
    return (
        warehouse.table("dump_files")
        .read()
        .join(counts, "file_name", "left")
        .select(
            "file_name", "load_run", coalesce("count", lit(0)).alias("rows_in_table")
        )
    )


def check_headers(stage: Stage) -> DataFrame:
    """Validate each file's header and count the lines whose field count differs from it."""
    line = col("line")
    field_count = length(line) - length(F.replace(line, lit(FORMAT.separator))) + 1
    field_count_stats = (
        stage.lines()
        .where(~is_blank(line))
        .groupBy("file_name", field_count.alias("width"))
        .agg(
            count("*").alias("lines"), F.min(struct("line_pos", "line")).alias("first")
        )
    )

    def get_header_value(name: str) -> Column:
        return min_by(name, "first.line_pos")

    return field_count_stats.groupBy("file_name").agg(
        get_header_value("first.line").alias("header"),
        get_header_value("width").alias("header_width"),
        is_full_match(get_header_value("first.line"), f"(?i){EXPECTED_HEADER}").alias(
            "as_expected"
        ),
        (F.sum("lines") - 1).alias("data_lines"),
        (F.sum("lines") - get_header_value("lines")).alias("ragged_lines"),
    )


def find_duplicate_ids(stage: LineTable) -> DataFrame:
    """Return duplicate ids with their line, file and distinct line counts and first occurrence."""
    id_projection = {"id": parse_decimal(FORMAT.first_value(col("line")))}
    # Most ids are unique, so find candidates with a cheap count and compare only their lines.
    lines = with_columns_no_pushdown(stage.lines(), id_projection)
    candidate_ids = materialize(
        lines.groupBy("id").count().dropna().where(col("count") > 1)
    )
    hot_keys = find_hot_keys(candidate_ids, "id", weight=col("count"))
    candidate_lines = salted_join(
        lines, candidate_ids, "id", ["file_name", "line_pos"], hot_keys, "left_semi"
    )
    first_occurrence = F.min(struct(*LINEAGE_COLUMNS))
    return (
        skip_header_lines(stage.number_among_all(candidate_lines), FORMAT)
        .groupBy("id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
            count_distinct("line").alias("variant_count"),
            first_occurrence["file_name"].alias("first_file"),
            first_occurrence["file_row_number"].alias("first_row_number"),
        )
        .where(col("line_count") > 1)
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the captured dumps for header and field count mismatches before loading."""
    return check_headers(read_captured_folder(spark, data_dir, FOLDER))


def dump_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in the captured dumps."""
    return find_duplicate_ids(read_captured_folder(spark, data_dir, FOLDER))


def dump_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the typed load and return the lines it would quarantine."""
    stage = read_captured_folder(spark, data_dir, FOLDER).matching(DATA_FILE_PATTERN)
    return get_rejected_lines(LAYOUT.check(read_data_lines(stage, FORMAT)))
