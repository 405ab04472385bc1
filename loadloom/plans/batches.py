"""Load person records from quoted CSV uploads. A file with errors is never partially loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, regexp_replace, row_number
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from loadloom.operators.conform import with_patterns
from loadloom.operators.numbering import number_rows
from loadloom.plans.dumps import ID_PATTERN
from loadloom.scratch import materialize, scratch_released
from loadloom.sources.csv import (
    LINEAGE_COLUMNS,
    CsvFormat,
    read_data_lines,
    split_lines,
)
from loadloom.sources.datasets import read_captured_folder
from loadloom.sources.loading import (
    CsvLayout,
    build_file_report,
    build_load_report,
    get_loaded_rows,
    materialize_validated_lines,
)
from loadloom.sources.multiline import read_data_records
from loadloom.sources.stage import Stage
from loadloom.tables.catalog import create_temp_view
from loadloom.tables.ledger import LoadRun, load_once
from loadloom.tables.table import Table
from loadloom.tables.warehouse import Warehouse

FOLDER = "batches"
FORMAT = CsvFormat(skip_lines=1, quote='"')
# Files included in the default load.
DEFAULT_GLOB = "*1.csv"

PERSON_COLUMNS = ("id", "first_name", "last_name", "email", "gender")
FIELDS = StructType(
    [
        StructField("id", DecimalType(38, 0), nullable=False),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("email", StringType()),
        StructField("gender", StringType()),
        StructField("ip_address", StringType()),
    ]
)
LAYOUT = CsvLayout(FORMAT, with_patterns(FIELDS, id=ID_PATTERN))


def validate_files(stage: Stage) -> tuple[DataFrame, DataFrame]:
    """Validate all files and return the materialized lines and a per-file report."""
    # List files first, or one arriving mid-run would be reported as loaded without being read.
    file_names = stage.file_names()
    validated = materialize_validated_lines(
        LAYOUT.check(read_data_lines(stage, FORMAT))
    )
    return validated, build_file_report(validated, file_names)


def preview_sorted(stage: Stage, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Return the raw fields of lines with valid quoting, numbered in lexicographic id order."""
    lines = split_lines(
        read_data_lines(stage.matching_glob(glob), FORMAT), FORMAT, FIELDS.names
    )
    parsed = lines.where(col("field_count").isNotNull()).drop("line", "field_count")
    sort_keys = [col("id").asc_nulls_last(), *LINEAGE_COLUMNS]
    return number_rows(parsed, sort_keys, "position").select("position", *FIELDS.names)


def load_for_session(stage: Stage, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Load valid files into the temporary view ``batch_people``.

    The view exposes the email address as both ``email2`` and ``email`` and omits the IP address.
    """
    people = _load_valid_files(stage.matching_glob(glob)).select(
        "id", "first_name", "last_name", col("email").alias("email2"), "gender", "email"
    )
    return create_temp_view(people, "batch_people")


def load_with_report(
    stage: Stage, warehouse: Warehouse, glob: str = DEFAULT_GLOB
) -> DataFrame:
    """Append new valid files to ``batch_rows`` and return the cumulative load report."""
    report = warehouse.table("batch_report")
    table = warehouse.table("batch_rows")

    def load(run: LoadRun) -> None:
        with scratch_released():
            append_valid_files(run, report, table, run.label)

    load_once(stage.matching_glob(glob), warehouse.table("batch_files"), table, load)
    return report.read()


def append_valid_files(
    stage: Stage,
    report: Table,
    table: Table,
    label: str,
    fields: Sequence[str] = FIELDS.names,
) -> None:
    """Append each file's load status to ``report`` and the rows of valid files to ``table``."""
    validated, file_report = validate_files(stage)
    loaded_rows = get_loaded_rows(
        validated, report.rows_of([report.append(file_report, label)])
    )
    table.append(loaded_rows.select(*LINEAGE_COLUMNS, *fields), label)


def load_multiline(
    stage: Stage, warehouse: Warehouse, glob: str = DEFAULT_GLOB
) -> DataFrame:
    """Load files whose quoted fields may contain line breaks into ``batch_records``.

    As in the single-line load, a file with any error is skipped entirely.
    """
    filtered_stage = stage.matching_glob(glob)
    validated = LAYOUT.check(materialize(read_data_records(filtered_stage, FORMAT)))
    loaded_rows = get_loaded_rows(
        validated,
        materialize(build_file_report(validated, filtered_stage.file_names())),
    )
    table = warehouse.table("batch_records")
    table.replace(loaded_rows.withColumnRenamed("file_row_number", "record_number"))
    return table.read()


def load_uploads(stage: Stage, warehouse: Warehouse, label: str = "") -> DataFrame:
    """Append each upload to ``upload_rows`` atomically and return the status of each.

    All valid uploads are appended in one write, which is idempotent if a ``label`` is given.
    """
    validated, file_report = validate_files(stage)
    upload = extract_upload_name(col("file_name"))
    report = warehouse.table("upload_report")
    report.replace(build_load_report(file_report, upload.alias("upload")))
    loaded_rows = get_loaded_rows(
        validated.withColumn("upload", upload), report.read(), unit="upload"
    )
    warehouse.table("upload_rows").append(loaded_rows, label)
    return report.read().drop("rows_parsed")


def extract_upload_name(file_name: Column) -> Column:
    """Return the file name up to its last '-', or the full name if it has none."""
    return regexp_replace(file_name, r"-[^-]*\z", "")


def _load_valid_files(stage: Stage) -> DataFrame:
    validated, file_report = validate_files(stage)
    return get_loaded_rows(validated, materialize(file_report))


def batch_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load captured files matching ``DEFAULT_GLOB`` and report each file's status and errors."""
    return load_with_report(
        read_captured_folder(spark, data_dir, FOLDER), Warehouse.scratch(spark)
    )


def batch_load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the captured uploads, aborting any upload that contains an invalid line."""
    return load_uploads(
        read_captured_folder(spark, data_dir, FOLDER), Warehouse.scratch(spark)
    )


def batch_first_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten loadable rows with the lowest ids as a post-load sanity check."""
    stage = read_captured_folder(spark, data_dir, FOLDER).matching_glob(DEFAULT_GLOB)
    sort_keys = ["id", *LINEAGE_COLUMNS]
    top_rows = _load_valid_files(stage).orderBy(*sort_keys).limit(10)
    return top_rows.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("position"), *PERSON_COLUMNS
    )
