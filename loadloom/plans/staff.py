"""Ingestion of Parquet staff batches whose schemas vary by source system."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    from_json,
    inline,
    json_object_keys,
    lit,
    size,
    struct,
)
from pyspark.sql.types import StructType

from loadloom.filesystem import Location, escape_glob
from loadloom.functions.columns import named
from loadloom.functions.variants import to_json_object
from loadloom.literals import create_literal_df
from loadloom.operators.conform import validate_rows, align_to_schema, with_patterns
from loadloom.operators.joins import null_safe_join
from loadloom.operators.ordered_lists import collect_in_order, concat_in_parts
from loadloom.operators.projection import union_all, with_columns_no_pushdown
from loadloom.sources import parquet
from loadloom.sources.datasets import dataset_path, read_dataset
from loadloom.sources.folder import Folder
from loadloom.tables.ledger import LoadRun, load_once
from loadloom.tables.warehouse import Warehouse

SOURCE_DATASETS = ("employees", "new_hires")
INFERRED_TABLE = "staff_inferred"
EMPLOYEE_COLUMNS = """
    employee_id BIGINT, city STRING, country STRING, country_code STRING, dept STRING,
    education STRING, email STRING, first_name STRING, job_title STRING, last_name STRING,
    payroll_iban STRING, postcode STRING, street_name STRING, street_num BIGINT,
    time_zone STRING, title STRING
"""
# Accepted format for street numbers that a source system stores as strings.
NUMBER_PATTERN = r"-?[0-9]{1,18}"


def load_by_name(
    batches: Sequence[DataFrame],
    warehouse: Warehouse,
    case_sensitive: bool = False,
    label: str = "",
) -> DataFrame:
    """Append batches to the ``staff`` table, matching columns to its declared schema by name.

    Rows that fail casting go to ``staff_quarantine`` as JSON, with their batch number and
    violations. Passing a ``label`` makes the load idempotent.
    """
    schema = with_patterns(
        StructType.fromDDL(EMPLOYEE_COLUMNS), street_num=NUMBER_PATTERN
    )
    validation_results = [
        validate_rows(align_to_schema(batch, schema, case_sensitive), schema)
        for batch in batches
    ]
    rejected_dfs = [
        result.rejected.select(
            lit(batch_no).alias("delivery"),
            to_json_object(*schema.names).alias("row"),
            "violations",
        )
        for batch_no, result in enumerate(validation_results, start=1)
    ]
    warehouse.table("staff_quarantine").append(union_all(rejected_dfs), label)
    table = warehouse.table("staff")
    table.append(union_all([result.accepted for result in validation_results]), label)
    return table.read()


def load_inferred(
    batches: Sequence[DataFrame], warehouse: Warehouse, label: str = ""
) -> DataFrame:
    """Append batches to ``staff_inferred``, creating it with their inferred schema if absent.

    Later batches may add columns, and conflicting types are widened to string. Only a schema change
    triggers a full, atomic table rewrite. Passing a ``label`` makes the load idempotent.
    """
    table = warehouse.table(INFERRED_TABLE).declare(parquet.detect_schema(batches))
    existing_df = table.read()
    incoming_df = parquet.union_by_name([existing_df.limit(0), *batches])
    if incoming_df.dtypes == existing_df.dtypes:
        table.append(incoming_df, label)
    else:
        table.replace(parquet.union_by_name([existing_df, *batches]), label)
    return table.read()


def load_new_files(location: str, warehouse: Warehouse) -> DataFrame:
    """Incrementally load unprocessed Parquet files from ``location`` using ``load_inferred``."""
    spark = warehouse.spark
    table = warehouse.table(INFERRED_TABLE)
    folder = unquote(Location(spark, location).folder_uri())

    def load_files(run: LoadRun) -> None:
        if paths := [
            escape_glob(folder + name) for (name,) in run.file_names().collect()
        ]:
            load_inferred(
                parquet.read_files_by_schema(spark, *paths), warehouse, run.label
            )

    files = Folder(spark, location).matching(parquet.DATA_FILE_PATTERN)
    load_once(files, warehouse.table(f"{INFERRED_TABLE}_files"), table, load_files)
    return table.read()


def load_location(location: str, warehouse: Warehouse) -> DataFrame:
    """Load new Parquet files from ``location`` and report schema drift across all its files.

    Returns one row per column and source type, with row and null counts from the matching files,
    plus the column's type and null count in the target table.
    """
    source_dfs = parquet.read_files_by_schema(warehouse.spark, escape_glob(location))
    source_stats = union_all([_compute_column_stats(df) for df in source_dfs])
    source_stats = source_stats.groupBy(
        "column_name", col("type").alias("found_type")
    ).agg(F.sum("rows").alias("source_rows"), F.sum("nulls").alias("source_nulls"))
    table_stats = _compute_column_stats(load_new_files(location, warehouse)).drop(
        "rows"
    )
    return source_stats.join(
        table_stats.toDF("column_name", "table_type", "table_nulls"), "column_name"
    )


def _compute_column_stats(df: DataFrame) -> DataFrame:
    stat_exprs = [
        struct(
            lit(name.lower()), lit(dtype), count("*"), count_if(named(name).isNull())
        )
        for name, dtype in df.dtypes
    ]
    stats_df = df.agg(array(*stat_exprs).alias("figures"))
    return stats_df.select(
        inline("figures").alias("column_name", "type", "rows", "nulls")
    )


def collect_titles_by_dept(employees: DataFrame) -> DataFrame:
    """Return each department's ``employee_count`` and sorted array of distinct ``job_titles``."""
    role_counts = employees.groupBy("dept", "job_title").count()
    headcounts = role_counts.groupBy("dept").agg(F.sum("count").alias("employee_count"))
    titles = collect_in_order(
        role_counts, "job_title", order=["job_title"], within=["dept"]
    )
    return null_safe_join(
        headcounts, titles.withColumnRenamed("job_title", "job_titles"), ["dept"]
    )


def _read_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        parquet.read_with_merged_schema(spark, dataset_path(data_dir, name))
        for name in SOURCE_DATASETS
    ]


def employee_load_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both staff sources into a table with the declared employee schema."""
    return load_by_name(_read_sources(spark, data_dir), Warehouse.scratch(spark))


def employee_load_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both staff sources into a table whose schema is inferred from the files."""
    return load_inferred(_read_sources(spark, data_dir), Warehouse.scratch(spark))


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the staff sources, reading only the Parquet footers."""
    columns = parquet.detect_columns(_read_sources(spark, data_dir))
    return create_literal_df(
        spark,
        [
            (
                column.name,
                column.data_type.simpleString(),
                column.source_count,
                position,
            )
            for position, column in enumerate(columns, start=1)
        ],
        "column_name STRING, data_type STRING, source_count INT, position INT",
    )


def parquet_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each employee record as a JSON object, without declaring the full schema."""
    parsed_fields = from_json("record", "employee_id BIGINT, dept STRING")
    records = parquet.read_json_records(spark, dataset_path(data_dir, "employees"))
    return with_columns_no_pushdown(records, {"wanted": parsed_fields}).select(
        "wanted.employee_id",
        "record",
        size(json_object_keys("record")).alias("field_count"),
        "wanted.dept",
    )


def dept_title_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's distinct job titles as a pipe-delimited string."""
    return collect_titles_by_dept(read_dataset(spark, data_dir, "employees")).select(
        "dept",
        "employee_count",
        size("job_titles").alias("title_count"),
        array_join("job_titles", "|").alias("job_titles"),
    )


def dept_titles_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct job titles per department in pipe-delimited chunks of up to 1,000."""
    roles = (
        read_dataset(spark, data_dir, "employees")
        .select("dept", "job_title")
        .distinct()
    )
    return concat_in_parts(roles, "job_title", "|", ["job_title"], within=["dept"])


def delivery_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key conflicts from inserting new hires, employees, then new hires again."""
    table = Warehouse.scratch(spark).keyed_table("roles", ["employee_id"])
    conflicts = []
    for load_no, name in enumerate(("new_hires", "employees", "new_hires"), start=1):
        batch = read_dataset(spark, data_dir, name).select(
            "employee_id", "dept", "job_title"
        )
        conflicts.append(table.insert(batch).select(lit(load_no).alias("load_no"), "*"))
    return union_all(conflicts)


def union_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct country, department and job title combinations across both sources."""
    roles = [
        df.select("country", "dept", "job_title")
        for df in _read_sources(spark, data_dir)
    ]
    return union_all(roles).distinct()
