"""Jobs that apply employee edits and track role changes (department and job title) for HR."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    max_by,
    nullif,
    row_number,
    trim,
    when,
)

from loadloom.literals import create_literal_df
from loadloom.operators.edits import ORDER, FieldLog, get_editable_columns
from loadloom.operators.periods import DELETED, FROM, OPENED_BY_UPDATE, TO
from loadloom.sources.datasets import read_dataset
from loadloom.tables.keyed import KeyedTable
from loadloom.tables.tracking import ViewTracker
from loadloom.tables.warehouse import Warehouse

KEY = ["employee_id"]
ROLE_COLUMNS = ("dept", "job_title")


def get_or_create_employee_table(
    warehouse: Warehouse, initial_df: DataFrame
) -> KeyedTable:
    """Return the ``employees`` table, creating it from ``initial_df`` if it does not exist.

    Employee IDs in ``initial_df`` are assumed to be unique.
    """
    table = warehouse.keyed_table("employees", KEY)
    table.create_if_absent(initial_df, trusted=True)
    return table


def apply_edits(employees: KeyedTable, edits: DataFrame, label: str = "") -> int:
    """Merge single-column updates and deletes into the table as one new version."""
    return employees.merge(FieldLog.of(employees.read(), edits, KEY).outcome(), label)


def track_roles(employees: KeyedTable, warehouse: Warehouse) -> ViewTracker:
    """Track changes to each employee's department and job title, ignoring other columns."""
    return ViewTracker(
        [employees],
        lambda log: log.select(*ROLE_COLUMNS),
        warehouse.archive("role_archive"),
    )


def read_employee_log(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> FieldLog:
    """Read the employees and their edits, selecting only the key and ``columns`` if given."""
    employees_df = read_dataset(spark, data_dir, "employees")
    base_df = employees_df.select(*KEY, *columns) if columns else employees_df
    return FieldLog.of(base_df, read_dataset(spark, data_dir, "employee_edits"), KEY)


def apply_employee_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full edit log to the employee table. The initial version remains readable."""
    employees = get_or_create_employee_table(
        Warehouse.scratch(spark), read_dataset(spark, data_dir, "employees")
    )
    apply_edits(employees, read_dataset(spark, data_dir, "employee_edits"))
    return employees.read()


def track_role_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes to department and job title, ignoring edits to other columns."""
    warehouse = Warehouse.scratch(spark)
    employees = get_or_create_employee_table(
        warehouse, read_dataset(spark, data_dir, "employees")
    )
    tracker = track_roles(employees, warehouse)
    apply_edits(employees, read_dataset(spark, data_dir, "employee_edits"))
    return tracker.pending()


def tidy_dept_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim department names, convert empty ones to null and return the resulting role changes."""
    warehouse = Warehouse.scratch(spark)
    employees = get_or_create_employee_table(
        warehouse, read_dataset(spark, data_dir, "employees")
    )
    tracker = track_roles(employees, warehouse)
    cleaned_dept = nullif(trim("dept"), lit(""))
    employees.update(~cleaned_dept.eqNullSafe(col("dept")), {"dept": cleaned_dept})
    return tracker.pending()


def snapshot_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the employees with a full snapshot and return the inserts, updates and deletes."""
    employees = get_or_create_employee_table(
        Warehouse.scratch(spark), read_dataset(spark, data_dir, "employees")
    )
    initial_version = employees.version()
    employees.replace(read_dataset(spark, data_dir, "employee_snapshot"))
    return employees.changes(initial_version)


def employee_role_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each employee's role for point-in-time lookups."""
    periods_df = read_employee_log(spark, data_dir, ROLE_COLUMNS).periods()
    period_no = row_number().over(Window.partitionBy(*KEY).orderBy(FROM))
    return periods_df.select(
        *KEY, period_no.alias("period_no"), *ROLE_COLUMNS, FROM, TO
    )


def dept_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers and distinct employees per source and destination department."""
    previous_dept = lag("dept").over(Window.partitionBy(*KEY).orderBy(FROM))
    return (
        read_employee_log(spark, data_dir, ["dept"])
        .periods()
        .withColumn("from_dept", previous_dept)
        .where(OPENED_BY_UPDATE)
        .groupBy("from_dept", col("dept").alias("to_dept"))
        .agg(
            count("*").alias("move_count"), count_distinct(*KEY).alias("employee_count")
        )
    )


def changed_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare update counts with net value changes per column to help choose what to track.

    Includes only employees who exist in the base table and are never deleted.
    """
    log = read_employee_log(spark, data_dir)
    columns = get_editable_columns(log.base, KEY)
    updates_df = (
        log.edits.where(~col(DELETED))
        .distinct()
        .groupBy(*KEY, col("field_name").alias("column_name"))
        .agg(count("*").alias("updates"), max_by("new_value", ORDER).alias("final"))
    )
    deleted_keys_df = log.edits.where(DELETED).select(*KEY).distinct()
    original_value = coalesce(*(when(col("column_name") == c, col(c)) for c in columns))
    counts_df = (
        updates_df.join(log.base, KEY)
        .join(deleted_keys_df, KEY, "left_anti")
        .groupBy("column_name")
        .agg(
            F.sum("updates").alias("update_count"),
            count("*").alias("touched_employees"),
            count_if(~original_value.eqNullSafe(col("final"))).alias(
                "changed_employees"
            ),
        )
    )
    column_names_df = create_literal_df(
        spark, [(name,) for name in columns], "column_name STRING"
    )
    return column_names_df.join(counts_df, "column_name", "left").fillna(0)
