"""Sales table maintenance: merging edits, deleting, restoring, copying and numbering rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from loadloom.functions.columns import exact_sum
from loadloom.operators.edits import RowLog
from loadloom.operators.numbering import number_rows
from loadloom.operators.profile import summarize_tables
from loadloom.sources.datasets import read_dataset
from loadloom.tables.catalog import Database, create_session_table
from loadloom.tables.keyed import KeyedTable
from loadloom.tables.warehouse import Warehouse

KEY = ["sale_id"]
COLUMNS = ("sale_id", "employee_id", "sale_amount")
SNAPSHOT_COMMIT = 12
IMPORT_COLUMNS = """
    sale_id BIGINT, employee_id BIGINT, sale_amount DECIMAL(38,0),
    origin STRING DEFAULT 'import', added_at TIMESTAMP_NTZ DEFAULT localtimestamp()
"""


def get_or_create_sales_table(
    warehouse: Warehouse, initial_df: DataFrame
) -> KeyedTable:
    """Return the ``sales`` table, creating it if absent from ``initial_df`` (IDs must be unique)."""
    table = warehouse.keyed_table("sales", KEY)
    table.create_if_absent(initial_df, trusted=True)
    return table


def apply_edits(sales: KeyedTable, edits: DataFrame, label: str = "") -> int:
    """Merge the latest edit per sale as a single new version, without scanning the table."""
    return sales.merge(RowLog.of(sales.read(), edits, KEY).outcome(), label)


def import_sales(database: Database, *batches: DataFrame) -> DataFrame:
    """Append batches with any subset of the ``imported_sales`` columns and return that table.

    Amounts are rounded to whole numbers. An omitted ``origin`` or ``added_at`` gets its default,
    while explicit nulls are preserved.
    """
    database.create_table("imported_sales", IMPORT_COLUMNS)
    for batch in batches:
        database.insert("imported_sales", batch)
    return database.read("imported_sales")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the base sales data, before any edits."""
    return read_dataset(spark, data_dir, "staff_sales").select(*COLUMNS)


def read_sale_log(spark: SparkSession, data_dir: str) -> RowLog:
    """Read the base sales data and its edit log as a ``RowLog``."""
    return RowLog.of(
        read_sales(spark, data_dir), read_dataset(spark, data_dir, "sale_edits"), KEY
    )


def merge_sale_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edit log into the sales table, recording the last commit to modify each sale."""
    base_df = read_sales(spark, data_dir).withColumn(
        "last_commit_no", lit(None).cast("int")
    )
    sales = get_or_create_sales_table(Warehouse.scratch(spark), base_df)
    edits = read_dataset(spark, data_dir, "sale_edits")
    apply_edits(sales, edits.withColumn("last_commit_no", col("commit_no")))
    return sales.read()


def delete_worthless_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete sales with non-positive amounts as tracked changes. Null amounts are kept."""
    sales = get_or_create_sales_table(
        Warehouse.scratch(spark), read_sales(spark, data_dir)
    )
    sales.delete(col("sale_amount") <= 0)
    return sales.read()


def restore_sales_changes(
    spark: SparkSession, data_dir: str, commit: int = SNAPSHOT_COMMIT
) -> DataFrame:
    """Apply all edits, restore the table as of ``commit``, and return the restore's changes."""
    sales = get_or_create_sales_table(
        Warehouse.scratch(spark), read_sales(spark, data_dir)
    )
    edits = read_dataset(spark, data_dir, "sale_edits")
    target_version = apply_edits(sales, edits.where(col("commit_no") <= commit))
    pre_restore_version = apply_edits(sales, edits.where(col("commit_no") > commit))
    sales.restore(target_version)
    return sales.changes(pre_restore_version).drop("row_id")


def stored_copies_and_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and totals of three copies and a view after editing the sales table.

    A persisted copy reflects edits only if replaced, a session copy never, and a view always.
    """
    database = Database.scratch(spark)

    def store_copies() -> None:
        database.store("kept", database.read("sales"), replace=False)
        database.store("replaced", database.read("sales"), replace=True)

    database.store("sales", read_sales(spark, data_dir), replace=False)
    store_copies()
    create_session_table(database.read("sales"), "session")
    database.create_view("view", f"SELECT * FROM {database.qualified('sales')}")

    log = RowLog.of(
        database.read("sales"), read_dataset(spark, data_dir, "sale_edits"), KEY
    )
    database.store("sales", log.state(), replace=True)
    store_copies()

    relations = {name: database.read(name) for name in ("kept", "replaced", "view")}
    return summarize_tables(
        {**relations, "session": spark.table("session")},
        "object_name",
        count("*").alias("row_count"),
        exact_sum(col("sale_amount"), scale=2).alias("total_amount"),
    )


def number_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales by descending amount, nulls first, both overall and per seller."""
    sort_keys = [col("sale_amount").desc_nulls_first(), "sale_id"]
    ranked_df = number_rows(read_sales(spark, data_dir), sort_keys, "position")
    return number_rows(
        ranked_df, ["position"], "employee_position", within=["employee_id"]
    )
