"""Change tracking for the view that joins each sale to its seller's name and department.

Deleting either a sale or its seller removes the sale from the view, and a department transfer
updates all of that employee's rows. These jobs capture, archive and reconcile such changes.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, lit, when

from loadloom.functions.columns import exact_sum
from loadloom.operators.edits import RowLog
from loadloom.operators.join_view import JoinView
from loadloom.operators.joins import HotKeys, salted_join
from loadloom.operators.lateness import find_out_of_order_edits
from loadloom.operators.periods import (
    DELETED,
    join_periods,
    totals_by_commit,
    aggregate_period_weights,
    with_final_row,
)
from loadloom.operators.profile import summarize_tables
from loadloom.operators.projection import union_all
from loadloom.plans import roles, sales
from loadloom.scratch import materialize
from loadloom.sources.datasets import read_dataset
from loadloom.tables.catalog import create_temp_view
from loadloom.tables.keyed import KeyedTable
from loadloom.tables.tracking import ViewTracker
from loadloom.tables.warehouse import Warehouse

SELLER_COLUMNS = ("last_name", "dept")
VIEW_COLUMNS = ("sale_id", "employee_id", *SELLER_COLUMNS, "sale_amount")
CHANGE_COLUMNS = (*VIEW_COLUMNS, "action", "is_update", "row_id")
CONSUME_AFTER_COMMITS = (8, 16)
_SELLER_ID_COLUMNS = ("employee_id", "final_seller")
_DELETED_SALE_BUCKETS = 10_000


def join_sellers(all_sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Build the view from any snapshot of the two tables, dropping sales with no matching seller."""
    sellers = employees.select(*roles.KEY, *SELLER_COLUMNS)
    return all_sales.join(sellers, "employee_id").select(*VIEW_COLUMNS)


@dataclass(frozen=True)
class TrackedSales:
    """The sales and employee tables, with a consumer that archives changes to their join view."""

    sales: KeyedTable
    employees: KeyedTable
    tracker: ViewTracker

    @classmethod
    def open(
        cls, warehouse: Warehouse, base_sales: DataFrame, base_employees: DataFrame
    ) -> Self:
        """Load the tables and start tracking, or resume from the existing warehouse state."""

        def build_view(sale_log: RowLog, employee_log: RowLog) -> JoinView:
            return JoinView(sale_log, employee_log.select(*SELLER_COLUMNS))

        tables = [
            sales.get_or_create_sales_table(warehouse, base_sales),
            roles.get_or_create_employee_table(warehouse, base_employees),
        ]
        return cls(
            *tables,
            ViewTracker(tables, build_view, warehouse.archive("sales_view_archive")),
        )

    def apply_edits(self, sale_edits: DataFrame, employee_edits: DataFrame) -> None:
        """Apply edits to both tables; the view's changes stay pending until consumed."""
        sales.apply_edits(self.sales, sale_edits)
        roles.apply_edits(self.employees, employee_edits)

    def reconcile(self) -> DataFrame:
        """Return row counts for the sales table, view, pending changes and archive."""
        relations = {
            "base table": self.sales.read(),
            "view": join_sellers(self.sales.read(), self.employees.read()),
            "stream": self.tracker.pending(),
            "deleted table": self.tracker.archive.read(),
        }
        counts = summarize_tables(relations, "source", count("*").alias("row_count"))
        return counts.select("row_count", "source")


def employee_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the join of the unedited tables as the temp view ``employee_sales``."""
    employees = read_dataset(spark, data_dir, "employees")
    view = join_sellers(sales.read_sales(spark, data_dir), employees)
    return create_temp_view(view, "employee_sales")


def live_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query one view for department totals as its tables are edited, replaced and truncated."""
    warehouse = Warehouse.scratch(spark)
    sales_table = sales.get_or_create_sales_table(
        warehouse, sales.read_sales(spark, data_dir)
    )
    employee_table = roles.get_or_create_employee_table(
        warehouse, read_dataset(spark, data_dir, "employees")
    )
    warehouse.create_view("live_employee_sales", ["sales", "employees"], join_sellers)
    sale_edits, employee_edits = _read_edits(spark, data_dir, lit(True))

    def query_dept_totals(snapshot_no: int) -> DataFrame:
        view = spark.table("live_employee_sales")
        return view.groupBy(lit(snapshot_no).alias("reading_no"), "dept").agg(
            count("*").alias("sale_count"),
            exact_sum(col("sale_amount"), scale=2).alias("total_amount"),
        )

    snapshots = [query_dept_totals(1)]
    sales.apply_edits(sales_table, sale_edits)
    snapshots.append(query_dept_totals(2))
    roles.apply_edits(employee_table, employee_edits)
    snapshots.append(query_dept_totals(3))
    employee_table.replace(read_dataset(spark, data_dir, "employee_snapshot"))
    snapshots.append(query_dept_totals(4))
    sales_table.truncate()
    return union_all([*snapshots, query_dept_totals(5)])


def late_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-order edits from both logs: those that arrived after a later commit."""
    edits = [
        read_dataset(spark, data_dir, name)
        .withColumns({"log_name": lit(name), "row_key": col(key)})
        .select("log_name", "edit_id", "commit_no", "received_at", "row_key")
        for name, key in (("employee_edits", "employee_id"), ("sale_edits", "sale_id"))
    ]
    return find_out_of_order_edits(union_all(edits), row=["log_name", "row_key"]).drop(
        "row_key"
    )


def sales_view_as_of(
    spark: SparkSession, data_dir: str, commit: int = sales.SNAPSHOT_COMMIT
) -> DataFrame:
    """Read the view with both tables as of ``commit``, inclusive."""
    return _build_join_view(spark, data_dir).until(commit).state().select(*VIEW_COLUMNS)


def view_pending_changes(
    spark: SparkSession, data_dir: str, position: int = sales.SNAPSHOT_COMMIT
) -> DataFrame:
    """Return the net changes since commit ``position`` without consuming them."""
    return (
        _build_join_view(spark, data_dir)
        .netted(position)
        .changes()
        .select(*CHANGE_COLUMNS)
    )


def view_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view's per-commit change feed, for consumers that replay the history."""
    return (
        _build_join_view(spark, data_dir).changes().select("commit_no", *CHANGE_COLUMNS)
    )


def archive_view_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply edits in batches of commits, archiving the pending changes after each batch."""
    tracked = _open_tracked_sales(spark, data_dir)
    batch_col = sum(
        (col("commit_no") > commit).cast("int") for commit in CONSUME_AFTER_COMMITS
    )
    for batch_no in range(len(CONSUME_AFTER_COMMITS) + 1):
        tracked.apply_edits(*_read_edits(spark, data_dir, batch_col == batch_no))
        tracked.tracker.drain()
    return tracked.tracker.archive.read().select(
        "drain_no", *CHANGE_COLUMNS, "deleted_at"
    )


def reconcile_counts(
    spark: SparkSession, data_dir: str, drained_at: int = sales.SNAPSHOT_COMMIT
) -> DataFrame:
    """Compare row counts after all edits, with changes archived once at commit ``drained_at``."""
    tracked = _open_tracked_sales(spark, data_dir)
    tracked.apply_edits(*_read_edits(spark, data_dir, col("commit_no") <= drained_at))
    tracked.tracker.drain()
    tracked.apply_edits(*_read_edits(spark, data_dir, col("commit_no") > drained_at))
    return tracked.reconcile()


def vanished_sales_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the sales dropped from the view, by original department and cause.

    The cause is 'sale_deleted' if the sale itself was deleted, and 'no_employee' otherwise.
    """
    view = JoinView(
        sales.read_sale_log(spark, data_dir),
        roles.read_employee_log(spark, data_dir, ["dept"]),
    )
    latest_edits = view.facts.outcome().select(
        "sale_id", DELETED, col("employee_id").alias("edited_seller")
    )
    final_seller = when(col(DELETED).isNull(), col("employee_id")).when(
        ~col(DELETED), col("edited_seller")
    )
    cause = when(col(DELETED), "sale_deleted").otherwise("no_employee")
    # Aggregate before joining: sales with the same original and final seller join identically.
    seller_totals = (
        view.facts.base.join(latest_edits, "sale_id", "left")
        .groupBy(
            "employee_id", final_seller.alias("final_seller"), cause.alias("cause")
        )
        .agg(
            count("*").alias("sales"),
            exact_sum(col("sale_amount"), scale=2).alias("amount"),
        )
    )
    hot_keys = view.hot_partners()
    dropped_df = _flag_existing_sellers(seller_totals, view, hot_keys).where(
        ~col("stays")
    )
    return (
        salted_join(
            dropped_df, view.dimension.base, view.on, _SELLER_ID_COLUMNS, hot_keys
        )
        .groupBy("dept", "cause")
        .agg(F.sum("sales").alias("sale_count"), F.sum("amount").alias("total_amount"))
    )


def view_counts_by_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table and view row counts after each commit, with the view's inserts and deletes."""
    view = _build_join_view(spark, data_dir)
    employee_periods = view.dimension.periods()
    # Pre-aggregating reduces even the highest-volume seller to a few hundred rows to join.
    sale_periods = materialize(aggregate_period_weights(view.facts.periods(), view.on))
    weighted_periods = {
        "employee_rows": aggregate_period_weights(employee_periods),
        "sale_rows": sale_periods,
        "view_rows": join_periods(
            sale_periods, employee_periods, view.on, spread_by=[], hot={}
        ),
    }
    return totals_by_commit(_read_commits(spark, data_dir), weighted_periods).select(
        "commit_no",
        *weighted_periods,
        col("view_rows_opened").alias("inserted_rows"),
        col("view_rows_closed").alias("deleted_rows"),
    )


def changes_has_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a consumer at each commit has pending changes, and for how many sales.

    A sale is pending if its row in the final view is not yet present, or if it is in the view now
    but not in the final view. Both are counts of validity periods, so one pass covers all commits.
    """
    view = _build_join_view(spark, data_dir)
    sale_periods = aggregate_period_weights(
        with_final_row(view.facts.periods(), sales.KEY),
        view.on,
        col("final_row.employee_id").alias("final_seller"),
        col("is_final").alias("is_final_sale"),
    )
    hot_keys = view.hot_partners()
    employee_periods = with_final_row(view.dimension.periods(), roles.KEY)
    view_periods = join_periods(
        _flag_existing_sellers(sale_periods, view, hot_keys),
        employee_periods,
        view.on,
        _SELLER_ID_COLUMNS,
        hot_keys,
    )
    will_be_dropped = ~col("stays")
    is_final_row = col("is_final_sale") & col("is_final")
    weight = when(will_be_dropped, 1).when(is_final_row, -1).otherwise(0) * col(
        "weight"
    )
    totals = totals_by_commit(
        _read_commits(spark, data_dir),
        {"balance": view_periods.withColumn("weight", weight)},
    )
    # After the last commit every row is final, so its balance is the negated view row count.
    pending_count = col("balance") - first("balance").over(
        Window.orderBy(desc("commit_no"))
    )
    return totals.select(
        "commit_no",
        (pending_count > 0).alias("has_data"),
        pending_count.alias("pending_sales"),
    )


def _flag_existing_sellers(
    sale_groups: DataFrame, view: JoinView, hot_keys: HotKeys
) -> DataFrame:
    """Add a ``stays`` flag for whether each group's ``final_seller`` exists after all edits."""
    final_sellers = view.dimension.state().select(
        col(view.on).alias("final_seller"), lit(True).alias("stays")
    )
    # Deleted sales have no final seller, which makes null a hot key as well.
    hot_keys = {**hot_keys, None: _DELETED_SALE_BUCKETS}
    flagged_df = salted_join(
        sale_groups,
        final_sellers,
        "final_seller",
        _SELLER_ID_COLUMNS,
        hot_keys,
        how="left",
    )
    return flagged_df.fillna({"stays": False})


def _build_join_view(spark: SparkSession, data_dir: str) -> JoinView:
    sellers = roles.read_employee_log(spark, data_dir, SELLER_COLUMNS)
    return JoinView(sales.read_sale_log(spark, data_dir), sellers)


def _open_tracked_sales(spark: SparkSession, data_dir: str) -> TrackedSales:
    sellers = read_dataset(spark, data_dir, "employees").select(
        *roles.KEY, *SELLER_COLUMNS
    )
    return TrackedSales.open(
        Warehouse.scratch(spark), sales.read_sales(spark, data_dir), sellers
    )


def _read_edits(
    spark: SparkSession, data_dir: str, condition: Column
) -> list[DataFrame]:
    names = ("sale_edits", "employee_edits")
    return [read_dataset(spark, data_dir, name).where(condition) for name in names]


def _read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    sale_edits, employee_edits = _read_edits(spark, data_dir, lit(True))
    return sale_edits.select("commit_no").union(employee_edits.select("commit_no"))
