"""Tests for change tracking on views over stored tables. The employee data is synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from loadloom.literals import create_literal_df
from loadloom.plans import roles
from loadloom.plans.sales_view import TrackedSales
from tests.support import to_multiset, failing_write


@pytest.fixture
def employees(spark):
    rows = [(n, f"Name {n}", "Sales", "Clerk") for n in range(1, 5)]
    schema = "employee_id BIGINT, last_name STRING, dept STRING, job_title STRING"
    return create_literal_df(spark, rows, schema)


def test_only_changes_to_tracked_columns_are_pending(warehouse, employees):
    table = roles.get_or_create_employee_table(warehouse, employees)
    tracker = roles.track_roles(table, warehouse)
    employee_id = col("employee_id")
    assert not tracker.has_data()
    table.update(employee_id == 1, {"last_name": lit("Other")})
    table.update(employee_id == 2, {"dept": lit("Legal")})
    table.update(employee_id == 2, {"dept": lit("Sales")})
    assert not tracker.has_data()

    table.update(employee_id == 3, {"job_title": lit(None)})
    expected_changes = to_multiset(
        [(3, "Sales", "Clerk", "DELETE", True), (3, "Sales", None, "INSERT", True)]
    )
    assert (
        to_multiset(tracker.pending().drop("row_id"))
        == to_multiset(tracker.pending().drop("row_id"))
        == expected_changes
    )

    with failing_write("role_archive"), pytest.raises(OSError):
        tracker.drain()
    resumed_tracker = roles.track_roles(table, warehouse)
    assert resumed_tracker.has_data()
    resumed_tracker.drain()
    tracker.drain()
    assert tracker.pending().isEmpty()
    assert (
        to_multiset(tracker.archive.read().drop("drain_no", "row_id", "deleted_at"))
        == expected_changes
    )


def test_deletions_on_either_side_of_join_are_archived(spark, warehouse, employees):
    sale_rows = [
        (sale_id, employee_id, Decimal(100))
        for sale_id, employee_id in enumerate([1, 1, 2, 4], start=1)
    ]
    schema = "sale_id BIGINT, employee_id BIGINT, sale_amount DECIMAL(10,2)"
    sales_df = create_literal_df(spark, sale_rows, schema)
    tracked_sales = TrackedSales.open(warehouse, sales_df, employees)

    def get_row_counts():
        counts_by_source = {
            source: count for count, source in tracked_sales.reconcile().collect()
        }
        return [
            counts_by_source[source]
            for source in ("base table", "view", "stream", "deleted table")
        ]

    tracked_sales.sales.delete(col("sale_id") == 1)
    tracked_sales.sales.delete(col("sale_id") == 2)
    assert get_row_counts() == [2, 2, 2, 0]
    tracked_sales.tracker.drain()

    tracked_sales = TrackedSales.open(warehouse, sales_df, employees)
    tracked_sales.employees.delete(col("employee_id").isin(2, 3))
    tracked_sales.sales.upsert(sales_df.where("sale_id = 1"))
    tracked_sales.tracker.drain(only=col("action") == "DELETE")
    assert get_row_counts() == [3, 2, 0, 3]
    archive_df = tracked_sales.tracker.archive.read().select("drain_no", "sale_id")
    assert to_multiset(archive_df) == to_multiset([(1, 1), (1, 2), (2, 3)])
