"""Incrementally maintain sales totals per department from out-of-order sale and employee edits.

The join is never recomputed. Each micro-batch updates the totals of the affected sellers and
applies the deltas to their departments. A department transfer updates one row, regardless of the
employee's number of sales. All seller state is a sum or a maximum, so arrival order is irrelevant.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from loadloom.operators.joins import is_in_keys
from loadloom.operators.projection import union_all
from loadloom.plans import roles
from loadloom.scratch import materialize
from loadloom.streaming.feed import combine_edits, split_edits
from loadloom.streaming.mirror import EDIT_POSITION_TYPE, SalesMirror
from loadloom.streaming.runner import start_stream
from loadloom.tables.totals import add_to_totals
from loadloom.tables.warehouse import Warehouse

TOTALS = "dept_totals"
_MAX_COLUMN_TYPES = {
    "posting": f"STRUCT<edit: {EDIT_POSITION_TYPE}, dept: STRING>",
    "is_listed": "BOOLEAN",
    "has_left": "BOOLEAN",
}
_SUM_COLUMN_TYPES = {
    "sale_count": "BIGINT",
    "amount_count": "BIGINT",
    "total_amount": "DECIMAL(38,2)",
}


def start_dept_totals(
    sale_edits: DataFrame,
    employee_edits: DataFrame,
    initial_sales: DataFrame,
    employees: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Apply both edit streams on top of the initial snapshots; see ``read_dept_totals``."""
    mirror = SalesMirror(warehouse, f"{TOTALS}_sales")
    sellers = warehouse.keyed_table(
        f"{TOTALS}_sellers", roles.KEY, clustered_by=roles.KEY
    )
    totals = warehouse.table(TOTALS)

    mirror.create_if_absent(initial_sales)
    initial_updates = _initial_employee_updates(employees).unionByName(
        _sale_updates(initial_sales, is_added=True)
    )
    sellers.create_if_absent(
        initial_updates.groupBy(*roles.KEY).agg(*_build_seller_aggregations()),
        trusted=True,
    )
    add_to_totals(
        totals,
        _compute_dept_contributions(sellers.read(), is_added=True),
        ["dept"],
        "first_load",
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        sale_batch, employee_batch = split_edits(batch_df)
        sale_changes = materialize(mirror.revisions(sale_batch))
        updates = [
            _employee_updates(employee_batch),
            _sale_updates(
                sale_changes.select("old.*").where("NOT is_deleted"), is_added=False
            ),
            _sale_updates(
                sale_changes.select("new.*").where("NOT is_deleted"), is_added=True
            ),
        ]
        seller_changes = materialize(
            _compute_seller_changes(sellers.read(), union_all(updates))
        )
        before, after = (
            seller_changes.select(*roles.KEY, side) for side in ("old.*", "new.*")
        )
        deltas = [
            _compute_dept_contributions(before, is_added=False),
            _compute_dept_contributions(after, is_added=True),
        ]
        add_to_totals(totals, union_all(deltas), ["dept"], label)
        sellers.merge(after, label)
        mirror.store(sale_changes, label)

    return start_stream(
        TOTALS,
        combine_edits(sale_edits, employee_edits),
        process_batch,
        warehouse,
        trigger_interval,
    )


def read_dept_totals(warehouse: Warehouse) -> DataFrame:
    """Return the sale count, distinct seller count and total amount per department with sales."""
    amount = when(col("amount_count") > 0, col("total_amount"))
    active_depts = warehouse.table(TOTALS).read().where(col("sale_count") > 0)
    return active_depts.select(
        "dept", "sale_count", "seller_count", amount.alias("total_amount")
    )


def _to_seller_updates(rows: DataFrame, **values: Column) -> DataFrame:
    """Project rows with non-null keys onto the seller schema, setting omitted columns to null."""
    column_types = {**_MAX_COLUMN_TYPES, **_SUM_COLUMN_TYPES}
    columns = [
        values.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in column_types.items()
    ]
    return rows.dropna(subset=roles.KEY).select(*roles.KEY, *columns)


def _build_seller_aggregations() -> list[Column]:
    return [F.max(name).alias(name) for name in _MAX_COLUMN_TYPES] + [
        F.sum(c).alias(c) for c in _SUM_COLUMN_TYPES
    ]


def _initial_employee_updates(employees: DataFrame) -> DataFrame:
    return _to_seller_updates(
        employees, posting=struct(lit(None), "dept"), is_listed=lit(True)
    )


def _employee_updates(edits: DataFrame) -> DataFrame:
    is_dept_change = (col("op") == "update") & (col("field_name") == "dept")
    is_delete = col("op") == "delete"
    dept_assignment = when(
        is_dept_change, struct(struct("commit_no", "edit_id"), "new_value")
    )
    return _to_seller_updates(
        edits.where(is_dept_change | is_delete),
        posting=dept_assignment,
        has_left=is_delete,
    )


def _sale_updates(sales: DataFrame, is_added: bool) -> DataFrame:
    amount = col("sale_amount")
    measures = {
        "sale_count": lit(1),
        "amount_count": amount.isNotNull().cast("int"),
        "total_amount": amount,
    }
    return _to_seller_updates(sales, **_apply_sign(measures, is_added))


def _compute_seller_changes(sellers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` state structs for each seller in ``updates``."""
    affected_sellers = sellers.where(is_in_keys(updates.select(*roles.KEY)))
    current_state = affected_sellers.withColumn(
        "old", struct(*_MAX_COLUMN_TYPES, *_SUM_COLUMN_TYPES)
    )
    return (
        current_state.unionByName(updates, allowMissingColumns=True)
        .groupBy(*roles.KEY)
        .agg(
            F.max("old").alias("old"),
            struct(*_build_seller_aggregations()).alias("new"),
        )
    )


def _compute_dept_contributions(sellers: DataFrame, is_added: bool) -> DataFrame:
    """Return each active seller's signed contribution to their department's totals."""
    active_sellers = sellers.where(
        "is_listed AND has_left IS NOT TRUE AND sale_count > 0"
    )
    deltas = _apply_sign(
        {"seller_count": lit(1), **{c: col(c) for c in _SUM_COLUMN_TYPES}}, is_added
    )
    return active_sellers.select(
        "posting.dept", *(delta.alias(name) for name, delta in deltas.items())
    )


def _apply_sign(values: dict[str, Column], is_added: bool) -> dict[str, Column]:
    return values if is_added else {name: -value for name, value in values.items()}
