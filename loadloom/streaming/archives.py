"""Archive changes from a stream of commits. Commits must arrive complete and in order.

Each job maintains its own copy of the tracked columns, initialized from tables with unique ids. The
copy is clustered for lookups, so a small batch reads and writes little more than the rows it edits.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from loadloom.operators.edits import FieldLog, RowLog
from loadloom.operators.join_view import JoinView
from loadloom.operators.periods import DELETE
from loadloom.plans import roles, sales, sales_view
from loadloom.streaming.feed import compact_edits, enforce_commit_order, split_edits
from loadloom.streaming.runner import BatchHandler, start_stream, warn_if_slower
from loadloom.tables.warehouse import Warehouse

ROLE_CHANGES = "role_changes"
DELETED_SALES = "deleted_sales"
LIVE_DELETED_SALES = "live_deleted_sales"
LIVE_INTERVAL = timedelta(seconds=10)
LIVE_COMPLETION_TARGET = timedelta(minutes=1)

_ROLE_COLUMNS = """
    commit_no INT, employee_id BIGINT, dept STRING, job_title STRING,
    action STRING, is_update BOOLEAN
"""
_DELETION_COLUMNS = """
    commit_no INT, sale_id BIGINT, employee_id BIGINT, last_name STRING, dept STRING,
    sale_amount DECIMAL(10,2), action STRING, is_update BOOLEAN, row_id STRING
"""


def start_role_archive(
    edits_df: DataFrame,
    employees_df: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Append each commit's changes to employee dept and job title to ``ROLE_CHANGES``.

    ``employees_df`` is the snapshot before the first edit. Each micro-batch is written atomically,
    so the archive never contains a partial update.
    """
    archive = warehouse.table(ROLE_CHANGES).declare(_ROLE_COLUMNS)
    state_table = warehouse.keyed_table(
        f"{ROLE_CHANGES}_employees", roles.KEY, clustered_by=roles.KEY
    )
    state_table.create_if_absent(
        employees_df.select(*roles.KEY, *roles.ROLE_COLUMNS), trusted=True
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        changes_df = FieldLog.of(state_table.read(), batch_df, roles.KEY).changes()
        archive.append(changes_df.drop("row_id"), label)
        roles.apply_edits(state_table, batch_df, label)

    handler = enforce_commit_order(
        process_batch, warehouse.table(f"{ROLE_CHANGES}_seen")
    )
    return start_stream(ROLE_CHANGES, edits_df, handler, warehouse, interval)


def start_deletion_archive(
    edits_df: DataFrame,
    initial_sales_df: DataFrame,
    employees_df: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Append every row that a commit removes from the sales view to ``DELETED_SALES``.

    ``edits_df`` is a combined stream of the sales and employee edit logs. The archive does not
    depend on micro-batch boundaries, and insert-only commits still advance the stream.
    """
    handler = _build_deletion_handler(
        DELETED_SALES, initial_sales_df, employees_df, warehouse, netted=False
    )
    return start_stream(DELETED_SALES, edits_df, handler, warehouse, interval)


def start_live_deletion_archive(
    edits_df: DataFrame,
    initial_sales_df: DataFrame,
    employees_df: DataFrame,
    warehouse: Warehouse,
    interval: timedelta = LIVE_INTERVAL,
    target_duration: timedelta = LIVE_COMPLETION_TARGET,
) -> StreamingQuery:
    """Run until stopped, appending the net deletions of each trigger to ``LIVE_DELETED_SALES``.

    Pending commits are collapsed into one net change under the latest ``commit_no``, so a row
    inserted and deleted between triggers is not archived and a backlog is processed in one pass.
    A trigger that takes longer than ``target_duration`` logs a warning.
    """
    handler = _build_deletion_handler(
        LIVE_DELETED_SALES, initial_sales_df, employees_df, warehouse, netted=True
    )
    return start_stream(
        LIVE_DELETED_SALES,
        edits_df,
        warn_if_slower(handler, target_duration),
        warehouse,
        interval,
    )


def _build_deletion_handler(
    name: str,
    initial_sales_df: DataFrame,
    employees_df: DataFrame,
    warehouse: Warehouse,
    netted: bool,
) -> BatchHandler:
    archive = warehouse.archive(name).declare(_DELETION_COLUMNS)
    sellers_table = warehouse.keyed_table(
        f"{name}_employees", roles.KEY, clustered_by=roles.KEY
    )
    sellers_table.create_if_absent(
        employees_df.select(*roles.KEY, *sales_view.SELLER_COLUMNS), trusted=True
    )
    sales_table = warehouse.keyed_table(
        f"{name}_sales", sales.KEY, clustered_by=roles.KEY
    )
    sales_table.create_if_absent(initial_sales_df.select(*sales.COLUMNS), trusted=True)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        edits_df = compact_edits(batch_df)
        sale_edits_df, employee_edits_df = split_edits(edits_df)
        view = JoinView(
            RowLog.of(sales_table.read(), sale_edits_df, sales.KEY),
            FieldLog.of(sellers_table.read(), employee_edits_df, roles.KEY),
        )
        if netted:
            last_commit = edits_df.agg(F.max("commit_no")).scalar()
            changes_df = view.netted().changes().withColumn("commit_no", last_commit)
        else:
            changes_df = view.changes()
        archive.append(changes_df.where(col("action") == DELETE), label)
        sellers_table.merge(view.dimension.outcome(), label)
        sales_table.merge(view.facts.outcome(), label)

    return enforce_commit_order(process_batch, warehouse.table(f"{name}_seen"))
