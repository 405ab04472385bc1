"""Replicate the sales table from CDC edits that may be late, duplicated or out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from loadloom.functions.columns import is_true
from loadloom.operators.edits import RowLog
from loadloom.operators.periods import DELETED
from loadloom.plans import sales
from loadloom.streaming.runner import start_stream
from loadloom.tables.warehouse import Warehouse

EDIT_POSITION_TYPE = "STRUCT<commit_no: INT, edit_id: BIGINT>"


class SalesMirror:
    """A replica of the sales table that records the latest edit applied to each sale.

    Deleted sales are kept as tombstones so that an older, late-arriving edit cannot restore them.
    This avoids the need for a watermark, which would drop late edits.
    """

    def __init__(self, warehouse: Warehouse, name: str = "sales_mirror") -> None:
        self.table = warehouse.keyed_table(name, sales.KEY, clustered_by=sales.KEY)

    def create_if_absent(self, initial_sales: DataFrame) -> None:
        """Create the replica from the initial snapshot, if absent. Sale IDs must be unique."""
        initial_metadata = {
            "last_edit": lit(None).cast(EDIT_POSITION_TYPE),
            "is_deleted": lit(False),
        }
        snapshot_df = initial_sales.select(*sales.COLUMNS).withColumns(initial_metadata)
        self.table.create_if_absent(snapshot_df, trusted=True)

    def read(self) -> DataFrame:
        """Return the current sales, excluding tombstones."""
        return self.table.read().where(~col("is_deleted")).select(*sales.COLUMNS)

    def revisions(self, edits: DataFrame) -> DataFrame:
        """Return ``old`` (null if not stored) and ``new`` structs for sales with a newer edit."""
        log = RowLog.of(self.table.read(), _with_cdc_metadata(edits), sales.KEY)
        incoming_df = log.outcome().drop(DELETED)
        existing_df = log.edited_rows().base
        return (
            incoming_df.select(*sales.KEY, struct("*").alias("new"))
            .join(
                existing_df.select(*sales.KEY, struct("*").alias("old")),
                sales.KEY,
                "left",
            )
            .where(~is_true(col("old.last_edit") >= col("new.last_edit")))
            .select("old", "new")
        )

    def store(self, revisions: DataFrame, label: str) -> None:
        """Upsert the ``new`` rows from ``revisions``."""
        self.table.merge(revisions.select("new.*"), label)


def start_sales_mirror(
    edits: DataFrame,
    initial_sales: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Apply a stream of sale edits, in any order, to ``SalesMirror(warehouse)``.

    Spark's state store holds the latest edit per sale, so no batch reads the stored table.
    """
    mirror = SalesMirror(warehouse)
    mirror.create_if_absent(initial_sales)

    def upsert_batch(batch_df: DataFrame, _label: str) -> None:
        # The state store requires even replayed batches to be evaluated. The upsert is idempotent.
        mirror.table.merge(batch_df)

    latest_edits = (
        RowLog.of(mirror.table.read(), _with_cdc_metadata(edits), sales.KEY)
        .outcome()
        .drop(DELETED)
    )
    return start_stream(
        "sales_mirror",
        latest_edits,
        upsert_batch,
        warehouse,
        trigger_interval,
        output_mode="update",
    )


def _with_cdc_metadata(edits: DataFrame) -> DataFrame:
    return edits.withColumns(
        {
            "last_edit": struct("commit_no", "edit_id"),
            "is_deleted": col("op") == "delete",
        }
    )
