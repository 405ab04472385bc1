"""Publish and consume the change data capture (CDC) feed of employee and sale edits."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from loadloom.filesystem import Location
from loadloom.scratch import materialize
from loadloom.sources.folder import file_stream_reader
from loadloom.streaming.runner import BatchHandler
from loadloom.tables.table import Table

_EDIT = "edit_id BIGINT, commit_no INT, op STRING, employee_id BIGINT"
EMPLOYEE_EDIT_SCHEMA = f"{_EDIT}, field_name STRING, new_value STRING"
SALE_EDIT_SCHEMA = f"{_EDIT}, sale_id BIGINT, sale_amount DECIMAL(10,2)"
COMBINED_SCHEMA = (
    f"{SALE_EDIT_SCHEMA}, field_name STRING, new_value STRING, edited_table STRING"
)

_EDIT_KEY = ("edited_table", "commit_no", "edit_id")
_COMMIT_LABEL_SEPARATOR = "-through_commit_"


class LateEditError(RuntimeError):
    """Raised when an edit arrives after its commit has already been processed."""


def publish(df: DataFrame, feed_path: str) -> None:
    """Atomically publish a batch of rows to a feed directory.

    The batch is written under a hidden name that Spark ignores and then renamed. This requires a
    file system with atomic directory renames.
    """
    dir_name = f"delivery-{uuid.uuid4().hex}"
    df.write.parquet(f"{feed_path}/_{dir_name}")
    Location(df.sparkSession, feed_path).rename_child(f"_{dir_name}", dir_name)


def read_feed(spark: SparkSession, feed_path: str, schema: str) -> DataFrame:
    """Stream the feed. Each trigger reads all new files, so a published batch is never split."""
    Location(spark, feed_path).create()
    return file_stream_reader(spark, schema).parquet(
        feed_path, recursiveFileLookup=True
    )


def combine_edits(sale_edits: DataFrame, employee_edits: DataFrame) -> DataFrame:
    """Union both edit logs, batch or streaming, into one DataFrame with ``COMBINED_SCHEMA``."""
    return sale_edits.withColumn("edited_table", lit("sales")).unionByName(
        employee_edits.withColumn("edited_table", lit("employees")),
        allowMissingColumns=True,
    )


def split_edits(edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined log into sale edits and employee edits."""
    source_table = col("edited_table")
    return edits.where(source_table == "sales"), edits.where(
        source_table == "employees"
    )


def compact_edits(edits: DataFrame) -> DataFrame:
    """Materialize the latest edit per commit, row, operation and field of a combined log.

    The compacted log yields the same state after every commit, so downstream steps can use it.
    """
    is_sale = col("edited_table") == "sales"
    row_key = when(is_sale, col("sale_id")).otherwise(col("employee_id"))
    latest_edit = max_by(struct(*edits.columns), struct("edit_id", "new_value"))
    grouped = edits.groupBy("edited_table", "commit_no", row_key, "op", "field_name")
    return materialize(grouped.agg(latest_edit.alias("edit")).select("edit.*"))


def enforce_commit_order(handler: BatchHandler, processed_edits: Table) -> BatchHandler:
    """Wrap a handler that requires complete commits in order.

    Processed edit IDs are recorded in ``processed_edits`` and used to drop duplicates. An unseen
    edit for an old commit raises ``LateEditError``, since all later results would be incorrect.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        min_commit, max_commit = batch_df.agg(
            F.min("commit_no"), F.max("commit_no")
        ).first()
        last_write = next(processed_edits.newest_first(), None)
        if max_commit is None or (
            last_write
            and last_write.label.startswith(batch_label + _COMMIT_LABEL_SEPARATOR)
        ):
            return
        key_columns = [name for name in batch_df.columns if name in _EDIT_KEY]
        if last_write and min_commit <= (
            last_commit := int(last_write.label.rpartition(_COMMIT_LABEL_SEPARATOR)[2])
        ):
            is_old_commit = col("commit_no").between(min_commit, last_commit)
            late_edits = batch_df.where(is_old_commit).join(
                processed_edits.read().where(is_old_commit), key_columns, "left_anti"
            )
            if late_edit := late_edits.select(*key_columns).first():
                raise LateEditError(
                    f"{late_edit} came after commit {last_commit} and was never applied"
                )
            batch_df, max_commit = batch_df.where(~is_old_commit), max(
                max_commit, last_commit
            )
        handler(batch_df, batch_label)
        processed_edits.append(
            batch_df.select(*key_columns),
            f"{batch_label}{_COMMIT_LABEL_SEPARATOR}{max_commit}",
        )

    return process_batch
