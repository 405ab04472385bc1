"""Load and audit CSV files as they land."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from loadloom.literals import create_literal_df
from loadloom.operators.keywords import KeywordMatcher
from loadloom.plans import batches, dumps
from loadloom.scratch import materialize
from loadloom.sources.csv import count_data_lines
from loadloom.sources.folder import Folder, ScannedFiles
from loadloom.sources.stage import Stage
from loadloom.streaming.runner import BatchHandler, start_stream
from loadloom.tables.keyed import KeyedTable
from loadloom.tables.ledger import load_once
from loadloom.tables.table import Table
from loadloom.tables.warehouse import Warehouse

LINE_SCHEMA = "file_name STRING, line STRING"
DUMP_ROWS = "streamed_dump_rows"
BATCH_ROWS = "streamed_batch_rows"
BATCH_REPORT = "streamed_batch_report"

_DUMP_COLUMNS = """
    file_name STRING, file_row_number BIGINT,
    id STRING, first_name STRING, last_name STRING, catch_phrase STRING, time_stamp STRING
"""
_BATCH_COLUMNS = """
    file_name STRING, file_row_number BIGINT,
    id DECIMAL(38,0), first_name STRING, last_name STRING, email STRING, gender STRING
"""
_AUDIT_COLUMNS = "filename STRING, number_of_rows BIGINT"


def start_dump_load(
    folder: Folder,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each dump to ``DUMP_ROWS`` exactly once, as strings, with lineage and load time."""
    table = warehouse.table(DUMP_ROWS, defaults={"loaded_at": current_timestamp()})
    table.declare(_DUMP_COLUMNS)

    def load_files(files: Stage, label: str) -> None:
        table.append(dumps.read_raw_rows(files), label)

    handler = _build_file_handler(
        folder, load_files, table, warehouse.table(f"{DUMP_ROWS}_hidden_files")
    )
    return start_stream(
        "dump_load",
        folder.stream(files_per_batch),
        handler,
        warehouse,
        trigger_interval,
    )


def start_batch_load(
    folder: Folder,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    files_per_batch: int | None = None,
    glob: str = batches.DEFAULT_GLOB,
) -> StreamingQuery:
    """Append valid files to ``BATCH_ROWS``; skip invalid ones and log them in ``BATCH_REPORT``."""
    table = warehouse.table(BATCH_ROWS).declare(_BATCH_COLUMNS)
    reports = warehouse.table(BATCH_REPORT)

    def load_files(files: Stage, label: str) -> None:
        batches.append_valid_files(files, reports, table, label, batches.PERSON_COLUMNS)

    source = folder.matching_glob(glob)
    handler = _build_file_handler(
        source, load_files, table, warehouse.table(f"{BATCH_ROWS}_hidden_files")
    )
    return start_stream(
        "batch_load",
        source.stream(files_per_batch),
        handler,
        warehouse,
        trigger_interval,
    )


def _build_file_handler(
    folder: Folder,
    load_files: Callable[[Stage, str], None],
    target: Table,
    ledger: Table,
) -> BatchHandler:
    """Build a batch handler. Spark skips hidden files, so load them now and after every batch."""

    def load_hidden_files() -> None:
        if hidden_files := folder.hidden_files():
            load_once(
                hidden_files, ledger, target, lambda run: load_files(run, run.label)
            )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        load_files(ScannedFiles(batch_df), label)
        load_hidden_files()

    load_hidden_files()
    return process_batch


def get_keyword_audit_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of matching files and row counts maintained by ``start_keyword_audit``."""
    return warehouse.keyed_table("streamed_keyword_audit", ["filename"])


def start_keyword_audit(
    lines: DataFrame,
    keywords: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the audit table from a ``LINE_SCHEMA`` stream. A file may span micro-batches.

    Spark's state store holds one count per file and emits the counts updated by each batch.
    """
    audit_table = get_keyword_audit_table(warehouse)
    matcher = KeywordMatcher(keywords)
    audit_table.create_if_absent(create_literal_df(warehouse.spark, [], _AUDIT_COLUMNS))

    def upsert_counts(counts: DataFrame, _label: str) -> None:
        # The state store requires each batch to be fully evaluated once, even on replay. No label
        # is needed because upserting the totals is idempotent.
        matched_files = matcher.matching(materialize(counts), "file_name")
        audit_table.merge(
            matched_files.select("file_name", "row_count").toDF(
                "filename", "number_of_rows"
            )
        )

    counts = count_data_lines(lines, dumps.FORMAT)
    return start_stream(
        "keyword_audit",
        counts,
        upsert_counts,
        warehouse,
        trigger_interval,
        output_mode="update",
    )
