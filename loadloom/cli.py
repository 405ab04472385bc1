"""Load landed files into a warehouse, update its tables, process change feeds and run reports."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadloom.functions.registry import register_functions
from loadloom.plans import (
    batches,
    dumps,
    fragments,
    inventory,
    keywords,
    milk,
    monarchs,
    staff,
)
from loadloom.plans.reports import REPORTS
from loadloom.session import build_session
from loadloom.sources.csv import CsvFormat, scan_csv
from loadloom.sources.folder import Folder
from loadloom.sources.parquet import read_with_merged_schema
from loadloom.streaming import archives, feed, loads
from loadloom.tables.warehouse import Warehouse


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under a folder with their size and modification time."""
    return inventory.list_landing_folders(Folder(spark, folder))


def scan(
    spark: SparkSession, folder: str, fields: int, separator: str, skip: int
) -> DataFrame:
    """Preview the first fields of delimited files without loading them."""
    return scan_csv(Folder(spark, folder), CsvFormat(separator, skip), fields)


def load_fragments(warehouse: Warehouse, folder: str) -> DataFrame:
    """Append new text fragments with their lineage and delete junk rows."""
    return fragments.load_fragments(Folder(warehouse.spark, folder), warehouse)


def load_dumps(warehouse: Warehouse, folder: str) -> DataFrame:
    """Append new dump files as text, skipping files that are already loaded."""
    dumps.load_new_files(Folder(warehouse.spark, folder), warehouse)
    return dumps.get_loaded_files(warehouse)


def load_typed_dumps(warehouse: Warehouse, folder: str, pattern: str) -> DataFrame:
    """Append new matching dump files to a typed table, quarantining invalid lines."""
    return dumps.load_typed(Folder(warehouse.spark, folder), warehouse, pattern)


def load_deliveries(warehouse: Warehouse, folder: str) -> DataFrame:
    """Append new files from the dumps and exports subfolders to one typed table."""
    return dumps.append_typed(Folder(warehouse.spark, folder), warehouse)


def audit_keywords(warehouse: Warehouse, folder: str, keyword_file: str) -> DataFrame:
    """Count the rows in dump files whose names match a keyword."""
    search_keywords = keywords.read_keyword_file(Folder(warehouse.spark, keyword_file))
    return keywords.audit_files(
        Folder(warehouse.spark, folder), search_keywords, warehouse
    )


def load_batches(warehouse: Warehouse, folder: str, glob: str) -> DataFrame:
    """Append new quoted CSV files, skipping any file with an error, and report per-file status."""
    return batches.load_with_report(Folder(warehouse.spark, folder), warehouse, glob)


def load_staff(warehouse: Warehouse, deliveries: Sequence[str]) -> DataFrame:
    """Append Parquet deliveries to the staff table, matching columns by name."""
    return staff.load_by_name(
        [read_with_merged_schema(warehouse.spark, p) for p in deliveries], warehouse
    )


def load_location(warehouse: Warehouse, folder: str) -> DataFrame:
    """Append new Parquet files to a table with an inferred schema and report schema drift."""
    return staff.load_location(folder, warehouse)


def load_monarchs(warehouse: Warehouse, folder: str) -> DataFrame:
    """Ingest new JSON chronicle files and rebuild the monarchs table."""
    return monarchs.refresh(Folder(warehouse.spark, folder), warehouse)


def load_milk(warehouse: Warehouse, folder: str) -> DataFrame:
    """Create or replace the table of milking records."""
    job = milk.MilkJob(warehouse)
    job.load(milk.read_milk_files(Folder(warehouse.spark, folder)))
    return job.milkings.read()


def update_milk(
    warehouse: Warehouse, run_time: datetime | None, zone: str
) -> DataFrame:
    """Run both milk updates and show the audit log. Schedule hourly or run manually."""
    job = milk.MilkJob(warehouse)
    job.run(run_time or datetime.now(UTC), zone)
    return job.step_audit()


def stream_dumps(
    warehouse: Warehouse, folder: str, every: timedelta | None
) -> DataFrame:
    """Load dump files as they arrive."""
    loads.start_dump_load(
        Folder(warehouse.spark, folder), warehouse, every
    ).awaitTermination()
    return warehouse.table(loads.DUMP_ROWS).read()


def stream_batches(
    warehouse: Warehouse, folder: str, every: timedelta | None
) -> DataFrame:
    """Load batch files as they arrive, skipping invalid files."""
    loads.start_batch_load(
        Folder(warehouse.spark, folder), warehouse, every
    ).awaitTermination()
    return warehouse.table(loads.BATCH_ROWS).read()


def archive_deletions(
    warehouse: Warehouse,
    edit_feed: str,
    sales: str,
    employees: str,
    every: timedelta | None,
) -> DataFrame:
    """Archive every row removed from the employee and sales view as commits arrive."""
    spark = warehouse.spark
    changes_df = feed.read_feed(spark, edit_feed, feed.COMBINED_SCHEMA)
    tables = read_with_merged_schema(spark, sales), read_with_merged_schema(
        spark, employees
    )
    archives.start_deletion_archive(
        changes_df, *tables, warehouse, every
    ).awaitTermination()
    return warehouse.table(archives.DELETED_SALES).read()


def show_table(warehouse: Warehouse, table: str, version: int | None) -> DataFrame:
    """Read the latest or an earlier version of a warehouse table."""
    return warehouse.read(table, version)


def sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a Spark SQL query on the warehouse tables, with this library's functions registered."""
    register_functions(warehouse.spark)
    warehouse.publish_tables()
    return warehouse.spark.sql(query)


def report(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run the named report on a folder of Parquet datasets."""
    return REPORTS[name](spark, data_dir)


COMMANDS = (
    list_files,
    scan,
    load_fragments,
    load_dumps,
    load_typed_dumps,
    load_deliveries,
    audit_keywords,
    load_batches,
    load_staff,
    load_location,
    load_monarchs,
    load_milk,
    update_milk,
    stream_dumps,
    stream_batches,
    archive_deletions,
    show_table,
    sql,
    report,
)

# argparse options, keyed by command parameter name.
ARGUMENTS: dict[str, dict[str, Any]] = {
    "warehouse": {"help": "the folder that holds the tables"},
    "folder": {"help": "a folder of landed files, or a single file"},
    "keyword_file": {
        "help": "a CSV file with a header and a keyword in its first field"
    },
    "deliveries": {"nargs": "+", "help": "Parquet files or folders"},
    "edit_feed": {"help": "the folder to which commits are published"},
    "sales": {"help": "the sales before the first edit, in Parquet"},
    "employees": {"help": "the employees before the first edit, in Parquet"},
    "table": {"help": "the name of the table"},
    "query": {"help": "a query that calls the tables by their names"},
    "name": {
        "choices": REPORTS,
        "metavar": "name",
        "help": "the report, from the list below",
    },
    "data_dir": {"help": "the folder of datasets"},
    "fields": {"default": 5, "type": int, "help": "how many fields to show"},
    "separator": {"default": ",", "help": "the character between fields"},
    "skip": {"default": 0, "type": int, "help": "leading lines to skip in each file"},
    "pattern": {
        "default": dumps.DATA_FILE_PATTERN,
        "help": "a regular expression for file names",
    },
    "glob": {"default": batches.DEFAULT_GLOB, "help": "a glob for file names"},
    "zone": {"default": milk.TIME_ZONE, "help": "the time zone of the stamps"},
    "version": {"default": None, "type": int, "help": "a version, counted from 1"},
    "run_time": {
        "default": None,
        "type": datetime.fromisoformat,
        "help": "such as 2024-07-01T00:00Z; now if left out",
    },
    "every": {
        "default": None,
        "type": lambda seconds: timedelta(seconds=float(seconds)),
        "help": "keep running, and look for input at this interval in seconds",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows or write the full result as Parquet."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    output = arguments.pop("output")
    spark = SparkSession.getActiveSession() or build_session(
        f"loadloom {command.__name__}"
    )
    context = (
        Warehouse(spark, arguments.pop("warehouse"))
        if "warehouse" in arguments
        else spark
    )
    result = command(context, **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name in inspect.signature(command).parameters:
            if name != "spark":
                _add_argument(subparser, name)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
    return parser


def _add_argument(parser: argparse.ArgumentParser, name: str) -> None:
    options = ARGUMENTS[name]
    if name == "name":
        summaries = (
            f"  {n}: {func.__doc__.splitlines()[0]}" for n, func in REPORTS.items()
        )
        parser.epilog = "\n".join(["reports:", *summaries])
    parser.add_argument(
        f"--{name.replace('_', '-')}" if "default" in options else name, **options
    )
