"""Helpers shared by the tests."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from loadloom.tables.table import Table

# Without these settings, Spark broadcasts small inputs or coalesces them into one partition,
# which hides bugs.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_fixture_dir(scale: str) -> str:
    """Return the directory of the shared test tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        parquet_path = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(parquet_path)).create_view(path.stem)
    return connection


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, clock_column: str | None = None
) -> None:
    """Assert that column names, types and rows match the result of ``sql`` in DuckDB.

    If given, ``clock_column`` is excluded from the comparison and only has to be non-null.
    """
    rows = result_df.collect()
    if clock_column:
        assert all(row[clock_column] is not None for row in rows)
    columns = [column for column in result_df.dtypes if column[0] != clock_column]
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        assert columns == list(
            zip(expected.columns, map(_SPARK_TYPE_NAMES.get, types, types))
        )
        expected_rows = to_multiset(expected.fetchall())
    actual_rows = to_multiset([row[name] for name, _ in columns] for row in rows)
    missing = list((expected_rows - actual_rows).items())
    extra = list((actual_rows - expected_rows).items())
    assert not missing and not extra, f"missing {missing[:3]}, extra {extra[:3]}"


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    """Write UTF-8 files under ``output_dir`` without newline translation and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by all tasks in the session."""
    return sum_task_metric(spark, "shuffleBytesWritten")


def sum_task_metric(spark: SparkSession, metric: str) -> int:
    """Return a metric, such as 'recordsRead', summed over all tasks in the session so far."""
    sc = spark.sparkContext._jsc.sc()
    registry = (
        sc.env().metricsSystem().getSourcesByName("executor").head().metricRegistry()
    )
    return registry.counter(metric).getCount()


@contextmanager
def failing_write(
    table_name: str, times: int = 1, after_writing: bool = False
) -> Iterator[None]:
    """Inject an ``OSError`` just before or after each of the next ``times`` writes to a table."""
    original_write = Table._write
    failures = iter(range(1, times + 1))

    def flaky_write(table: Table, *args):
        if Path(table.path).name != table_name or not next(failures, 0):
            return original_write(table, *args)
        if after_writing:
            original_write(table, *args)
        raise OSError("made-up failure")

    with patch.object(Table, "_write", flaky_write):
        yield
