"""Small corpora for the tests. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadloom.literals import create_literal_df
from tests.support import get_fixture_dir

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "_found",
    "_LISTED",
    "_block",
    "_range",
    "_plan",
    "_untouched",
    "count",
    "a.b",
)
# Null and blank texts, a null id, a duplicate id and a duplicate row.
EDGE_CASE_DOCS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (None, "no id"),
    (-4, "one id"),
    (-4, "two texts"),
    (-5, "\ufeffÄ \U0001f600 twice"),
    (-5, "\ufeffÄ \U0001f600 twice"),
    (2**63 - 1, "largest"),
    (-(2**63), "smallest"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of id, text and ``extra_schema`` columns, plus ``CONFLICTING_COLUMNS``."""
    docs_df = create_literal_df(
        spark, rows, f"doc_id BIGINT, text STRING{extra_schema}"
    )
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def preserves_other_columns(rows: Iterable) -> bool:
    """Return whether ``CONFLICTING_COLUMNS`` are unchanged in every collected row."""
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 5_000
) -> list[str]:
    """Generate ``length`` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def read_fixture_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a shared fixture table as row tuples."""
    arrow_table = pq.read_table(
        f"{get_fixture_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
