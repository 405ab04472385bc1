"""Maintain running totals in a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.tables.table import Table


def add_to_totals(
    totals: Table, increments: DataFrame, key: Sequence[str], label: str
) -> None:
    """Add ``increments`` to the totals per ``key``, once per ``label``. Null keys are included.

    This rewrites the whole table, so use it only for aggregates much smaller than their input.
    """
    combined_df = (
        increments.unionByName(totals.read()) if totals.version() else increments
    )
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in key]
    totals.replace(combined_df.groupBy(*key).agg(*sums), label)
