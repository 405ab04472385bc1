"""Select, rename and group by columns of wide tables without listing them all."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from loadloom.functions.columns import named, quoted


def star(
    rows: DataFrame,
    exclude: Collection[str] = (),
    rename: Mapping[str, str] | None = None,
) -> list[Column]:
    """Return a ``select`` list of all columns except ``exclude``, with ``rename`` applied in place.

    Matching is case-insensitive. Unlike ``drop`` and ``withColumnRenamed``, this raises on unknown
    names, so a typo cannot expose a column that should have been excluded.
    """
    selected_cols = _exclude_columns(rows.columns, exclude)
    _require_columns(selected_cols, rename or {})
    new_names = {old.lower(): new for old, new in (rename or {}).items()}
    return [
        (
            named(name).alias(new_names[name.lower()])
            if name.lower() in new_names
            else named(name)
        )
        for name in selected_cols
    ]


def column_at(rows: DataFrame, position: int) -> Column:
    """Return the column at a 1-based position."""
    if not 1 <= position <= len(rows.columns):
        raise ValueError(f"position {position} is outside 1 to {len(rows.columns)}")
    return named(rows.columns[position - 1])


def group_by_all(
    rows: DataFrame, exclude: Collection[str], *aggregates: Column
) -> DataFrame:
    """Group by all columns except ``exclude`` and compute the aggregates."""
    return rows.groupBy(*map(quoted, _exclude_columns(rows.columns, exclude))).agg(
        *aggregates
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda rows, other: rows.unionByName(other), dfs)


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. A one-row generator prevents that, so each value is computed once.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))


def _exclude_columns(columns: list[str], exclude: Collection[str]) -> list[str]:
    _require_columns(columns, exclude)
    excluded = {name.lower() for name in exclude}
    return [name for name in columns if name.lower() not in excluded]


def _require_columns(columns: list[str], required: Collection[str]) -> None:
    available = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise ValueError(f"no such column: {', '.join(missing)}")
