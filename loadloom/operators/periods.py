"""Model row history as validity periods, used to derive change records and point-in-time snapshots.

A period is a row version valid from ``from_commit`` (inclusive) to ``to_commit`` (exclusive). A
null start means it is in the initial snapshot; a null end means it is still current. Adjacent
periods of a key always differ, so every boundary is a real change, and two flags mark whether each
boundary is an update. Changes to a table, or to a join of tables, can therefore be derived from
individual periods without building and diffing snapshots.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    raise_error,
    struct,
    when,
)

from loadloom.functions.columns import is_true, named
from loadloom.functions.variants import to_json_object
from loadloom.operators.joins import HotKeys, salted_join

INSERT, DELETE = "INSERT", "DELETE"
COMMIT, DELETED = "_commit", "_deleted"
FROM, TO = "from_commit", "to_commit"
OPENED_BY_UPDATE = "opened_by_update"
CLOSED_BY_UPDATE = "closed_by_update"
PERIOD_COLUMNS = (FROM, TO, OPENED_BY_UPDATE, CLOSED_BY_UPDATE)


def to_periods(
    versions: DataFrame, key_cols: Sequence[str], identity_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert row versions, at most one per key and ``COMMIT``, into validity periods.

    The initial version has a null commit. A change to any of ``identity_cols`` is treated as a
    delete and an insert rather than as an update.
    """
    value_cols = [
        name for name in versions.columns if name not in (*key_cols, COMMIT, DELETED)
    ]
    key_window = Window.partitionBy(*key_cols).orderBy(COMMIT)
    image = col("_image")
    before = col("_before")
    after = col("_after")

    def has_same_identity(other: Column) -> Column:
        return reduce(
            and_,
            (other[n].eqNullSafe(image[n]) for n in identity_cols),
            other.isNotNull(),
        )

    is_duplicate_key = col(COMMIT).isNull() & before.isNotNull()
    duplicate_error = raise_error(
        concat(lit("key is not unique: "), to_json_object(*key_cols))
    )
    row_image = when(~col(DELETED), struct(*map(named, value_cols)))
    return (
        versions.select(*key_cols, COMMIT, row_image.alias("_image"))
        .withColumn("_before", lag(image).over(key_window))
        .where(
            when(is_duplicate_key, duplicate_error).otherwise(~image.eqNullSafe(before))
        )
        .withColumns(
            {"_after": lead(image).over(key_window), TO: lead(COMMIT).over(key_window)}
        )
        .where(image.isNotNull())
        .select(
            *key_cols,
            "_image.*",
            col(COMMIT).alias(FROM),
            TO,
            has_same_identity(before).alias(OPENED_BY_UPDATE),
            has_same_identity(after).alias(CLOSED_BY_UPDATE),
        )
    )


def periods_after(periods: DataFrame, commit: int) -> DataFrame:
    """Truncate the history so that the state as of ``commit`` becomes the initial snapshot."""
    unexpired = periods.where(~is_true(col(TO) <= commit))
    return unexpired.withColumn(FROM, when(col(FROM) > commit, col(FROM)))


def filter_changed_periods(periods: DataFrame) -> DataFrame:
    """Return periods with a start or end commit, excluding rows that never changed."""
    return periods.dropna("all", subset=[FROM, TO])


def join_periods(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    spread_by: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Perform a temporal inner join, returning the overlap of each matching pair of periods.

    ``join_key`` is the key of ``dimension``, so a fact matches at most one period per commit.
    See ``salted_join`` for ``spread_by`` and ``hot``.
    """
    dim_cols = {name: f"_other_{name}" for name in PERIOD_COLUMNS}
    joined = salted_join(
        facts, dimension.withColumnsRenamed(dim_cols), join_key, spread_by, hot
    )
    # greatest and least skip nulls, so a null start or end is treated as unbounded.
    start = greatest(FROM, dim_cols[FROM])
    end = least(TO, dim_cols[TO])

    def is_update_boundary(commit: Column, boundary_col: str, flag_col: str) -> Column:
        fact_continues = col(flag_col) | ~col(boundary_col).eqNullSafe(commit)
        return fact_continues & (
            col(dim_cols[flag_col]) | ~col(dim_cols[boundary_col]).eqNullSafe(commit)
        )

    overlap = {
        FROM: start,
        TO: end,
        OPENED_BY_UPDATE: is_update_boundary(start, FROM, OPENED_BY_UPDATE),
        CLOSED_BY_UPDATE: is_update_boundary(end, TO, CLOSED_BY_UPDATE),
    }
    return (
        joined.where(~is_true(start >= end))
        .withColumns(overlap)
        .drop(*dim_cols.values())
    )


def periods_to_changes(periods: DataFrame, identity_cols: Sequence[str]) -> DataFrame:
    """Emit an INSERT at each period start and a DELETE at each end; an update produces both.

    Adds ``commit_no``, ``action``, ``is_update`` and ``row_id`` (``identity_cols`` as JSON).
    """

    def build_change(commit_col: str, action: str, flag_col: str) -> Column:
        return struct(
            col(commit_col).alias("commit_no"),
            lit(action).alias("action"),
            col(flag_col).alias("is_update"),
        )

    insert = build_change(FROM, INSERT, OPENED_BY_UPDATE)
    delete = build_change(TO, DELETE, CLOSED_BY_UPDATE)
    changes = inline(array(insert, delete))
    return (
        filter_changed_periods(periods)
        .withColumn("row_id", to_json_object(*identity_cols))
        .select(
            *(named(n) for n in periods.columns if n not in PERIOD_COLUMNS),
            changes,
            "row_id",
        )
        .where(col("commit_no").isNotNull())
    )


def with_final_row(periods: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add each key's ``final_row`` (null if deleted) and flag rows equal to it as ``is_final``."""
    row = struct(
        *(named(name) for name in periods.columns if name not in PERIOD_COLUMNS)
    )
    final_row = F.max(when(col(TO).isNull(), row)).over(Window.partitionBy(*key_cols))
    return periods.withColumns(
        {"final_row": final_row, "is_final": is_true(final_row == row)}
    )


def aggregate_period_weights(
    periods: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Group by ``group_cols`` and the period columns, returning the row count as ``weight``."""
    return periods.groupBy(*group_cols, *PERIOD_COLUMNS).agg(count("*").alias("weight"))


def totals_by_commit(
    commits: DataFrame, weighted_periods: Mapping[str, DataFrame]
) -> DataFrame:
    """Sum the ``weight`` of each named set of periods at every ``commit_no`` in ``commits``.

    Column ``<name>`` totals the periods valid as of the commit; ``<name>_opened`` and
    ``<name>_closed`` total those that start and end at it. ``commits`` must include every period
    boundary. Each period contributes only at its two boundaries, so the running sum is over one
    row per commit.
    """
    weight = col("weight").cast("bigint")
    deltas = commits.select("commit_no")
    for name, periods in weighted_periods.items():
        opening = struct(
            col(FROM).alias("at"), weight.alias("up"), lit(0).alias("down")
        )
        closed_weight = when(col(TO).isNotNull(), weight)
        closing = struct(
            col(TO).alias("at"), lit(0).alias("up"), closed_weight.alias("down")
        )
        boundaries = periods.select(inline(array(opening, closing)))
        deltas = deltas.unionByName(
            boundaries.toDF("commit_no", f"{name}_opened", f"{name}_closed"),
            allowMissingColumns=True,
        )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in deltas.columns[1:]]
    running_window = Window.orderBy("commit_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = {
        n: F.sum(col(f"{n}_opened") - col(f"{n}_closed")).over(running_window)
        for n in weighted_periods
    }
    return (
        deltas.groupBy("commit_no")
        .agg(*sums)
        .withColumns(totals)
        .dropna(subset="commit_no")
    )
