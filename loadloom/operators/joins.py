"""Equi-joins for skewed keys, null keys and small key sets."""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from heapq import nlargest
from itertools import batched, chain, pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from loadloom.functions.columns import named
from loadloom.literals import create_literal_df

# Maps each hot key to the number of slices (salt buckets) its rows are split into.
HotKeys = Mapping[Hashable, int]

MIN_ROWS_PER_SLICE = 20_000
# Any key beyond this limit has less than 1/10,000 of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
# Maximum number of extra slices across all hot keys. Slice size grows with the data to stay within it.
SLICE_BUDGET = 50_000
# Maximum number of keys or key ranges pushed down to a scan as literals.
MAX_PUSHED_KEYS = 256
# Maximum number of keys collected to the driver to compute those ranges.
MAX_FETCHED_KEYS = 10_000
# Parquet skips whole pages, so a smaller gap between two keys does not justify a separate range.
_ROWS_PER_PAGE = 20_000


def find_hot_keys(rows: DataFrame, key: str, weight: Column | int = 1) -> HotKeys:
    """Find the keys with too many rows for one task, counting each row ``weight`` times."""
    counts = rows.groupBy(key).agg(F.sum(lit(weight)).alias("_rows"))
    skewed_df = counts.where(col("_rows") > MIN_ROWS_PER_SLICE)
    top_keys = skewed_df.orderBy(desc("_rows")).take(MAX_HOT_KEYS)
    slice_size = max(
        MIN_ROWS_PER_SLICE, sum(count for _, count in top_keys) / SLICE_BUDGET
    )
    return {
        value: ceil(count / slice_size)
        for value, count in top_keys
        if count > slice_size
    }


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: Sequence[str],
    hot: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join facts to a dimension, salting hot keys to spread their rows across tasks.

    Adaptive query execution cannot split a hot key when the other side is already partitioned by
    it, as after an aggregate or a window. Here the facts of a hot key are salted with a hash of
    ``spread_by``, and only that key's dimension rows are replicated, once per slice.

    ``hot`` affects only load balancing, never the result, so it can be computed from a source that
    is cheaper to read than ``facts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated dimension rows")
    salted_df, join_keys = facts, [key]
    if hot:
        schema = (
            StructType()
            .add("_hot_key", facts.schema[key].dataType)
            .add("_slices", "long")
        )
        slice_counts = broadcast(
            create_literal_df(facts.sparkSession, hot.items(), schema)
        )
        num_slices = coalesce("_slices", lit(1))
        salted_df = _with_salt(
            facts, key, slice_counts, pmod(xxhash64(*spread_by), num_slices)
        )
        dimension = _with_salt(
            dimension, key, slice_counts, explode(sequence(lit(0), num_slices - 1))
        )
        join_keys = [key, "_slice"]
    joined_df = salted_df.join(dimension, join_keys, how)
    dimension_cols = [
        name for name in joined_df.columns if name not in (*facts.columns, *join_keys)
    ]
    return joined_df.select(*map(named, [*facts.columns, *dimension_cols]))


def is_in_keys(keys: DataFrame) -> Column:
    """Build a predicate that tests whether a row matches any row of ``keys``, by column name.

    Spark pushes this filter through unions and anti joins down to the scans before rewriting it as
    a semi join, whereas an explicit semi join stays above an anti join. A filter on the key values
    is also pushed down, which does not change the result but lets Parquet skip irrelevant pages.
    """
    columns = [named(name) for name in keys.columns]
    condition = (struct(*columns) if len(columns) > 1 else columns[0]).isin(
        keys.distinct()
    )
    return condition & _build_pushdown_filter(keys.select(columns[0]))


def covering_ranges(
    keys: Iterable[int], limit: int, min_gap: int
) -> list[tuple[int, int]]:
    """Return at most ``limit`` inclusive ranges covering all keys, split at the widest gaps."""
    sorted_keys = sorted(keys)
    gaps = [gap for gap in pairwise(sorted_keys) if gap[1] - gap[0] > min_gap]
    widest_gaps = sorted(nlargest(limit - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    return list(batched(chain(sorted_keys[:1], *widest_gaps, sorted_keys[-1:]), 2))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal."""
    key = struct(*keys)
    keyed_right = right.withColumn("_key", key).drop(*keys)
    return left.withColumn("_key", key).join(keyed_right, "_key", how).drop("_key")


def _build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a predicate on literals that covers every value in the single-column ``keys``."""
    (field,), key_rows = keys.schema, keys.take(MAX_FETCHED_KEYS + 1)
    if len(key_rows) > MAX_FETCHED_KEYS:
        return lit(True)
    column = named(field.name)
    values = {value for (value,) in key_rows} - {None}
    if len(values) <= MAX_PUSHED_KEYS:
        return column.isin(list(values))
    if not isinstance(field.dataType, IntegralType):
        return lit(True)
    ranges = covering_ranges(values, MAX_PUSHED_KEYS, _ROWS_PER_PAGE)
    return _any_of([column.between(low, high) for low, high in ranges])


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree, since a long chain overflows the planner's stack."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


def _with_salt(
    rows: DataFrame, key: str, slice_counts: DataFrame, salt: Column
) -> DataFrame:
    joined_df = rows.join(slice_counts, named(key).eqNullSafe(col("_hot_key")), "left")
    return joined_df.withColumn("_slice", salt).drop(*slice_counts.columns)
