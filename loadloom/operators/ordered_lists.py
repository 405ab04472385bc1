"""Aggregate each group's values, in a given order, into an array or a delimited string.

``concat_in_parts`` supports groups of any size. The other functions return one value per group,
which must fit in memory and within Spark's 2 GB value limit. Sorting and aggregation still run in
parallel, in chunks of a few thousand values, and the final step only concatenates the chunks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
)

from loadloom.operators.numbering import number_rows

VALUES_PER_PART = 1_000
_PIECE_BITS = 12


def collect_sorted(value: Column, order: Sequence[Column | str]) -> Column:
    """Aggregate a group of bounded size into an array, ascending by ``order`` with nulls first."""
    return sort_array(collect_list(struct(*order, value.alias("_value"))))["_value"]


def concat_in_parts(
    df: DataFrame,
    value_col: str,
    separator: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    per_part: int = VALUES_PER_PART,
) -> DataFrame:
    """Return each group's non-null values as ``part_no``, ``part_text``, ``value_count`` rows.

    Each part has at most ``per_part`` values. Concatenating the parts gives the group's full string.
    """
    numbered_df = number_rows(df.dropna(subset=value_col), order, "_position", within)
    part_no = expr(f"(_position - 1) DIV {per_part:d} + 1").alias("part_no")
    return numbered_df.groupBy(*within, part_no).agg(
        array_join(collect_sorted(col(value_col), ["_position"]), separator).alias(
            "part_text"
        ),
        count("*").alias("value_count"),
    )


def collect_in_order(
    df: DataFrame,
    value_col: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with its non-null values collected into the array ``value_col``.

    ``order`` is ascending with nulls first. A group without values gets an empty array, and
    without ``within`` the result has exactly one row.
    """
    chunks = _pieces(df, value_col, order, within)
    return chunks.groupBy(*within).agg(
        flatten(collect_sorted(col(value_col), ["_range"])).alias(value_col)
    )


def concat_in_order(
    df: DataFrame,
    value_col: str,
    separator: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Like ``collect_in_order``, but return a delimited string and its ``value_count``."""
    size = F.size(value_col)
    chunks = _pieces(df, value_col, order, within).withColumns(
        {
            "value_count": size,
            value_col: when(size > 0, array_join(value_col, separator)),
        }
    )
    return chunks.groupBy(*within).agg(
        array_join(collect_sorted(col(value_col), ["_range"]), separator).alias(
            value_col
        ),
        coalesce(F.sum("value_count"), lit(0)).alias("value_count"),
    )


def _pieces(
    df: DataFrame, value_col: str, order: Sequence[Column | str], within: Sequence[str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order, value_col
    )
    chunk_id = shiftright(monotonically_increasing_id(), _PIECE_BITS)
    chunked_df = sorted_df.withColumn("_range", chunk_id)
    values = array_compact(collect_sorted(col(value_col), order))
    return chunked_df.groupBy(*within, "_range").agg(values.alias(value_col))
