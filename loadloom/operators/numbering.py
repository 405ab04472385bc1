"""Compute row numbers and running sums without sorting a whole group in one task.

A plain window processes each partition in a single task. These operators split each group into
ordered blocks, process the blocks in parallel and derive offsets from one summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loadloom.scratch import materialize

BLOCK = "_block"
SEQUENCE = "_sequence"


def block_key(within: Sequence[str], index: Column) -> Column:
    """Build a block's key as a struct, so that null group keys compare equal in a join."""
    return struct(*within, index.alias("_index"))


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based bigint row number as ``output_col``, ordered by ``order`` within each group.

    Rows that tie in ``order`` go to the same task, so it should end with a tiebreaker column.
    """
    sort_cols = [*within, *order]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Range boundaries are sampled, so materialize to give both passes the same partitioning.
    blocks = materialize(
        sorted_df.withColumns(
            {
                BLOCK: block_key(within, spark_partition_id()),
                SEQUENCE: monotonically_increasing_id(),
            }
        )
    )
    return number_blocks(blocks, output_col, within)


def number_blocks(
    blocks: DataFrame, output_col: str, within: Sequence[str]
) -> DataFrame:
    """Number each group's rows from 1, given a ``SEQUENCE`` with no gaps within a ``BLOCK``.

    No sort is needed: each block is shifted by a constant offset. The rows are not shuffled either
    if the offsets are small enough to broadcast. ``blocks`` is read twice; if the two reads differ,
    the query fails rather than assign a wrong row number.
    """
    sizes = blocks.groupBy(BLOCK).agg(
        F.min(SEQUENCE).alias("_first"), count("*").alias("_size")
    )
    rows_before = coalesce(
        F.sum("_size").over(_preceding_blocks_window(within)), lit(0)
    )
    offsets = sizes.withColumn("_rows_before", rows_before)
    # Without groups there is one block per partition, so broadcast; otherwise the planner checks the size.
    offsets = materialize(offsets) if within else broadcast(offsets)
    position = col(SEQUENCE) - col("_first") + 1
    row_number = when(position.between(1, col("_size")), col("_rows_before") + position)
    error = raise_error("the input was split differently when it was counted")
    return (
        blocks.join(offsets, BLOCK, "left")
        .withColumn(output_col, row_number.otherwise(error))
        .drop(SEQUENCE, *offsets.columns)
    )


def running_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    within: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add a running sum column, including the current row, for each entry in ``sums``.

    The values must not be null. ``block`` must be non-decreasing in ``order``, and should split
    even the largest group into blocks small enough for one task to sort.
    """
    blocks = df.withColumn(BLOCK, block_key(within, block))
    totals = blocks.groupBy(BLOCK).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    preceding_window = _preceding_blocks_window(within)
    offsets = struct(
        *(coalesce(F.sum(n).over(preceding_window), lit(0)).alias(n) for n in sums)
    )
    # A leading numeric hash lets the sort compare prefixes rather than whole structs.
    key = ["_block_hash", BLOCK]
    block_hash = xxhash64(BLOCK).alias("_block_hash")
    running_window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = struct(
        *(F.sum(value).over(running_window).alias(name) for name, value in sums.items())
    )
    return (
        blocks.select("*", block_hash)
        .withColumn("_local", local_sums)
        .join(totals.select(block_hash, BLOCK, offsets.alias("_carried")), key, "left")
        .withColumns(
            {name: col("_carried")[name] + col("_local")[name] for name in sums}
        )
        .drop(*key, "_local", "_carried")
    )


def _preceding_blocks_window(within: Sequence[str]) -> WindowSpec:
    group_window = Window.partitionBy(*(col(BLOCK)[name] for name in within))
    return group_window.orderBy(col(BLOCK)["_index"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
