"""Count the points inside intervals when both inputs are too large for a range join."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from loadloom.operators.numbering import running_sums

# Number of blocks per window partition in the running sum over a group's block totals.
BLOCKS_PER_SUPERBLOCK = 1_024


def count_points_within(
    intervals: DataFrame,
    points: DataFrame,
    within: Sequence[str],
    block_of: Callable[[Column], Column],
) -> DataFrame:
    """Return each distinct interval with its ``point_count`` within its group, bounds inclusive.

    ``intervals`` has ``start`` and ``end``, and ``points`` has ``at``; none may be null. A reversed
    interval is empty. ``block_of`` buckets a position into an integer block number, such as a
    timestamp into its hour, to partition large groups.

    Intervals are never joined to points. A running point count is computed once per block, and each
    interval takes the difference between the counts at its endpoints, so the cost is that of a
    sort. Only intervals with whole blocks between their endpoints need a cross-block offset.
    """
    at, side, other_end, block = map(col, ("at", "_side", "_other_end", "_block_no"))

    def build_endpoint(position_col: str, sign: int, other_col: str) -> Column:
        return struct(
            col(position_col).alias("at"),
            lit(sign).alias("_side"),
            col(other_col).alias("_other_end"),
        )

    # At the same position, starts (-1) sort before points (0), which sort before ends (1).
    endpoints = array(
        build_endpoint("start", -1, "end"), build_endpoint("end", 1, "start")
    )
    endpoints_df = (
        intervals.select(*within, "start", "end")
        .distinct()
        .select(*within, inline(endpoints))
    )
    point_counts = points.groupBy(*within, "at").count().withColumn("_side", lit(0))
    events = endpoints_df.unionByName(
        point_counts, allowMissingColumns=True
    ).withColumns({"count": coalesce("count", lit(0)), "_block_no": block_of(at)})
    block_span = block_of(other_end) - block
    offsets = _count_preceding_points(
        events.where((side == 0) | (F.abs(block_span) > 1)), within
    )

    # Offset rows have a null position, so they sort first in their block.
    block_window = Window.partitionBy(block, *within).orderBy(at, side)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count = F.sum("count").over(running_window)
    # Endpoints in adjacent blocks are both counted relative to the boundary between those blocks.
    cumulative_points = (
        when(block_span == 1, running_count - F.sum("count").over(full_window))
        .when(
            block_span == -1,
            F.sum(when(side == 0, col("count")).otherwise(0)).over(running_window),
        )
        .otherwise(running_count)
    )
    start = when(side < 0, at).otherwise(other_end)
    end = when(side > 0, at).otherwise(other_end)
    return (
        events.unionByName(offsets, allowMissingColumns=True)
        .withColumn("_points_so_far", cumulative_points)
        .where(side != 0)
        .groupBy(*within, start.alias("start"), end.alias("end"))
        .agg(greatest(F.sum(side * col("_points_so_far")), lit(0)).alias("point_count"))
    )


def _count_preceding_points(events: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the ``count`` of points in earlier blocks for each block that has an endpoint."""
    is_point = (col("_side") == 0).alias("_is_point")
    totals = events.groupBy(*within, "_block_no", is_point).agg(
        F.sum("count").alias("_points")
    )
    cumulative_df = running_sums(
        totals,
        {"count": col("_points")},
        within,
        order=["_block_no", "_is_point"],
        block=floor(col("_block_no") / BLOCKS_PER_SUPERBLOCK),
    )
    return cumulative_df.where(~col("_is_point")).select(*within, "_block_no", "count")
