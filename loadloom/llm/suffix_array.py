"""Build a generalized suffix array and longest common prefix (LCP) array for numeric sequences.

Sequences are rows of ``place``, ``last`` and ``symbol``. Positions (``place``) are unique,
non-negative and contiguous up to ``last``, the final position of their sequence. Ranks are computed
by prefix doubling (Manber and Myers, 1993), and LCPs from the irreducible LCP values (Kärkkäinen,
Manzini and Puglisi, 2009). Equal prefixes are aggregated before ranking to avoid skew, so a symbol
that occupies a third of all positions is never sorted in a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from loadloom.llm.corpus import get_shuffle_partitions
from loadloom.operators.numbering import running_sums
from loadloom.scratch import materialize, materialized

_BLOCKS_PER_PARTITION = 4


@materialized
def suffix_array(sequences: DataFrame) -> DataFrame:
    """Return each suffix's ``place``, zero-based ``rank`` and ``lcp`` with the previous rank.

    A suffix stops at the end of its sequence and sorts before any longer suffix it is a prefix of.
    Ties between equal suffixes are broken by position.
    """
    suffixes = materialize(_rank_suffixes(sequences))
    return _with_lcp(suffixes).select("place", "rank", "lcp")


def _rank_suffixes(sequences: DataFrame) -> DataFrame:
    """Rank suffixes by their first 1, 2, 4, ... symbols until all ranks are unique.

    A rank is the number of suffixes known to be smaller, so a sequence can leave the loop once all
    its ranks are unique. ``parted_at`` is the prefix width at which a suffix's rank last changed.
    Its LCP with the preceding suffix is at least that width and less than twice that width.
    """
    num_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(sequences)
    stats_df = sequences.agg(
        F.count("*"), F.max("last"), F.min("symbol"), F.max("symbol")
    )
    count, max_position, min_symbol, max_symbol = (
        value or 0 for value in stats_df.first()
    )
    sequence_window = Window.partitionBy("last").orderBy("place")
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    terminator = col("last") - max_position - 1
    key = col("key")
    rank_block = floor(
        key / when(key < 0, max_position + 1).otherwise(count) * num_blocks
    )
    symbol_block = floor(
        (key - float(min_symbol)) / float(max_symbol - min_symbol + 1) * num_blocks
    )

    initial_columns = {
        "rank": lit(0).cast("long"),
        "parted_at": lit(0),
        "key": col("symbol"),
    }
    tied_df = sequences.withColumns(initial_columns)
    block = symbol_block
    resolved_dfs, width = [], 0
    while True:
        refined_df = _refine_ranks(tied_df, block, width)
        block, width = rank_block, max(1, 2 * width)
        next_round_columns = {
            "key": coalesce(lead("rank", width).over(sequence_window), terminator),
            "tied": F.max("tied").over(unbounded_window),
        }
        ranked_df = materialize(refined_df.withColumns(next_round_columns))
        resolved_dfs.append(ranked_df.where(~col("tied")).drop("key", "tied"))
        tied_df = ranked_df.where("tied").drop("tied")
        if tied_df.isEmpty():
            prev_symbol = lag("symbol").over(sequence_window)
            return reduce(DataFrame.union, resolved_dfs).withColumn(
                "symbol_before", prev_symbol
            )


def _refine_ranks(suffixes: DataFrame, block: Column, width: int) -> DataFrame:
    """Break rank ties by ``key`` and flag the suffixes that are still ``tied``."""
    groups = suffixes.groupBy("rank", "key").agg(F.count("*").alias("size"))
    groups = running_sums(groups, {"up_to": col("size")}, ["rank"], ["key"], block)
    rank_offset = col("up_to") - col("size")
    return suffixes.join(groups, ["rank", "key"]).select(
        "place",
        "last",
        "symbol",
        (col("rank") + rank_offset).alias("rank"),
        when(rank_offset > 0, width).otherwise(col("parted_at")).alias("parted_at"),
        (col("size") > 1).alias("tied"),
    )


def _with_lcp(suffixes: DataFrame) -> DataFrame:
    """Add ``lcp``, comparing only rank-adjacent suffixes whose preceding symbols differ.

    If the preceding symbols match, the LCP is reducible: it is one less than at the previous
    position. The remaining comparisons total O(n log n), however repetitive the sequences are.
    """
    position = col("place")
    predecessor = col("other")
    min_lcp = col("parted_at")
    predecessors_df = suffixes.select(
        (col("rank") + 1).alias("rank"),
        struct(position, "last", "symbol_before").alias("other"),
    )
    min_length = (
        least(col("last") - position, predecessor["last"] - predecessor["place"]) + 1
    )
    is_reducible = coalesce(
        col("symbol_before") == predecessor["symbol_before"], lit(False)
    )
    max_lcp = when(~is_reducible, greatest(least(2 * min_lcp - 1, min_length), lit(0)))
    pairs_df = suffixes.join(predecessors_df, "rank", "left").withColumn(
        "at_most", max_lcp
    )

    offsets_to_check = when(
        col("at_most") > min_lcp, sequence(min_lcp, col("at_most") - 1)
    )
    offset = col("offset")
    symbols_df = suffixes.select(position, "symbol")
    mismatches_df = (
        pairs_df.select(
            position, predecessor, explode(offsets_to_check).alias("offset")
        )
        .withColumns(
            {"here": position + offset, "there": predecessor["place"] + offset}
        )
        .join(symbols_df.toDF("here", "ours"), "here")
        .join(symbols_df.toDF("there", "theirs"), "there")
        .where(col("ours") != col("theirs"))
        .groupBy(position)
        .agg(F.min(offset).alias("mismatch"))
    )
    prefix_end = last(position + least("mismatch", "at_most"), ignorenulls=True)
    lcp = prefix_end.over(Window.partitionBy("last").orderBy(position)) - position
    return pairs_df.join(mismatches_df, "place", "left").withColumn("lcp", lcp)
