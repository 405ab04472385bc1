"""Mix sources according to target weights, with exact word counts.

Each document is hashed to a pseudorandom sort key. Each source is range-partitioned on that key,
and the ranges are sorted independently and offset by the word count of the preceding ranges. This
prefix sum gives each document's word offset within its source, which determines its contribution
to the final partial epoch. Even a heavily skewed source is distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    least,
    lit,
    regexp_substr,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from loadloom.llm.corpus import get_shuffle_partitions, unique_column_name, word_count
from loadloom.operators.numbering import number_rows
from loadloom.scratch import materialize, materialized

_RANGES_PER_PARTITION = 4


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources = docs.select("source").distinct()
    numbered = number_rows(sources, [col("source").asc_nulls_last()], "number")
    index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", lit([float(w) for w in weights])[index].alias("weight")
    )


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add a ``size`` column with the word count, or 0 for null text."""
    return docs.withColumn("size", word_count(col("text")))


def with_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to a materialized DataFrame with ``source_size`` and ``weight`` columns.

    A budget of ``share`` times the total size is allocated by weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed until no source exceeds its
    cap. If every source is capped, the remaining budget is unused.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    quota, prev_count = lit(0.0), None
    while True:
        is_active = (weight > 0) & (quota < cap)
        total, used, active_weight, active_count = sources.agg(
            F.sum("source_size"),
            F.sum(when(~is_active, least(quota, cap))),
            F.sum(when(is_active, weight)),
            count_if(is_active),
        ).first()
        if active_count == 0 or (prev_count is not None and active_count >= prev_count):
            return sources.withColumn("target", least(quota, cap))
        quota = weight * (share * total - (used or 0)) / active_weight
        prev_count = active_count


def allocate_budget(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows of ``doc_id``, ``source`` and ``size``.

    ``taken`` is the amount sampled from the document across all epochs. It sums to the rounded
    target for each source, so at most one document per source is truncated. Sizes may use any unit,
    and a null size counts as 0. ``weights`` has ``source`` and ``weight`` columns. Null is treated
    as its own source, weights of duplicate sources are summed, and a source without a positive
    weight is not sampled.

    The result depends only on the input rows and ``seed``. Duplicate rows are all counted. Among
    rows with the same id, source and size, the choice of which to truncate is arbitrary.
    """
    size = coalesce(col("size").cast("long"), lit(0))
    sort_key = xxhash64(lit(seed), "doc_id", size)
    range_bits = (_RANGES_PER_PARTITION * get_shuffle_partitions(docs)).bit_length()
    key_range = struct(shiftright(sort_key, 64 - range_bits).alias("index"), "source")
    totals = docs.groupBy(key_range.alias("range")).agg(F.sum(size).alias("size"))

    range_col, plan_col, offset_col = (
        unique_column_name(docs, name) for name in ("_range", "_plan", "_ahead")
    )
    plans = _plan_range_budgets(totals, weights, share, max_epochs)
    plans = plans.select(col("range").alias(range_col), struct("*").alias(plan_col))
    running_window = Window.partitionBy(range_col).orderBy(sort_key, "doc_id", size)
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining = col(plan_col)["last_epoch"] - col(plan_col)["ahead"] - col(offset_col)
    sampled_size = col(plan_col)["epochs"] * size + greatest(
        lit(0), least(size, remaining)
    )
    return (
        docs.withColumn(range_col, key_range)
        .withColumn(offset_col, F.sum(size).over(running_window) - size)
        .join(plans, range_col)
        .withColumns({name: col(plan_col)[name] for name in ("source_size", "target")})
        .withColumn("taken", sampled_size)
        .drop(range_col, plan_col, offset_col)
    )


def build_mixed_corpus(allocations: DataFrame) -> DataFrame:
    """Expand word allocations into one row per document and 1-based ``epoch``.

    ``taken`` becomes the row's word count, and partially sampled text is truncated after that many
    words. Documents with no allocation, including those without words, are dropped.
    """
    epochs = sequence(lit(1), expr("(taken + size - 1) div size"))
    epoch_size = least("size", col("taken") - (col("epoch") - 1) * col("size"))
    prefix = _first_words(col("text"), col("taken"))
    return (
        allocations.withColumn("epoch", explode(when(col("taken") > 0, epochs)))
        .withColumn("taken", epoch_size)
        .withColumn(
            "text", when(col("taken") < col("size"), prefix).otherwise(col("text"))
        )
    )


@materialized
def _plan_range_budgets(
    totals: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each key range's offset and its source's full epochs and partial-epoch budget."""
    ranges = materialize(totals).withColumn("source", struct("range.source"))
    weights = weights.groupBy(struct("source").alias("source")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = (
        ranges.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    budget = least(
        F.round("target").cast("long"), floor(col("source_size") * max_epochs)
    )
    targets = with_source_targets(materialize(sources), share, max_epochs).withColumn(
        "budget", budget
    )
    running_total = F.sum("size").over(
        Window.partitionBy("source").orderBy("range.index")
    )
    return ranges.join(targets, "source").select(
        "range",
        "source_size",
        "target",
        (running_total - col("size")).alias("ahead"),
        expr("budget div greatest(source_size, 1)").alias("epochs"),
        expr("budget % greatest(source_size, 1)").alias("last_epoch"),
    )


def _first_words(text: Column, count: Column) -> Column:
    return regexp_substr(text, format_string(r"^(?:\s*+\S++){%d}+", count))
