"""Detect and drop training documents that overlap with a benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from loadloom.llm.corpus import filter_documents
from loadloom.llm.positional_index import (
    build_index,
    find_phrases,
    get_indexed_documents,
)
from loadloom.scratch import materialize, materialized

WINDOW_WORDS = 10


@materialized
def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Index the documents and return the ``measure_contamination`` result for every row."""
    return measure_contamination(
        materialize(build_index(docs)), benchmark, window, slop
    )


def measure_contamination(
    index_df: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc``, ``n_words``, ``n_hit`` and sorted ``item_ids`` for each indexed row.

    ``index_df`` should be materialized. A word is a hit if it falls within a match of an n-gram
    (``window`` words) from any ``benchmark`` item; see ``find_phrases``. Null text has no words.
    Duplicate items count once. Items with a null id produce hits but are omitted from ``item_ids``.
    """
    matches_df = find_phrases(index_df, benchmark, window, slop).distinct()
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = col("end") - greatest("start", F.max("end").over(preceding_window))
    hits_df = (
        matches_df.withColumn("fresh", greatest(new_hit_count, lit(0)))
        .groupBy("doc")
        .agg(F.sum("fresh").alias("n_hit"), collect_set("item_id").alias("item_ids"))
    )
    return (
        get_indexed_documents(index_df)
        .join(hits_df, "doc", "left")
        .fillna(0, "n_hit")
        .withColumn("item_ids", sort_array(coalesce("item_ids", array())))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents with any benchmark match, leaving the remaining rows unchanged."""
    report_df = contamination(docs, benchmark, window, slop)
    return filter_documents(docs, report_df.where(col("n_hit") > 0), keep=False)
