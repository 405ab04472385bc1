"""Detect edits that arrived out of order, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, struct


def find_out_of_order_edits(edits: DataFrame, row: Sequence[str]) -> DataFrame:
    """Return the distinct edits that arrived after an edit with a higher ``commit_no``.

    ``newest_commit_no`` is the highest commit that arrived before the edit. ``same_row_overtaken``
    is true if a higher commit's edit to the same ``row`` key did. Only a commit's first arrival
    matters, so each edit is compared against one ``received_at`` per commit.
    """
    commit = col("commit_no")
    received_at = col("received_at")
    first_arrival = F.min(received_at).alias("first")
    commits = (
        edits.groupBy(commit)
        .agg(first_arrival)
        .agg(collect_list(struct(commit, "first")))
    )
    earlier_arrivals = F.filter("commits", lambda other: other["first"] < received_at)
    late_df = (
        edits.withColumn("commits", commits.scalar())
        .withColumn("newest_commit_no", array_max(earlier_arrivals["commit_no"]))
        .where(col("newest_commit_no") > commit)
        .drop("commits")
        .distinct()
    )
    newest_first = Window.partitionBy(*row).orderBy(commit.desc())
    first_newer_arrival = F.min("first").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    arrivals_by_key = (
        edits.groupBy(*row, commit)
        .agg(first_arrival)
        .withColumn("first", first_newer_arrival)
    )
    is_late_for_key = (
        (col("first") < received_at).eqNullSafe(True).alias("same_row_overtaken")
    )
    return late_df.join(arrivals_by_key, [*row, "commit_no"]).select(
        *late_df.columns, is_late_for_key
    )
