"""Track the history of a keyless table, treated as a multiset of rows.

The log has ``commit_no`` and ``op`` in addition to the table's columns. An 'insert' adds a row, a
'truncate' removes the rows of all earlier commits, and any other operation is ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from loadloom.functions.columns import quoted
from loadloom.operators.periods import DELETE, INSERT


def rows_as_of(log: DataFrame, commit: int | None = None) -> DataFrame:
    """Return the table as of ``commit`` (inclusive, default latest) without shuffling its rows."""
    history_df = log if commit is None else log.where(col("commit_no") <= commit)
    last_truncate = F.max(when(col("op") == "truncate", col("commit_no")))
    start_commit = history_df.agg(coalesce(last_truncate, F.min("commit_no"))).scalar()
    active_df = history_df.where(
        (col("op") == "insert") & (col("commit_no") >= start_commit)
    )
    return active_df.drop("commit_no", "op")


def build_rollback_commit(log: DataFrame, commit: int) -> DataFrame:
    """Build the log entries for a new commit that restores the table as of ``commit``."""
    latest_commit = log.agg(coalesce(F.max("commit_no"), lit(0))).scalar()
    truncate = log.sparkSession.range(1, numPartitions=1).select(
        lit("truncate").alias("op")
    )
    inserts = rows_as_of(log, commit).withColumn("op", lit("insert"))
    entries = inserts.unionByName(truncate, allowMissingColumns=True)
    next_commit = greatest(latest_commit, lit(commit)) + 1
    return entries.withColumn("commit_no", next_commit).select(
        *map(quoted, log.columns)
    )


def diff_multisets(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with an ``action`` and the count difference."""
    signed_df = old_df.withColumn("_sign", lit(-1)).unionByName(
        new_df.withColumn("_sign", lit(1))
    )
    delta = F.sum("_sign")
    action = when(delta > 0, INSERT).otherwise(DELETE)
    return (
        signed_df.groupBy(*map(quoted, old_df.columns))
        .agg(action.alias("action"), F.abs(delta).alias("copies"))
        .where(col("copies") > 0)
    )
