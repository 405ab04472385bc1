"""Document keys and helpers for joining per-document results back to the input rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from loadloom.session import apply_sql_defaults

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_HASHED_ROW = 64


def whole_text(column: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def document_key() -> Column:
    """Build a compact document join key. It sorts by id, and null ids compare equal in joins."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash"))


DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key as ``doc`` and a non-null ``text`` column."""
    return docs.select(document_key().alias("doc"), whole_text().alias("text"))


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Default the session's Arrow batch size limit to 4 MB and return ``rows`` unchanged."""
    apply_sql_defaults(
        rows.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    )
    return rows


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame estimated below ``MAX_BROADCAST_BYTES``.

    Larger DataFrames fall back to a shuffle join. The threshold is higher than Spark's default
    because broadcasting avoids shuffling the text of every document.
    """
    row_bytes = octet_length(to_json(struct("*"))) + _BYTES_PER_HASHED_ROW
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes < MAX_BROADCAST_BYTES else df


def join_document_results(
    docs: DataFrame,
    results_df: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join the materialized ``results_df`` on the document key and add derived columns.

    ``columns`` receives the matching result row as a struct, which is null for unmatched documents.
    """
    name = unique_column_name(docs, "_found")
    struct_df = broadcast_if_small(results_df).select(struct("*").alias(name))
    joined_df = docs.join(struct_df, document_key() == col(name)["doc"], "left")
    return joined_df.withColumns(dict(columns(col(name)))).drop(name)


def filter_documents(docs: DataFrame, lookup_df: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop rows whose key is in the ``doc`` column of the materialized ``lookup_df``."""
    name = unique_column_name(docs, "_listed")
    keys_df = broadcast_if_small(lookup_df.select(col("doc").alias(name)))
    return docs.join(
        keys_df, document_key() == col(name), "left_semi" if keep else "left_anti"
    )
