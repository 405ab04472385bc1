"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Deduplicate identical sets and prune those with too many unshared shingles to reach the threshold.
2. Order the remaining shingles by global frequency, rarest first. Any two similar sets then share a
   token in their prefixes, near the root of the prefix tree.
3. For each prefix token, pick the largest set with that token in its prefix as the leader, and group
   sets by the leaders of their prefix tokens. Split large groups into blocks, and process each pair
   of blocks as a separate tile.
4. Traverse each tile's prefix tree and emit per-set link counts and a spanning forest, which avoids
   materializing every pair in a cluster of near-duplicates.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    xxhash64,
)

from loadloom.llm.components import connected_components
from loadloom.llm.corpus import broadcast_if_small, filter_documents
from loadloom.llm.prefix_tree import SetBlock, find_similar_sets
from loadloom.llm.shingles import (
    SHINGLE_BITS,
    count_unshared_shingles,
    summarize_shingle_sets,
    build_shingle_sets,
)
from loadloom.scratch import materialize, materialized

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Target number of tokens per block. A fixed overhead per set also bounds the sets per block.
BLOCK_TOKENS = 200_000
_TOKENS_PER_SET = 200
_EXACT_FREQUENCIES = 64


@materialized
def near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles``, ``n_links`` to similar rows, and ``first``.

    ``first`` is the key of the document with the smallest ID (nulls last) in the row's connected
    component. Rows with identical sets, including duplicate rows, are linked. Texts with no words
    are never linked. The similarity threshold is inclusive.
    """
    threshold = Fraction(str(similarity))
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, not {similarity}"
        )
    rows = materialize(summarize_shingle_sets(docs, width))
    sort_key = struct(isnull("doc.doc_id"), "doc")
    non_empty_rows = rows.where(col("size") > 0)
    sets = materialize(
        _filter_candidates(docs, non_empty_rows, width, threshold)
        .groupBy("digest", "size")
        .agg(F.min(sort_key)["doc"].alias("doc"), F.count("*").alias("copies"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    matches = _join_sets(_build_ordered_sets(docs, sets, width), threshold)
    roots = connected_components(matches.select("set_id", "root")).toDF(
        "set_id", "root"
    )
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    members = sets.join(roots, "set_id", "left").withColumn(
        "root", coalesce("root", "set_id")
    )
    canonical_docs = materialize(
        members.groupBy("root").agg(F.min(sort_key)["doc"].alias("first"))
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    set_results = members.join(link_counts, "set_id", "left").join(
        canonical_docs, "root"
    )
    set_results = set_results.select("digest", "first", n_links.alias("n_links"))
    return rows.join(set_results, "digest", "left").select(
        "doc",
        col("size").alias("n_shingles"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("first", "doc").alias("first"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest ID in each component, and all texts with no words."""
    linked_docs = near_duplicates(docs, width, similarity).where(col("n_links") > 0)
    linked_docs = materialize(linked_docs.groupBy("doc", "first").count())
    is_canonical = col("doc") == col("first")
    is_duplicated = col("count") > 1
    unique_docs = filter_documents(
        docs, linked_docs.where(~is_canonical | is_duplicated), keep=False
    )
    duplicated_keys = linked_docs.where(is_canonical & is_duplicated)
    if duplicated_keys.isEmpty():
        return unique_docs
    deduplicated_docs = filter_documents(
        docs, duplicated_keys, keep=True
    ).dropDuplicates(["doc_id", "text"])
    return unique_docs.union(deduplicated_docs)


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of ``size`` must share with a similar set."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


def _filter_candidates(
    docs: DataFrame, rows: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Keep rows that could reach the minimum overlap. Shared shingles are summed per document ID."""
    unshared_counts = count_unshared_shingles(
        docs, width, rows.agg(F.sum("size")).first()[0] or 0
    )
    rows = rows.withColumn("doc_id", coalesce("doc.doc_id", lit(0)))
    signed_counts = rows.select("doc_id", "size").union(
        unshared_counts.select("doc_id", -col("private"))
    )
    shared_counts = signed_counts.groupBy("doc_id").agg(F.sum("size").alias("shared"))
    return rows.join(shared_counts, "doc_id").where(
        col("shared") >= _min_overlap(threshold)
    )


@materialized
def _build_ordered_sets(docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Build each set's sorted ``tokens``: its shared shingles, with frequency in the high bits.

    Unshared shingles would sort first. They are omitted from ``tokens`` but counted in ``size``.
    """
    shingle_sets = build_shingle_sets(filter_documents(docs, sets, keep=True), width)
    shingle_sets = materialize(
        shingle_sets.join(broadcast_if_small(sets.select("doc", "set_id")), "doc")
    )
    postings = shingle_sets.select("set_id", explode("shingles").alias("shingle"))
    count = col("count")
    frequency = least(count, floor(log2(count)) + _EXACT_FREQUENCIES)
    token = shiftleft(frequency, SHINGLE_BITS) + col("shingle")
    shared_tokens = (
        postings.groupBy("shingle")
        .count()
        .where(count > 1)
        .select(token.alias("token"))
    )
    shared_tokens = materialize(shared_tokens).withColumn(
        "shingle", col("token") % (1 << SHINGLE_BITS)
    )
    return (
        postings.join(shared_tokens, "shingle")
        .groupBy("set_id")
        .agg(sort_array(collect_set("token")).alias("tokens"))
        .join(sets.select("set_id", "size", "copies"), "set_id")
    )


@materialized
def _join_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Join similar sets, returning ``set_id`` with its ``links`` count and ``root`` per tile."""
    prefix_length = greatest(size("tokens") - _min_overlap(threshold) + 1, lit(0))
    prefix = F.slice("tokens", 1, prefix_length.cast("int"))
    prefix_tokens = sets.select("set_id", "size", explode(prefix).alias("token"))
    leader = F.max(struct("size", "set_id"))["set_id"].alias("leader")
    leaders = prefix_tokens.groupBy("token").agg(leader, F.count("*").alias("count"))
    members = materialize(
        prefix_tokens.join(materialize(leaders.where(col("count") > 1)), "token")
        .groupBy("leader", "set_id", "size")
        .agg(collect_list("token").alias("led"))
    )
    num_blocks = ceil(F.sum(col("size") + _TOKENS_PER_SET) / BLOCK_TOKENS)
    block_counts = members.groupBy("leader").agg(
        least(num_blocks, F.count("*")).alias("blocks")
    )
    return (
        members.join(materialize(block_counts), "leader")
        .join(sets.drop("size"), "set_id")
        .withColumn("block", pmod(xxhash64("set_id"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(
            lambda tile: _join_tile(tile, threshold),
            "set_id bigint, root bigint, links bigint",
        )
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compute link counts and component roots for the similar sets in one tile.

    A pair can appear under several leaders, so it only counts under that of its first common token.
    """
    tile = tile.sort_by([("block", "ascending"), ("set_id", "ascending")])
    set_ids, sizes, copies, block_ids, low, high = (
        tile[name].to_numpy()
        for name in ("set_id", "size", "copies", "block", "low", "high")
    )
    tokens = tile["tokens"].combine_chunks()
    block = SetBlock(tokens.flatten().to_numpy(), np.diff(tokens.offsets), sizes)
    leader_tokens = np.unique(tile["led"].combine_chunks().flatten())
    link_counts = np.zeros(len(set_ids), np.int64)
    roots = set_ids.copy()
    build_indices = np.flatnonzero(block_ids == low).tolist()
    probe_indices = np.flatnonzero(block_ids == high)
    for index, matches in find_similar_sets(
        block, build_indices, probe_indices, threshold
    ):
        first_tokens = block.first_common(index, matches)
        matches = matches[
            leader_tokens.take(
                np.searchsorted(leader_tokens, first_tokens), mode="clip"
            )
            == first_tokens
        ]
        link_counts[index] += copies[matches].sum()
        link_counts[matches] += copies[index]
        roots_to_merge = np.append(roots[matches], roots[index])
        if roots_to_merge.min() != roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"set_id": set_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
