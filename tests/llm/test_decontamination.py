"""Test indexed phrase and proximity search against a brute-force scan of every document."""

import random

import pytest
from pyspark.sql.functions import array_join

from loadloom.literals import create_literal_df
from loadloom.llm import positional_index, queries, queries_sql, word_batches
from loadloom.llm.decontamination import contamination, drop_contaminated
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    documents,
    preserves_other_columns,
    generate_words,
)
from tests.support import assert_matches_sql, to_multiset, get_fixture_dir


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize(("window", "slop"), [(10, 0), (4, 0), (4, 1), (3, 3)])
def test_contamination_matches_reference_across_segments_and_blocks(
    spark, monkeypatch, window, slop
):
    monkeypatch.setattr(word_batches, "BATCH_BYTES", 500)
    monkeypatch.setattr(positional_index, "QUERY_BLOCK_BYTES", 600)
    monkeypatch.setattr(positional_index, "_CANDIDATES_AT_ONCE", 50)
    rng = random.Random(13)
    items = [
        (n, " ".join(generate_words(rng, 3 + n % 12, vocabulary=6))) for n in range(14)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (None, "Two_TEXTS"),
        (22, "ä"),
        (23, "id two"),
        items[0],
    ]
    rows = [
        (n, ", ".join(generate_words(rng, n % 50, vocabulary=7))) for n in range(150)
    ]
    rows += [*EDGE_CASE_DOCS, (200, "w0 " * 50_000 + items[11][1].upper())]
    result_df = contamination(
        documents(spark, rows), make_benchmark_df(spark, items), window, slop
    )
    result_df = result_df.select(
        "doc.doc_id", "n_words", "n_hit", array_join("item_ids", ",")
    )
    assert to_multiset(result_df) == to_multiset(
        plain.find_contamination(rows, items, window, slop)
    )


def test_drops_only_contaminated_documents(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    clean_rows = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, "one id"), (2, "twice")])
    ).collect()
    assert to_multiset(row[:2] for row in clean_rows) == to_multiset(
        EDGE_CASE_DOCS[:4] + EDGE_CASE_DOCS[5:6] + EDGE_CASE_DOCS[8:]
    )
    assert preserves_other_columns(clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    docs_df = documents(spark, EDGE_CASE_DOCS)
    assert to_multiset(
        drop_contaminated(docs_df, make_benchmark_df(spark, []))
    ) == to_multiset(docs_df)


def test_benchmark_overlap_query_matches_sql(spark):
    result_df = queries.benchmark_overlap(spark, get_fixture_dir("sf0.01"))
    assert_matches_sql(
        result_df, queries_sql.BENCHMARK_OVERLAP, get_fixture_dir("sf0.01")
    )
