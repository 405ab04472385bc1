"""Test the suffix array and line deduplication against brute-force reference implementations."""

import random
from os.path import commonprefix

import pytest

from loadloom.literals import create_literal_df
from loadloom.llm import queries
from loadloom.llm.line_dedup import dedup_lines, drop_repeated_lines
from loadloom.llm.suffix_array import suffix_array
from loadloom.sources.datasets import read_dataset
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    documents,
    read_fixture_rows,
    preserves_other_columns,
)
from tests.support import to_multiset, get_fixture_dir


def test_suffix_array_ranks_and_lcp_match_sorted_suffixes(spark):
    rng = random.Random(14)
    alphabet = [-(2**63), -1, 0, 2**63 - 1]
    sequences = [rng.choices(alphabet, [1, 8, 1, 1], k=1 + n % 25) for n in range(40)]
    sequences += [[5] * 30, [5, 6] * 15, sequences[24], sequences[24][3:]]
    rows = [
        (100 * sequence_id + pos, 100 * sequence_id + len(symbols) - 1, symbol)
        for sequence_id, symbols in enumerate(sequences)
        for pos, symbol in enumerate(symbols)
    ]
    sorted_suffixes = sorted(
        (sequences[pos // 100][pos % 100 :], pos) for pos, _, _ in rows
    )
    result_df = suffix_array(
        create_literal_df(spark, rows, "place BIGINT, last BIGINT, symbol BIGINT")
    )
    assert to_multiset(result_df) == to_multiset(
        (
            pos,
            rank,
            len(commonprefix([suffix, sorted_suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, pos) in enumerate(sorted_suffixes)
    )


@pytest.mark.parametrize("min_words", [1, 7])
def test_removes_duplicates_and_keeps_first_occurrence(spark, min_words):
    rng = random.Random(15)
    lines = ["a", "a", " a\r", "b c", "b  c", "d e f", "g " * 9, "", " "]
    rows = [
        (n, "\n".join(rng.choice([*lines, f"only {n}-{i}"]) for i in range(n % 16)))
        for n in rng.sample(range(200), 200)
    ]
    rows += [(300, rows[5][1]), (301, "a\n" * 14)]
    result_df = dedup_lines(documents(spark, rows), min_words)
    assert to_multiset(
        result_df.select("doc_id", "text", "lines_removed")
    ) == to_multiset(plain.dedup_lines(rows, min_words))


def test_removes_short_duplicates_regardless_of_frequency(spark):
    # These texts are synthetic.
    rows = [(n, f"story {n}\nAll rights reserved.") for n in range(3)]
    rows += [(3, "\n".join(["Buy!"] * 20)), (4, "a short\nnote"), (5, "a short\nnote")]
    result_df = dedup_lines(documents(spark, rows))
    assert to_multiset(
        result_df.select("doc_id", "text", "runs_removed", "lines_removed")
    ) == to_multiset(
        [
            (0, "story 0\nAll rights reserved.", 0, 0),
            (1, "story 1", 1, 1),
            (2, "story 2", 1, 1),
            (3, "Buy!", 1, 19),
            (4, "a short\nnote", 0, 0),
            (5, "", 1, 2),
        ]
    )


def test_drops_fully_duplicated_documents_and_keeps_edge_cases(spark):
    long_text = "\n".join(f"line {n}" for n in range(60_000))
    rows = [
        *EDGE_CASE_DOCS,
        (1, long_text),
        (2, "line 7\n\nline 8\n"),
        *[(3, "new\nline 59999")] * 2,
    ]
    deduped_rows = drop_repeated_lines(documents(spark, rows), min_words=2).collect()
    assert to_multiset(row[:2] for row in deduped_rows) == to_multiset(
        [*EDGE_CASE_DOCS, (1, long_text), (3, "new"), (3, "new")]
    )
    assert preserves_other_columns(deduped_rows)


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    line = "a line of prose."
    colliding_line = "apcisifyGKteDeTK"
    docs_df = documents(
        spark, [(1, line), (2, colliding_line), (3, colliding_line), (4, line)]
    )
    assert docs_df.selectExpr("xxhash64(text)").distinct().count() == 1
    deduped_df = drop_repeated_lines(docs_df, min_words=1).select("doc_id", "text")
    assert to_multiset(deduped_df) == to_multiset([(1, line), (2, colliding_line)])


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_deduplicated_lines_query_matches_reference(spark):
    result_df = queries.deduplicated_lines(spark, get_fixture_dir("sf0.001")).drop(
        "runs_removed"
    )
    rows = read_fixture_rows("documents", "doc_id", "text", scale="sf0.001")
    assert to_multiset(result_df) == to_multiset(plain.dedup_lines(rows, 1))


def test_keeps_duplicate_runs_below_min_words(spark):
    docs_df = read_dataset(spark, get_fixture_dir("sf0.001"), "documents")
    result_df = dedup_lines(docs_df, min_words=50).select(
        "doc_id", "text", "lines_removed"
    )
    rows = read_fixture_rows("documents", "doc_id", "text", scale="sf0.001")
    assert to_multiset(result_df) == to_multiset(plain.dedup_lines(rows, 50))
