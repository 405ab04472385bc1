"""Check token counts against reference tokenizers and the histogram against Python aggregates."""

import math
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadloom.literals import create_literal_df
from loadloom.llm import queries, token_counts
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    documents,
    read_fixture_rows,
    preserves_other_columns,
)
from tests.support import to_multiset, get_fixture_dir


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=vocabulary(name)).encode
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_tokens_without_truncation(spark, name):
    rows = [*EDGE_CASE_DOCS, (1, "a <|endoftext|>"), (2, "long text " * 50_000)]
    encode = load_encoder(name)
    result_rows = token_counts.with_token_counts(
        documents(spark, rows), vocabulary(name)
    ).collect()
    assert to_multiset(
        (row.doc_id, row.n_tokens) for row in result_rows
    ) == to_multiset((doc_id, len(encode(text or ""))) for doc_id, text in rows)
    assert preserves_other_columns(result_rows)


def test_token_count_is_exact_for_long_newline_runs(spark):
    rows = [(1, "a" + "\n" * 1_200_000 + " b"), (2, "a" + "\n" * 1_200_000)]
    counts_df = token_counts.with_token_counts(documents(spark, rows)).select(
        "doc_id", "n_tokens"
    )
    # This vocabulary has a token for two consecutive newlines, but none for longer runs.
    assert dict(counts_df.collect()) == {1: 600_002, 2: 600_001}


def test_histogram_context_limits_and_quantiles_match_reference(cluster):
    rng = random.Random(12)
    input_lengths = [None, *[40] * 100, *(rng.randrange(900) for _ in range(199))]
    lengths = sorted(length or 0 for length in input_lengths)
    histogram_df = token_counts.length_histogram(
        create_literal_df(cluster, zip(input_lengths), "n_tokens INT")
    )
    assert to_multiset(histogram_df) == to_multiset(
        (
            limit,
            lengths.count(limit),
            sum(n >= limit for n in lengths),
            sum(n for n in lengths if n >= limit),
            sum(min(n, limit) for n in lengths),
            sum(n <= limit for n in lengths) / 300,
            300,
            sum(lengths),
        )
        for limit in set(lengths)
    )
    limits = [0, 39, 40, 512, 10**6]
    quantiles = [0.01, 0.25, 0.5, 1]
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    assert token_counts.context_limit_report(histogram_df, limits).collect() == [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]
    assert token_counts.length_quantiles(histogram_df, quantiles).collect() == [
        (quantile, lengths[math.ceil(quantile * 300) - 1]) for quantile in quantiles
    ]


def test_length_statistics_handle_empty_input(spark):
    histogram_df = token_counts.length_histogram(
        token_counts.with_token_counts(documents(spark, []))
    )
    assert histogram_df.collect() == []
    assert token_counts.context_limit_report(histogram_df, [8]).collect() == [
        (8, 0, 0, 0)
    ]
    assert token_counts.length_quantiles(histogram_df, [0.5]).collect() == [(0.5, None)]


def test_token_length_histogram_query_matches_reference(spark):
    encode = load_encoder(token_counts.DEFAULT_VOCABULARY)
    result_rows = queries.token_length_histogram(
        spark, get_fixture_dir("sf0.001")
    ).collect()
    assert {(row.n_tokens,): row.n_docs for row in result_rows} == to_multiset(
        [len(encode(text))]
        for (text,) in read_fixture_rows("documents", "text", scale="sf0.001")
    )
