"""Test that the fingerprint collision rate estimates weighted Jaccard similarity."""

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loadloom.llm.fingerprints import (
    NUM_SAMPLES,
    compute_fingerprints,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    documents,
    preserves_other_columns,
    generate_words,
)


def generate_similarity_pairs(rng):
    """Generate pairs of word lists that differ in words, frequencies or both, plus a disjoint pair."""
    words = generate_words(rng, 60, 10**9)
    other_words = generate_words(rng, 60, 10**9)
    return [
        (words, words[:40] + other_words[:20]),
        (words[:3] * 50, words[:3] * 15),
        (words[:1] * 2, words[:1]),
        (words + words[:1] * 200, words[:30] * 3 + words[:1] * 120),
        (words, other_words),
    ]


def test_collision_rate_estimates_weighted_jaccard(spark):
    rng, num_trials = random.Random(5), 150
    trials = [generate_similarity_pairs(rng) for _ in range(num_trials)]
    texts = [" ".join(words) for trial in trials for pair in trial for words in pair]
    fingerprints_df = with_fingerprints(documents(spark, enumerate(texts)))
    pairs_df = fingerprints_df.groupBy(expr("doc_id div 2").alias("pair")).agg(
        fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint"))
    )
    estimates = [estimate for _, estimate in sorted(pairs_df.collect())]
    for case_index, pair in enumerate(trials[0]):
        exact = plain.weighted_jaccard(*map(" ".join, pair))
        case_estimates, variance = (
            estimates[case_index :: len(trials[0])],
            exact * (1 - exact) / NUM_SAMPLES,
        )
        assert mean(case_estimates) == pytest.approx(
            exact, abs=4 * (variance / num_trials) ** 0.5 + 0.001
        )
        assert mean((x - exact) ** 2 for x in case_estimates) <= 1.5 * variance + 1e-5


def test_equal_bags_of_words_have_equal_fingerprints(spark):
    long_doc = generate_words(random.Random(6), 200_000)
    rows = [
        *EDGE_CASE_DOCS,
        (1, " ".join(long_doc)),
        (2, "\n".join(long_doc[::-1]).upper()),
    ]
    result_rows = with_fingerprints(documents(spark, rows)).collect()
    by_text = {row.text: row.fingerprint for row in result_rows}
    assert len(result_rows) == len(rows) and preserves_other_columns(result_rows)
    assert {len(row.fingerprint) for row in result_rows} == {4 * NUM_SAMPLES}
    assert by_text[None] == by_text[""] == by_text[" \t\n"]
    assert by_text[rows[-1][1]] == by_text[rows[-2][1]]
    assert len(set(by_text.values())) == len(by_text) - 3


def test_handles_empty_input_and_rejects_invalid_sample_count(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="multiple"):
        compute_fingerprints(documents(spark, []), samples=12)
