"""Test source mixing against a water-filling reference, with skewed and epoch-capped sources."""

import random
from collections import Counter

import pytest

from loadloom.literals import create_literal_df
from loadloom.llm import mixing, queries
from loadloom.session import settings
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    documents,
    read_fixture_rows,
    preserves_other_columns,
    generate_words,
)
from tests.support import CLUSTER_LIKE_CONF, to_multiset, get_fixture_dir

SOURCE_WEIGHTS = {
    "hot": 1.0,
    "small": 9.0,
    "mid": 2.0,
    None: 1.0,
    "wordless": 5.0,
    "off": -1.0,
}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["mid"] * 4 + [None] * 3 + ["small", "off", "unlisted"]
    rows = [
        (n, " ".join(generate_words(rng, n % 30)), rng.choice(sources))
        for n in range(400)
    ]
    return [*rows, *((*row, "hot") for row in EDGE_CASE_DOCS), (400, None, "wordless")]


def run_allocation(spark, rows, share=1.2, seed=0):
    weights_df = create_literal_df(
        spark, SOURCE_WEIGHTS.items(), "source STRING, weight DOUBLE"
    )
    sized_df = mixing.with_sizes(documents(spark, rows, ", source STRING"))
    return mixing.allocate_budget(
        sized_df, weights_df, share, max_epochs=2.5, seed=seed
    )


def assert_meets_targets(rows, weights, share, max_epochs):
    sizes = Counter()
    allocated = Counter()
    truncated_counts = Counter()
    for row in rows:
        sizes[row.source] += row.size
        allocated[row.source] += row.taken
        truncated_counts[row.source] += row.taken % max(row.size, 1) > 0
    targets = plain.compute_source_targets(sizes, weights, share, max_epochs)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(allocated[row.source] - row.target) <= 0.5
            and truncated_counts[row.source] <= 1
        )
        epochs = allocated[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= (epochs + 1) * row.size


@pytest.mark.parametrize("share", [1.2, 9.0])
def test_allocation_meets_each_source_budget(spark, corpus, share):
    rows = run_allocation(spark, corpus, share).collect()
    assert to_multiset((r.doc_id, r.size) for r in rows) == to_multiset(
        (doc_id, len(plain.split_words(text))) for doc_id, text, _ in corpus
    )
    assert preserves_other_columns(rows)
    assert_meets_targets(rows, SOURCE_WEIGHTS, share, 2.5)


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, corpus):
    def collect_allocation(rows, seed):
        return to_multiset(
            run_allocation(spark, rows, seed=seed).select("doc_id", "taken")
        )

    with settings(spark, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": 3}):
        reordered = collect_allocation(corpus[::-1], seed=0)
    assert (
        reordered
        == collect_allocation(corpus, seed=0)
        != collect_allocation(corpus, seed=1)
    )


def test_mix_repeats_full_texts_and_truncates_last_copy(spark):
    long_text = "a " * 200_000
    rows = [
        (1, " a\tb \nc ", 3, 8),
        (2, "a", 1, 0),
        (3, None, 0, 0),
        (4, long_text, 200_000, 199_999),
    ]
    mixed_df = mixing.build_mixed_corpus(
        documents(spark, rows, ", size BIGINT, taken BIGINT")
    )
    assert to_multiset(
        mixed_df.select("doc_id", "epoch", "taken", "text")
    ) == to_multiset(
        [
            *((1, epoch, 3, " a\tb \nc ") for epoch in (1, 2)),
            (1, 3, 2, " a\tb"),
            (4, 1, 199_999, long_text[:-3]),
        ]
    )


def test_handles_empty_input(spark):
    assert mixing.build_mixed_corpus(run_allocation(spark, [])).collect() == []


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    sources_df = create_literal_df(
        spark, zip([None, "\U0001f600", "～", "a", "B", "a"]), "source STRING"
    )
    assert dict(mixing.assign_cyclic_weights(sources_df, [3, 1, 2]).collect()) == dict(
        zip(["B", "a", "～", "\U0001f600", None], [3, 1, 2, 3, 1])
    )


def test_source_mix_query_meets_targets(spark):
    rows = queries.source_mix(spark, get_fixture_dir("sf0.01")).collect()
    sources = sorted({source for (source,) in read_fixture_rows("documents", "source")})
    assert_meets_targets(
        rows, {s: (3, 1, 2)[n % 3] for n, s in enumerate(sources)}, 1.5, 2
    )
    assert all(row.taken <= 2 * row.size for row in rows)
