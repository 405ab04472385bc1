"""Test the Jaccard join and its helpers against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.literals import create_literal_df
from loadloom.llm import jaccard_join, queries, queries_sql, shingles
from loadloom.llm.components import connected_components
from loadloom.llm.prefix_tree import SetBlock, find_similar_sets
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    documents,
    preserves_other_columns,
    generate_words,
)
from tests.support import assert_matches_sql, to_multiset, get_fixture_dir


def build_corpus():
    """Build a large near-duplicate cluster, a chain, exact duplicates, threshold ties and two long texts."""
    rng = random.Random(2)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = generate_words(rng, rng.randrange(3), vocabulary=4)
        return words

    base_doc = generate_words(rng, 90)
    long_doc = generate_words(rng, 30_000)
    chain = [generate_words(rng, 120)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 1))
    texts = [
        *(apply_random_edits(base_doc, rng.randrange(4)) for _ in range(120)),
        *chain,
        *(generate_words(rng, rng.randrange(1, 9), vocabulary=2) for _ in range(60)),
        *([f"t{n}" for n in range(length)] for length in (8, 9, 11, 12, 14)),
        *(
            long_doc,
            apply_random_edits(long_doc, 40),
            ["Ab", "É"],
            ["aB", "É"],
            ["ab", "é"],
        ),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_DOCS,
        (None, " ".join(base_doc)),
        (3, " ".join(base_doc)),
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    sets=st.lists(
        st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=25
    ),
    threshold=st.fractions(Fraction(1, 10), 1, max_denominator=10),
    spread=st.sampled_from([1, 23]),
)
def test_prefix_tree_search_matches_brute_force(sets, threshold, spread):
    sets = [
        {token * spread + n for token in tokens for n in range(spread)}
        for tokens in sets
    ]
    sizes = np.array([len(tokens) for tokens in sets])
    block = SetBlock(np.concatenate([sorted(tokens) for tokens in sets]), sizes, sizes)
    matches = find_similar_sets(
        block, range(len(sets)), np.arange(len(sets)), threshold
    )
    assert sorted(
        (a, b, first)
        for a, neighbors in matches
        for b, first in zip(neighbors, block.first_common(a, neighbors))
    ) == [
        (a, b, min(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize(
    ("width", "similarity", "block"), [(3, 0.9, 200_000), (5, 0.8, 5_000)]
)
def test_components_and_link_counts_match_reference(
    spark, monkeypatch, width, similarity, block
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", block)
    result_df = jaccard_join.near_duplicates(
        documents(spark, build_corpus()), width, similarity
    )
    assert to_multiset(
        result_df.select("doc.doc_id", "n_shingles", "first.doc_id", "n_links")
    ) == to_multiset(plain.find_near_duplicates(build_corpus(), width, similarity))


@pytest.mark.parametrize("fan_out", [4_096, 3])
def test_counts_unshared_shingles_in_one_or_two_stages(spark, monkeypatch, fan_out):
    monkeypatch.setattr(shingles, "_MAX_FAN_OUT", fan_out)
    rng = random.Random(17)
    texts = {
        rng.getrandbits(64) - 2**63: generate_words(rng, n, vocabulary=40)
        for n in range(80)
    }
    shingle_sets = {
        doc_id: set(plain.ngrams(words, 2)) for doc_id, words in texts.items()
    }
    doc_freqs = to_multiset(
        shingle for doc_shingles in shingle_sets.values() for shingle in doc_shingles
    )
    expected_counts = to_multiset(
        [doc_id]
        for doc_id, doc_shingles in shingle_sets.items()
        for s in doc_shingles
        if doc_freqs[s] == 1
    )
    docs_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    result_df = (
        shingles.count_unshared_shingles(docs_df, 2, doc_freqs.total())
        .groupBy("doc_id")
        .sum("private")
    )
    assert {
        (doc_id,): count for doc_id, count in result_df.collect()
    } == expected_counts


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    text = " ".join(generate_words(random.Random(3), 60))
    rows = [*EDGE_CASE_DOCS, (9, text), (7, text + " more"), (8, text), (None, text)]
    deduped_rows = jaccard_join.drop_near_duplicates(documents(spark, rows)).collect()
    assert to_multiset(row[:2] for row in deduped_rows) == to_multiset(
        {*EDGE_CASE_DOCS, (7, text + " more")}
    )
    assert preserves_other_columns(deduped_rows)


def test_handles_empty_input_and_rejects_invalid_similarity(spark):
    assert jaccard_join.drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="similarity"):
        jaccard_join.near_duplicates(documents(spark, []), similarity=0)


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(400, 600)), (700, 700)]
    assert dict(
        connected_components(create_literal_df(spark, edges, "a INT, b INT")).collect()
    ) == (dict.fromkeys(range(1, 100), 0) | dict.fromkeys(range(401, 600), 400))


def test_near_duplicate_components_query_matches_sql(spark):
    result_df = queries.near_duplicate_components(spark, get_fixture_dir("sf0.01"))
    assert_matches_sql(
        result_df, queries_sql.NEAR_DUPLICATE_COMPONENTS, get_fixture_dir("sf0.01")
    )
