"""Compare the indexed secret scan with a full scan. All credentials are synthetic test data."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm import queries
from loadloom.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, scan_secrets
from loadloom.llm.spans import SpanRule
from loadloom.llm.trigram_index import build_index, search_index, build_trigram_query
from loadloom.scratch import materialize
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    documents,
    read_fixture_rows,
    preserves_other_columns,
)
from tests.support import to_multiset, get_fixture_dir

TEXT_FRAGMENTS = [
    *("PassWord", "passwd", "API_KEY", "apikey", "token", "ſecret", "to\u212aen", "İ"),
    *(
        "\U0001f600",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "abc",
        "x1y2z",
        "0123456789ab",
        "AKIA",
        "EXAMPLE0",
    ),
]
PATTERNS = [
    *(
        "ab(cd|e)f?gh",
        "(abc)+d{2,}ef",
        "a[bc]{3}d*xyz",
        "(?:abc|)de(?!x)fg",
        "ab.cde|x[^y]zzz",
    ),
    *(rule.pattern for rule in GENERIC_RULES[:2]),
]


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        holds(subquery, text) for subquery in query.parts
    )


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_regex_matches_satisfy_trigram_query(pattern, data):
    text = data.draw(st.from_regex(pattern, alphabet=st.characters(codec="ascii")))
    assert holds(build_trigram_query(pattern), text) and not holds(
        build_trigram_query(pattern), "unrelated"
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "abc|d", "(abc)?", r"\p{L}abc", "[a[b]]cd", "(?iu)key"]
)
def test_trigram_query_is_none_without_required_trigrams(pattern):
    assert build_trigram_query(pattern) is None


def test_indexed_scan_matches_full_scan(spark):
    rng = random.Random(10)
    rows = [
        (n - 700, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 40))) for n in range(1_500)
    ]
    rows += [
        *EDGE_CASE_DOCS,
        (None, "token=nameless"),
        (5, "é" * 500_000 + "secret: at-the-end"),
    ]
    result_rows = scan_secrets(documents(spark, rows), GENERIC_RULES).collect()
    assert to_multiset(row[:2] for row in result_rows) == to_multiset(
        rows
    ) and preserves_other_columns(result_rows)
    assert {span.kind for row in result_rows for span in row.spans} == {
        "assign",
        "access",
        "hex",
    }
    for row in result_rows:
        assert [span[:3] for span in row.spans] == plain.find_secrets(row.text)
        assert row.spans or row.redacted_text == row.text


def test_materialized_index_prunes_candidates_for_custom_rule(spark):
    docs_df = documents(
        spark, [(0, "PIN-1234"), (1, "pin in-"), (2, "spin"), (65, "pin-9")]
    )
    index_df = materialize(build_index(docs_df))
    rule = SpanRule("pin", "(?i)pin-[0-9]+")
    assert dict(
        search_index(index_df, [build_trigram_query(rule.pattern)]).collect()
    ) == {0: [3], 1: [2]}
    assert to_multiset(
        scan_secrets(docs_df, [rule], index_df).select("redacted_text")
    ) == to_multiset(zip(["[pin]", "pin in-", "spin", "[pin]"]))


def test_known_formats_are_redacted(spark):
    texts = [
        "-----BEGIN TEST PRIVATE KEY-----\nAAAA\n",
        "ghp_" + "X" * 36,
        "xoxb-" + "X" * 12,
        "eyJXXXXXXXX.eyJXXXXXXXX.XX",
        "Bearer " + "X" * 20,
        "://user:made-up@",
    ]
    redacted_df = scan_secrets(documents(spark, enumerate(texts))).select(
        "doc_id", "redacted_text"
    )
    assert to_multiset(redacted_df) == to_multiset(
        enumerate(f"[{rule.kind}]" for rule in FORMAT_RULES)
    )
    assert all(build_trigram_query(rule.pattern) for rule in FORMAT_RULES)


def test_scan_handles_empty_input_and_unindexed_rules(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
    hex_only_df = scan_secrets(documents(spark, [(1, "a" * 24)]), GENERIC_RULES[2:])
    assert hex_only_df.first().redacted_text == "[hex]"


def test_secret_spans_query_matches_reference(spark):
    def build_expected_row(doc_id, text):
        spans = plain.find_secrets(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in GENERIC_RULES]
        return doc_id, *counts, plain.sha256(serialized_spans), serialized_spans

    assert to_multiset(
        queries.secret_spans(spark, get_fixture_dir("sf0.01"))
    ) == to_multiset(
        build_expected_row(*row)
        for row in read_fixture_rows("documents", "doc_id", "text")
    )
