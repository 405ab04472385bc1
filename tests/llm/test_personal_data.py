"""Test PII detection against reference regexes, and quasi-identifier redaction. All PII is synthetic."""

import random

from loadloom.llm import queries
from loadloom.llm.personal_data import ENTITY_RULES, sanitise
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    documents,
    read_fixture_rows,
    preserves_other_columns,
)
from tests.support import to_multiset, get_fixture_dir

ENTITY_KINDS = [rule.kind for rule in ENTITY_RULES]
TEXT_FRAGMENTS = [
    *(
        "a@b.cc",
        "x_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "\U0001f600",
        "\ufeff",
        "\n",
        "0",
        "256",
    ),
    *(
        "192.0.2.1",
        "1.2.3",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 555-0100",
    ),
]


def test_detected_entities_match_reference(spark):
    rng = random.Random(9)
    rows = [
        *EDGE_CASE_DOCS,
        *((n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 14))) for n in range(600)),
    ]
    result_rows = sanitise(documents(spark, rows)).collect()
    assert to_multiset(row[:2] for row in result_rows) == to_multiset(
        rows
    ) and preserves_other_columns(result_rows)
    for row in result_rows:
        entities = [span[:3] for span in row.spans if span.kind in ENTITY_KINDS]
        assert to_multiset(entities) == to_multiset(plain.find_personal_data(row.text))
        assert row.spans or row.sanitised_text == row.text


def test_generalizes_or_removes_quasi_identifiers(spark):
    padding = "far " * 40
    rows = [
        *(
            (n, f"Zorblat Marigold wrote from zm@example.org {padding}{n} Zorblat")
            for n in range(3)
        ),
        *((n, "Quillon wrote from q@example.org") for n in range(3, 9)),
        *((n, f"market {n} wrote from far") for n in range(9, 60)),
        (60, "Call +4111 1111 1111 1111@example.org now"),
    ]
    redacted_texts = dict(
        sanitise(documents(spark, rows)).select("doc_id", "sanitised_text").collect()
    )
    assert redacted_texts[0] == f" Mar* wrote from [email] {padding}0 "
    assert redacted_texts[3] == "Quillon wrote from [email]"
    assert redacted_texts[9] == "market 9 wrote from far"
    assert redacted_texts[60] == "Call +[card][email] now"


def test_detects_quasi_identifiers_at_any_distance_from_entity(spark):
    # These names and addresses are synthetic.
    padding = "far " * 40
    gaps = {n: padding if n < 7 else "" for n in range(3, 13)}
    rows = [
        *((n, f"Zorblat {padding}zm@example.org {n}") for n in (0, 0, 0, 1, 2)),
        *((n, f"Marigold {gap}m@example.org {n}") for n, gap in gaps.items()),
        *((n, f"Quillon {padding}q@example.org {n}") for n in (13, 13, 13, 14, 15)),
        *((n, f"Quillon {n}") for n in range(16, 19)),
        *((n, f"market {n} far example org") for n in range(19, 100)),
    ]
    redacted_texts = dict(
        sanitise(documents(spark, rows)).select("doc_id", "sanitised_text").collect()
    )
    assert all(redacted_texts[n] == f" {padding}[email] {n}" for n in range(3))
    assert all(redacted_texts[n] == f"Mar* {gap}[email] {n}" for n, gap in gaps.items())
    assert redacted_texts[13] == f"Quillon {padding}[email] 13"


def test_word_inside_entity_counts_as_cooccurrence_without_separate_span(spark):
    # This name and address are synthetic.
    rows = [(n, f"zorblat@example.org {n}") for n in range(3)]
    rows += [
        (3, "Zorblat zorblat@example.org"),
        *((n, f"other {n}") for n in range(4, 30)),
    ]
    spans_by_id = dict(
        sanitise(documents(spark, rows)).select("doc_id", "spans").collect()
    )
    assert [span[:3] for span in spans_by_id[0]] == [("email", 0, 19)]
    assert [span[:3] for span in spans_by_id[3]] == [
        ("removed", 0, 7),
        ("email", 8, 27),
    ]


def test_handles_long_tokens_and_many_entities_without_truncation(spark):
    long_prefix = "a" * 300_000 + " " + "1-" * 100_000 + "x " + "7" * 100_000 + " z "
    rows = [(1, long_prefix + "b@c" + ".d" * 50_000), (2, "192.0.2.1 é " * 5_000)]
    redacted_texts = dict(
        sanitise(documents(spark, rows)).select("doc_id", "sanitised_text").collect()
    )
    assert redacted_texts == {1: long_prefix + "[email]", 2: "[ip] é " * 5_000}


def test_handles_empty_input(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_personal_data_spans_query_matches_reference(spark):
    texts = dict(read_fixture_rows("documents", "doc_id", "text"))
    for row in queries.personal_data_spans(spark, get_fixture_dir("sf0.01")).collect():
        expected_spans = plain.find_personal_data(texts.pop(row.doc_id))
        formatted_spans = [":".join(map(str, span)) for span in expected_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected_spans) for kind in ENTITY_KINDS
        ]
        assert row.base_sha256 == plain.sha256(",".join(formatted_spans))
        assert row.spans.startswith(",".join(formatted_spans)) and bool(
            row.spans
        ) == bool(expected_spans)
    assert not texts
