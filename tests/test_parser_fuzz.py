"""Fuzz tests that compare CSV and JSON parsing with independent reference parsers."""

import json
import random

import pytest
from pyspark.sql.functions import col, transform

from loadloom.functions.variants import parse_json_strict
from loadloom.literals import create_literal_df
from loadloom.sources import multiline
from loadloom.sources.csv import CsvFormat
from loadloom.sources.folder import Folder
from tests.support import to_multiset, write_files


def read_fields(line):
    """Parse a CSV line into fields with a state machine. Return None for malformed quoting."""
    fields, state = [None], "start"
    for character in line:
        match state, character:
            case "quoted", '"':
                state = "closed"
            case "start", '"':
                fields[-1], state = "", "quoted"
            case ("quoted", _) | ("closed", '"'):
                fields[-1], state = fields[-1] + character, "quoted"
            case _, ",":
                fields, state = [*fields, None], "start"
            case ("closed", _) | (_, '"'):
                return None
            case _:
                fields[-1], state = (fields[-1] or "") + character, "plain"
    return None if state == "quoted" else fields


def read_records(lines):
    """Group lines into CSV records sequentially. Return an empty list for malformed quoting."""
    records = []
    for line in lines:
        if records and records[-1].count('"') % 2:
            records[-1] += "\n" + line
        elif line.strip(" "):
            records.append(line)
    return records if all(map(read_fields, records)) else []


def is_json(text):
    def reject(_):
        raise ValueError

    def reject_duplicate_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    try:
        json.loads(text, parse_constant=reject, object_pairs_hook=reject_duplicate_keys)
    except ValueError:
        return False
    return True


def test_quoted_field_splitting_matches_reference_parser(spark):
    rng = random.Random(3)
    csv_format = CsvFormat(quote='"')
    tokens = [*',,,""a \\\r\U0001f600', '""', '","']
    lines = {"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(30_000)}
    df = create_literal_df(spark, [(line,) for line in lines], "line STRING")
    result_df = df.select(
        "line", transform(csv_format.split(col("line")), lambda f: csv_format.value(f))
    )
    assert [row for row in result_df.collect() if row[1] != read_fields(row.line)] == []


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_multiline_records_match_sequential_reader(
    request, session, monkeypatch, tmp_path
):
    monkeypatch.setattr(multiline, "LINES_PER_BLOCK", 3)
    rng = random.Random(5)
    # Synthetic file fragments: complete records, blank lines, multiline fields and stray quotes.
    fragments = [
        *["a,b", '"a","b"""'] * 6,
        "",
        " ",
        '"a\nb"',
        '"\n\na\nb\nc\n","\n"',
        '"a',
        'a"b"',
    ]
    texts = {
        str(n): "\n".join(rng.choices(fragments, k=rng.randrange(14)))
        for n in range(200)
    }
    folder = Folder(request.getfixturevalue(session), write_files(tmp_path, texts))
    assert to_multiset(
        multiline.read_data_records(folder, CsvFormat(skip_lines=1, quote='"'))
    ) == to_multiset(
        (name, *record)
        for name, text in texts.items()
        for record in enumerate(read_records(text.splitlines())[1:], start=1)
    )


def test_json_validation_matches_python_parser(spark):
    rng = random.Random(4)
    valid_docs = [
        '[{"a": [1, -2.5e3], "b": "x\\u00e9\\/"}, null, true]',
        '{"a":{"a":0},"b":""}',
        "10",
    ]

    def generate_mutated_json():
        text = rng.choice(valid_docs)
        for _ in range(rng.randrange(1, 3)):
            start = rng.randrange(len(text) + 1)
            token = rng.choice(
                [*'[]{},:"\\ \n\t\x0c\xa0a0-+.eE/', "", "", ",1]", "NaN"]
            )
            text = text[:start] + token + text[start + rng.choice([0, 0, 1, 1, 99]) :]
        return text

    df = create_literal_df(
        spark, {(generate_mutated_json(),) for _ in range(30_000)}, "text STRING"
    )
    result_df = df.select("text", parse_json_strict(col("text")).isNotNull())
    assert [
        text for text, is_valid in result_df.collect() if is_valid != is_json(text)
    ] == []
