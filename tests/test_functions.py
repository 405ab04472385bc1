"""Tests for parsers, day counts, JSON field access and registered SQL functions."""

import json
from datetime import date, datetime, timedelta
from functools import partial
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import array, col, expr, lit, parse_json, to_json

from loadloom.functions import dates, parsing, registry, variants
from loadloom.literals import create_literal_df
from loadloom.operators.calendar import Calendar, build_date_dimension, is_weekday
from loadloom.plans.dumps import ID_PATTERN


def apply_to_texts(spark, function, texts):
    df = create_literal_df(spark, [(text,) for text in texts], "text STRING")
    return dict(df.select("text", function(col("text"))).collect())


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            parsing.parse_integer,
            {"007": 7, "-3": -3, str(2**63 - 1): 2**63 - 1},
            ["+1", "1.0", " 1", "1\n", "9" * 19, "１"],
        ),
        (
            partial(parsing.parse_decimal, pattern=ID_PATTERN),
            {"9" * 30: 10**30 - 1},
            ["9" * 31],
        ),
        (
            parsing.parse_decimal,
            {"2.5": 3, "-2.5": -3, "0.4" + "9" * 50: 0, "9" * 37 + ".5": 10**37},
            ["1e3", ".5", "1.", "9" * 39, "NaN"],
        ),
        (
            parsing.parse_date,
            {"2/29/2024": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
            [
                "2/29/2023",
                "2024-2-9",
                "2024",
                "0000-01-01",
                "1/1/24",
                "2024-01-01 00:00:00",
            ],
        ),
        (
            parsing.parse_timestamp,
            {"2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30)},
            [
                "2024-03-31",
                "2024-03-31 24:00:00",
                "2024-03-31 02:30:60",
                "2024-03-31 02:30:00Z",
            ],
        ),
    ],
)
def test_parsers_accept_only_exact_formats(spark, parse, accepted, refused):
    expected = accepted | dict.fromkeys([*refused, "", None])
    assert apply_to_texts(spark, parse, expected) == expected


def test_minutes_between_counts_boundaries_regardless_of_session_time_zone(spark):
    cases = [
        (datetime(2024, 1, 1, 10, 0, 59), datetime(2024, 1, 1, 10, 1, 0), 1),
        (datetime(2024, 1, 1, 10, 0, 0), datetime(2024, 1, 1, 10, 0, 59), 0),
        (datetime(1969, 12, 31, 23, 59, 30), datetime(1969, 12, 31, 23, 52, 59), -7),
        (datetime(2024, 3, 31, 1, 30), datetime(2024, 3, 31, 3, 30), 120),
    ]
    df = create_literal_df(
        spark, cases, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ, minutes BIGINT"
    )
    result_df = df.withColumn("minutes", dates.minutes_between(col("a"), col("b")))
    assert result_df.collect() == cases


def test_column_sql_and_calendar_day_counts_match_numpy(spark):
    days = [date(1969, 12, 20) + timedelta(n) for n in (*range(20), 400)]
    spans_df = create_literal_df(
        spark, product([*days, None], repeat=2), "a DATE, b DATE"
    )
    registry.register_day_counts(spark)
    a, b = col("a"), col("b")
    calendar = Calendar(build_date_dimension(spark, date(1969, 12, 20), 401))
    counts_df = spans_df.select(
        "*",
        array(dates.weekdays_until(a, b), expr("weekdays_until(a, b)")),
        array(dates.days_between(a, b, True), expr("days_between(a, b, false) + 1")),
        array(
            dates.business_days(a, b, True),
            dates.business_days(a, b, False) + 1,
            expr("business_days(a, b, true)"),
            calendar.business_days(a, b, True),
        ),
    )
    for start, end, half_open, calendar_days, closed in counts_df.collect():
        if start is None or end is None:
            assert {*half_open, *calendar_days, *closed} == {None}
        else:
            assert set(half_open) == {max(np.busday_count(start, end), 0)}
            assert set(calendar_days) == {(end - start).days + 1}
            assert set(closed) == {max(np.busday_count(start, end + timedelta(1)), 0)}


def test_calendar_excludes_holidays_and_out_of_range_dates(spark):
    november_df = build_date_dimension(spark, date(2020, 11, 1), 30)
    calendar = Calendar(november_df, is_weekday() & (col("day_of_month") != 3))
    spans = [
        (date(2020, 11, 2), date(2020, 11, 6)),
        (date(1, 1, 1), date(9999, 12, 31)),
        (date(2021, 1, 4), date(2021, 1, 8)),
    ]
    df = create_literal_df(spark, spans, "a DATE, b DATE")
    counts_df = df.select(calendar.business_days(col("a"), col("b"), include_end=True))
    assert counts_df.collect() == [(4,), (20,), (0,)]


def test_parse_json_strict_accepts_only_one_complete_value(spark):
    valid = ["[1]", ' {"a": [null]}\n', "null", '"a"', "0", '{"a": 1, "A": 2}']
    invalid = [
        "",
        "[1",
        "[1]]",
        "[1] x",
        "[1][2]",
        "1,2",
        "1],[2",
        "[1,]",
        "NaN",
        "'a'",
        "01",
    ]
    duplicate_keys = ['{"a": 1, "a": 1}', '[{"a": 1, "\\u0061": 2}]']
    texts = [*valid, *invalid, *duplicate_keys]
    parsed = apply_to_texts(
        spark, lambda text: to_json(variants.parse_json_strict(text)), texts
    )
    documents = {
        text: json.loads(value) for text, value in parsed.items() if value is not None
    }
    assert documents == {text: json.loads(text) for text in valid}


@pytest.mark.parametrize("key", ["a b", "a.b", "a/b", 'say "a"', "it's", "why?", "[0]"])
def test_get_field_supports_special_characters_in_keys(spark, key):
    def extract_field(text):
        return variants.as_string(variants.get_field(parse_json(text), key))

    expected = {
        json.dumps({key: "x"}): "x",
        json.dumps({key: 1}): None,
        json.dumps(["x"]): None,
    }
    assert apply_to_texts(spark, extract_field, expected) == expected


def test_sql_and_python_triple_are_exact_at_bigint_bounds(spark):
    registry.register_sql_triple(spark)
    registry.register_python_triple(spark)
    numbers = [2**63 - 1, None, -(2**63), 0]
    df = create_literal_df(spark, [(n,) for n in numbers], "n BIGINT").coalesce(1)
    expected = [None if n is None else Decimal(3 * n) for n in numbers]
    result_df = df.selectExpr("triple_sql(n)", "triple_python(n)")
    assert result_df.collect() == [*zip(expected, expected)]


@pytest.mark.parametrize(
    "valid",
    [
        "[" + "1" * 1_001 + "]",
        '{"' + "k" * 50_001 + '": 1}',
        '[{"a": ' * 600 + "[]" + "}]" * 600,
    ],
    ids=["long number", "long key", "deep nesting"],
)
def test_valid_json_exceeding_parser_limits_raises_with_source_name(spark, valid):
    def parse(text):
        return to_json(variants.parse_json_strict(text, source=lit("big.json")))

    with pytest.raises(Exception, match="beyond the parser's limits in big.json"):
        apply_to_texts(spark, parse, [valid])
    malformed = [valid[:-1], valid + "x", valid[:-1] + "," + valid[-1]]
    assert apply_to_texts(spark, parse, malformed) == dict.fromkeys(malformed)
