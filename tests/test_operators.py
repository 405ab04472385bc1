"""Compare the generic operators with plain Python on inputs with skewed and null keys."""

import random
import re
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, spark_partition_id
from pyspark.sql.types import StructType

from loadloom.literals import create_literal_df
from loadloom.operators.conform import cast_or_fail, validate_rows, align_to_schema
from loadloom.operators.intervals import count_points_within
from loadloom.operators.joins import (
    MAX_HOT_KEYS,
    SLICE_BUDGET,
    find_hot_keys,
    salted_join,
)
from loadloom.operators.keywords import KeywordMatcher
from loadloom.operators.mutations import (
    UpdateStep,
    apply_steps,
    count_changed,
    delete_where,
    update_where,
)
from loadloom.operators.numbering import number_rows, running_sums
from loadloom.operators.ordered_lists import (
    collect_in_order,
    concat_in_order,
    concat_in_parts,
)
from loadloom.operators.projection import column_at, group_by_all, star
from tests import odd_data
from tests.support import to_multiset


@pytest.fixture(scope="module")
def grouped():
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", None, f"g{n % 40}"]), n) for n in range(600)]
    return rng.sample(rows, len(rows))


def test_numbers_rows_globally_and_within_groups(cluster, grouped):
    df = create_literal_df(cluster, grouped, "g STRING, n INT")
    numbered_df = number_rows(
        number_rows(df, [desc("n")], "all"), ["n"], "own", within=["g"]
    )
    assert to_multiset(numbered_df) == to_multiset(
        (g, n, 600 - n, sum(h == g and m <= n for h, m in grouped)) for g, n in grouped
    )


def test_running_sums_accumulate_across_blocks(cluster, grouped):
    df = create_literal_df(cluster, grouped, "g STRING, n INT")
    sums_df = running_sums(
        df, {"total": col("n")}, ["g"], ["n"], block=floor(col("n") / 25)
    )
    assert to_multiset(sums_df) == to_multiset(
        (g, n, sum(m for h, m in grouped if h == g and m <= n)) for g, n in grouped
    )


def test_collect_and_concat_preserve_order_across_range_partitions(cluster, grouped):
    rows = [
        (g, n, None if 100 < n < 400 or g == "g1" else str(n % 7) * (n % 2))
        for g, n in grouped
    ]
    df = create_literal_df(cluster, rows, "g STRING, n INT, v STRING")
    sorted_rows = sorted(rows, key=lambda row: row[1])
    expected = {
        g: [v for h, _, v in sorted_rows if h == g and v is not None]
        for g, _ in grouped
    }
    assert dict(collect_in_order(df, "v", ["n"], ["g"]).collect()) == expected
    assert to_multiset(concat_in_order(df, "v", "+", ["n"], ["g"])) == to_multiset(
        (g, "+".join(values), len(values)) for g, values in expected.items()
    )


def test_concat_in_parts_bounds_part_size_for_skewed_groups(cluster, grouped):
    df = create_literal_df(
        cluster, [(g, n, str(n)) for g, n in grouped], "g STRING, n INT, v STRING"
    )
    parts = (
        concat_in_parts(df, "v", "+", ["n"], ["g"], per_part=7)
        .orderBy("part_no")
        .collect()
    )
    assert max(part.value_count for part in parts) == 7
    for group in ("hot", None, "g1"):
        expected = "+".join(str(n) for n in sorted(n for g, n in grouped if g == group))
        assert "+".join(part.part_text for part in parts if part.g == group) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_and_matches_plain_join(cluster, grouped, how):
    fact_df = create_literal_df(cluster, grouped, "g STRING, n INT")
    dim_rows = [("hot", "x"), ("hot", "y"), ("g1", "z"), (None, "never")]
    dim_df = create_literal_df(cluster, dim_rows, "g STRING, name STRING")
    hot_keys = find_hot_keys(fact_df, "g")
    joined_df = salted_join(fact_df, dim_df, "g", ["n"], hot_keys, how)
    assert hot_keys["hot"] > hot_keys[None] > 50
    assert to_multiset(joined_df) == to_multiset(fact_df.join(dim_df, "g", how))
    partition_counts = to_multiset(joined_df.select("g", spark_partition_id()))
    for key in {g for g, _ in partition_counts} & {"hot", None}:
        key_counts = [count for (g, _), count in partition_counts.items() if g == key]
        assert max(key_counts) < sum(key_counts) / 2


def test_salting_replication_is_bounded_regardless_of_data_size(spark):
    hot_keys = find_hot_keys(spark.range(30_000), "id", weight=col("id") * 10**9)
    assert len(hot_keys) == MAX_HOT_KEYS
    assert sum(hot_keys.values()) <= MAX_HOT_KEYS + SLICE_BUDGET


def test_counts_points_within_intervals(cluster):
    rng = random.Random(2)
    points = [(rng.choice("aab"), rng.randrange(40)) for _ in range(200)]
    intervals = [
        (rng.choice("abc"), *rng.choices(range(-2, 42), k=2)) for _ in range(200)
    ]
    counts_df = count_points_within(
        create_literal_df(cluster, intervals * 2, "g STRING, start INT, end INT"),
        create_literal_df(cluster, points, "g STRING, at INT"),
        within=["g"],
        block_of=lambda at: floor(at / 5),
    )
    assert to_multiset(counts_df) == to_multiset(
        (g, start, end, sum(h == g and start <= at <= end for h, at in points))
        for g, start, end in set(intervals)
    )


def test_interval_counts_handle_any_length_and_null_or_empty_groups(cluster):
    # Endpoints fall in the same block, in adjacent blocks, or a few to thousands of blocks apart.
    bounds = [-9_000, -3, -1, 0, 1, 2, 3, 4, 7, 2_047, 2_048, 9_000]
    intervals = [
        (g, start, end)
        for g in ("a", None, "bare")
        for start in bounds
        for end in bounds
    ]
    points = [
        (g, at)
        for g in ("a", None, "no intervals")
        for at in [*bounds[::2], *bounds[::3], 5]
    ]
    intervals_df = create_literal_df(
        cluster, intervals * 2, "g STRING, start INT, end INT"
    )
    points_df = create_literal_df(cluster, points, "g STRING, at INT")

    def count_points(intervals_df, points_df):
        return to_multiset(
            count_points_within(
                intervals_df, points_df, ["g"], lambda at: floor(at / 2)
            )
        )

    assert count_points(intervals_df, points_df) == to_multiset(
        (g, start, end, sum(h == g and start <= at <= end for h, at in points))
        for g, start, end in intervals
    )
    assert count_points(intervals_df, points_df.limit(0)) == to_multiset(
        (*interval, 0) for interval in intervals
    )
    assert not count_points(intervals_df.limit(0), points_df)


@pytest.mark.parametrize("unused", [0, 500])
@pytest.mark.parametrize(
    "extra", [[], ["", "%", "__", "x" * 40]], ids=["plain", "matching_all"]
)
def test_keyword_matches_are_independent_of_list_size(
    cluster, monkeypatch, unused, extra
):
    monkeypatch.setattr("loadloom.operators.keywords.UNANCHORED_PER_BLOCK", 5)
    keywords = [*odd_data.KEYWORDS, *extra, *(f"unused {n}" for n in range(unused))]
    files = odd_data.FILES["dumps"]
    texts = sorted({"", "a" * 5_000, "redo\nfinal", *files, *sum(files.values(), [])})
    wildcards = {"_": ".", "%": ".*"}
    expected = {
        (row_id or None, text, keyword, keyword in text)
        for row_id, text in enumerate(texts)
        for keyword in set(keywords) - {None}
        if all(segment in text for segment in re.split("[_%]", keyword))
        and re.search(
            "".join(wildcards.get(c, re.escape(c)) for c in keyword), text, re.DOTALL
        )
    }
    df = create_literal_df(cluster, enumerate(texts), "id INT, text STRING").replace(
        0, None
    )
    keywords_df = create_literal_df(
        cluster, [(keyword,) for keyword in keywords], "keyword STRING"
    )
    matcher = KeywordMatcher(keywords_df)
    assert to_multiset(matcher.hits(df, "text")) == to_multiset(expected)
    literal_match_ids = {row_id for row_id, _, _, is_literal in expected if is_literal}
    assert to_multiset(matcher.matching(df, "text")) == to_multiset(
        {(row_id, text, row_id in literal_match_ids) for row_id, text, _, _ in expected}
    )


def test_null_only_keyword_list_matches_nothing(spark):
    matcher = KeywordMatcher(create_literal_df(spark, [(None,)], "keyword STRING"))
    df = create_literal_df(spark, [("a",)], "text STRING")
    assert matcher.matching(df, "text").isEmpty()


def test_update_reads_original_values_and_later_steps_read_updated_values(spark):
    df = create_literal_df(
        spark, [(1, 2, None), (None, 3, "old")], "a INT, b INT, stamp STRING"
    )
    swap = {"a": col("b"), "b": col("a")}
    assert update_where(df, col("a") == 1, swap).collect() == [
        (2, 1, None),
        (None, 3, "old"),
    ]
    assert delete_where(df, col("a") == 1).collect() == [(None, 3, "old")]
    steps = [
        UpdateStep("swap", col("a") == 1, swap),
        UpdateStep("clear", col("a") == 2, {"b": lit(None)}),
    ]
    assert apply_steps(df, steps, "stamp", "9:00").first() == (2, None, "clearat9:00")
    assert to_multiset(count_changed(df, steps, "stamp", "")) == to_multiset(
        [(1, "swap", 1), (2, "clear", 1)]
    )
    with pytest.raises(ValueError, match="no such column: c"):
        update_where(df, lit(True), {"c": lit(1)})


def test_star_excludes_then_renames_in_place(spark):
    df = create_literal_df(spark, [(1, 2, 3)], "a INT, `b.c` INT, d INT")
    assert df.select(*star(df, exclude=["A"], rename={"B.C": "b"})).columns == [
        "b",
        "d",
    ]
    assert group_by_all(df, ["d"], F.sum("d")).collect() == [(1, 2, 3)]
    for invalid_kwargs in (
        {"exclude": ["e"]},
        {"exclude": ["a"], "rename": {"a": "b"}},
    ):
        with pytest.raises(ValueError, match="no such column"):
            star(df, **invalid_kwargs)
    with pytest.raises(ValueError, match="outside"):
        column_at(df, 0)


def test_align_to_schema_respects_case_sensitivity(spark):
    schema = StructType.fromDDL("id BIGINT, name STRING")
    df = create_literal_df(spark, [("Ann", 0, 1)], "NAME STRING, extra INT, id BIGINT")
    assert align_to_schema(df, schema).collect() == [(1, "Ann")]
    assert align_to_schema(df, schema, case_sensitive=True).collect() == [(1, None)]
    ambiguous_df = df.toDF("name", "ID", "id")
    assert align_to_schema(ambiguous_df, schema, case_sensitive=True).collect() == [
        (1, "Ann")
    ]
    with pytest.raises(ValueError, match="ID, id all match id"):
        align_to_schema(ambiguous_df, schema)


def test_validates_rows_against_schema(spark):
    schema = StructType.fromDDL("id INT NOT NULL, code VARCHAR(2), count INT")
    rows = [
        ("1", "ab", Decimal("4.5"), "f"),
        (None, "abc", None, "f"),
        ("3000000000", None, None, "f"),
    ]
    df = create_literal_df(
        spark, rows, "id STRING, code STRING, count DECIMAL(3,1), file STRING"
    )
    valid_df, rejected_df = validate_rows(df, schema)
    assert valid_df.collect() == [(1, "ab", 5, "f")]
    assert {row.id: row.violations for row in rejected_df.collect()} == {
        None: [("id", "missing", None), ("code", "too_long", 3)],
        "3000000000": [("id", "bad", None)],
    }
    with pytest.raises(SparkRuntimeException, match="row refused"):
        cast_or_fail(df, schema).collect()
