"""Check invariants and error bounds of reports with approximate or nondeterministic output."""

import json
from bisect import bisect_left, bisect_right
from math import sqrt

import pyarrow.parquet as pq

from loadloom.plans import milk, milk_reports, milk_sql, staff, wide
from tests.support import to_multiset, connect_duckdb


def test_json_records_match_source_rows(spark, data_dir):
    source = pq.read_table(f"{data_dir}/employees.parquet").to_pylist()
    expected = {
        r["employee_id"]: {k: v for k, v in r.items() if v is not None} for r in source
    }
    actual = staff.parquet_record_scan(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for employee_id, record, field_count, dept in actual:
        row = expected[employee_id]
        assert (json.loads(record), field_count, dept) == (
            row,
            len(row),
            row.get("dept"),
        )


def test_preview_returns_up_to_ten_source_rows(spark, data_dir):
    preview_df = milk_reports.milk_preview(spark, data_dir)
    preview_rows = to_multiset(preview_df)
    source_rows = to_multiset(
        milk.read_milkings(spark, data_dir).select(*preview_df.columns)
    )
    assert preview_rows <= source_rows
    assert preview_rows.total() == min(10, source_rows.total())


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        exact = dict(connection.sql(milk_sql.SORTED_MINUTES).fetchall())
    actual = milk_reports.centrifuge_minutes_percentiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (farm, len(minutes)) for farm, minutes in exact.items()
    )
    for farm, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95), estimates):
            ranks = range(
                bisect_left(exact[farm], estimate), bisect_right(exact[farm], estimate)
            )
            assert any(
                abs(rank + 1 - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    columns = pq.read_table(f"{data_dir}/wide_facts.parquet").to_pydict()
    actual = wide.wide_distinct_estimates(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(columns)
    for name, null_count, estimate in actual:
        distinct_count = len(set(columns[name]) - {None})
        assert null_count == columns[name].count(None)
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_random_table_passes_basic_randomness_checks(spark, data_dir):
    num_rows = pq.read_metadata(f"{data_dir}/wide_facts.parquet").num_rows
    actual = wide.random_wide_table(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (f"c{n}", num_rows, 0) for n in range(1, 101)
    )
    for row in actual:
        assert abs(row.negative_count - num_rows / 2) <= 3 * sqrt(num_rows)
        assert row.equal_next_count == 0
