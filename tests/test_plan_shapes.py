"""Check the physical plan properties that affect performance on a large cluster."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, spark_partition_id

from loadloom.literals import create_literal_df
from loadloom.operators.conform import require_unique_key
from loadloom.operators.edits import FieldLog, RowLog
from loadloom.operators.intervals import count_points_within
from loadloom.operators.join_view import JoinView
from loadloom.operators.joins import covering_ranges, is_in_keys
from loadloom.plans import (
    batches,
    dumps,
    keywords,
    milk_reports,
    monarchs,
    roles,
    sales_view,
    spans,
    tripling,
    wide,
)
from loadloom.scratch import materialize
from loadloom.session import settings
from loadloom.sources.csv import CsvFormat
from loadloom.sources.folder import Folder
from loadloom.sources.loading import get_loaded_rows
from loadloom.sources.multiline import read_data_records
from loadloom.sources.stage import LineTable
from loadloom.streaming import feed
from loadloom.streaming.mirror import SalesMirror
from tests.support import (
    CLUSTER_LIKE_CONF,
    to_multiset,
    get_executed_plan,
    get_fixture_dir,
    get_shuffle_write_bytes,
    sum_task_metric,
    write_files,
)


def get_report_plan(spark, report):
    with settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.maxMetadataStringLength": 1_000}
    ):
        return get_executed_plan(report(spark, get_fixture_dir("sf0.001")))


@pytest.mark.parametrize(
    "report",
    [
        keywords.keyword_line_search,
        keywords.keyword_usage,
        milk_reports.milkings_during_runs,
        roles.employee_role_history,
        sales_view.vanished_sales_by_dept,
        sales_view.view_pending_changes,
        tripling.triple_sql_function,
    ],
)
def test_plan_has_no_nested_loop_join_python_udf_or_single_partition(spark, report):
    plan = get_report_plan(spark, report)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan)


def test_business_days_need_no_join_or_shuffle(spark):
    assert "Exchange" not in get_report_plan(spark, spans.span_business_days)


def test_scans_use_column_pruning_and_predicate_pushdown(spark):
    plan = get_report_plan(spark, wide.wide_sum_by_position)
    assert "ReadSchema: struct<c1:bigint,c2:bigint,c3:bigint,c100:bigint>" in plan
    plan = get_report_plan(spark, sales_view.sales_view_as_of)
    assert "ReadSchema: struct<employee_id:bigint,dept:string,last_name:string>" in plan
    assert re.search(
        r"PushedFilters: .*In\(field_name.*LessThanOrEqual\(commit_no,12\)", plan
    )


def test_large_file_is_split_across_partitions_when_report_is_not_broadcast(spark):
    lines_df = spark.range(200_000).selectExpr(
        "'huge' AS file_name", "id AS file_row_number"
    )
    report_df = create_literal_df(
        spark,
        [("huge", "LOADED", 200_000), ("bad", "SKIPPED", 1)],
        "file_name STRING, status STRING, rows_parsed BIGINT",
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        by_partition = get_loaded_rows(lines_df, report_df).groupBy(
            spark_partition_id()
        )
        partition_counts = dict(by_partition.count().collect())
    assert sum(partition_counts.values()) == 200_000
    assert max(partition_counts.values()) < 100_000


def test_small_batch_does_not_shuffle_stored_tables(spark, warehouse):
    ids_df = spark.range(200_000).selectExpr("id AS sale_id", "id AS employee_id")
    sales_df = ids_df.withColumn("sale_amount", lit(1).cast("decimal(10,2)"))
    staff = roles.get_or_create_employee_table(
        warehouse, ids_df.selectExpr("employee_id", "'a' AS dept")
    )
    mirror = SalesMirror(warehouse)
    mirror.create_if_absent(sales_df)
    for table in (staff, mirror.table):
        table.upsert(table.read().where("employee_id < 20000"))
    edit_df = materialize(
        spark.sql(
            """SELECT *, 1 AS commit_no, 1L AS edit_id, 'update' AS op,
                      'dept' AS field_name, 'b' AS new_value
               FROM {sales} LIMIT 1""",
            sales=sales_df,
        )
    )
    staff_log = FieldLog.of(staff.read(), edit_df, ["employee_id"])
    jobs = {
        "join changes": JoinView(
            RowLog.of(mirror.read(), edit_df, ["sale_id"]), staff_log
        ).changes,
        "role changes": staff_log.changes,
        "field update": staff_log.outcome,
        "mirror": lambda: mirror.revisions(edit_df),
    }
    shuffle_bytes = {}
    # The edit fits under this broadcast threshold, while the earlier writes do not.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        for name, job in jobs.items():
            baseline = get_shuffle_write_bytes(spark)
            assert job().collect()
            shuffle_bytes[name] = get_shuffle_write_bytes(spark) - baseline
    assert max(shuffle_bytes.values()) < 1_000_000, shuffle_bytes


def test_single_edit_per_table_scans_small_fraction_of_rows(spark, warehouse):
    num_rows = 2_000_000
    sales = warehouse.keyed_table("sold", ["sale_id"], clustered_by=["employee_id"])
    staff = warehouse.keyed_table(
        "staff", ["employee_id"], clustered_by=["employee_id"]
    )
    ids_df = spark.range(num_rows).selectExpr(
        "id AS sale_id", f"id * 7919 % {num_rows} AS employee_id"
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        sales.create_if_absent(ids_df, trusted=True)
        staff.create_if_absent(
            ids_df.selectExpr("employee_id", "'a' AS dept"), trusted=True
        )
    edit_df = spark.sql(
        """SELECT 77L AS sale_id, 5L AS employee_id, 1 AS commit_no, 1L AS edit_id, 'update' AS op,
                  'dept' AS field_name, 'b' AS new_value"""
    )
    view = JoinView(
        RowLog.of(sales.read(), edit_df, ["sale_id"]),
        FieldLog.of(staff.read(), edit_df, ["employee_id"]),
    )
    baseline = sum_task_metric(spark, "recordsRead")
    assert view.changes().count() == 4
    assert sum_task_metric(spark, "recordsRead") - baseline < 2 * num_rows / 5


def test_filter_on_many_clustered_keys_scans_small_fraction_of_rows(spark):
    stored_df = materialize(spark.range(2_000_000))
    keys_df = materialize(spark.range(3_000).selectExpr("id % 3 * 900000 + id AS id"))
    baseline = sum_task_metric(spark, "recordsRead")
    assert stored_df.where(is_in_keys(keys_df)).count() == 3_000
    assert sum_task_metric(spark, "recordsRead") - baseline < 2_000_000 / 10


@pytest.mark.parametrize("count", [0, 256, 257, 10_000, 10_001])
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_key_filter_matches_semi_join(spark, count, kind):
    def generate_ids(end, step):
        return spark.range(0, end, step).selectExpr(
            f"{kind}((id - 99) * id * 30000) AS id"
        )

    stored_df = materialize(generate_ids(21_000, 1))
    keys_df = generate_ids(2 * count, 2)
    assert to_multiset(stored_df.where(is_in_keys(keys_df))) == to_multiset(
        stored_df.join(keys_df, "id", "left_semi")
    )


def test_covering_ranges_split_at_largest_gaps():
    keys = [90, 1, 2, 10, 50]
    assert covering_ranges(keys, limit=3, min_gap=1) == [(1, 10), (50, 50), (90, 90)]
    assert covering_ranges(keys, limit=9, min_gap=40) == [(1, 90)]
    assert covering_ranges([], limit=3, min_gap=1) == []


def test_compaction_keeps_latest_edit_per_key_and_commit(spark):
    edits_df = spark.range(10_000).selectExpr(
        "id AS edit_id", "int(id % 2) AS commit_no", "'update' AS op"
    )
    batch_df = feed.combine_edits(
        edits_df.selectExpr("*", "7L AS sale_id", "edit_id AS employee_id"),
        edits_df.selectExpr(
            "*", "7L AS employee_id", "'dept' AS field_name", "'a' AS new_value"
        ),
    )
    assert to_multiset(
        feed.compact_edits(batch_df).select("edited_table", "edit_id")
    ) == to_multiset(
        (table, edit_id)
        for table in ("sales", "employees")
        for edit_id in (9_998, 9_999)
    )


@pytest.mark.parametrize("load", ["batches", "dumps"])
def test_load_scans_files_only_to_count_and_validate(spark, warehouse, tmp_path, load):
    text = "header\n" + f"1,a,b,{'c' * 1_000},,e\n" * 2_000
    folder = Folder(
        spark, write_files(tmp_path / "landing", {"week3_data-1.csv": text})
    )
    baseline = sum_task_metric(spark, "bytesRead")
    with settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        is_batch = load == "batches"
        df = (
            batches.load_for_session(folder)
            if is_batch
            else dumps.load_typed(folder, warehouse)
        )
        assert df.count() == 2_000
    assert sum_task_metric(spark, "bytesRead") - baseline < 2.5 * len(text)


@pytest.mark.parametrize(
    ("gaps", "passes", "moves"),
    [((" ", " "), 3, 0), (("\n", "\n"), 5, 3), ((" ", "\n"), 5, 2)],
)
def test_reader_limits_scans_and_shuffles_only_to_merge_lines(
    spark, tmp_path, gaps, passes, moves
):
    randbytes = random.Random(1).randbytes
    files = {
        str(n): "".join(
            f'"{randbytes(250).hex()}{sep}{randbytes(250).hex()}"\n'
            for _ in range(1_000)
        )
        for n, sep in enumerate(gaps)
    }
    folder = Folder(spark, write_files(tmp_path, files))
    text = "".join(files.values())
    read_baseline = sum_task_metric(spark, "recordsRead")
    shuffle_baseline = get_shuffle_write_bytes(spark)
    assert len(read_data_records(folder, CsvFormat(quote='"')).collect()) == 2_000
    assert sum_task_metric(spark, "recordsRead") - read_baseline < (
        passes + 0.5
    ) * text.count("\n")
    assert get_shuffle_write_bytes(spark) - shuffle_baseline < (moves + 0.5) * len(text)


def test_documents_are_written_once(spark, warehouse):
    files_df = spark.range(100).selectExpr(
        "string(id) AS file_name", "repeat('[]', id % 3) AS src"
    )
    baseline = sum_task_metric(spark, "recordsWritten")
    monarchs.ingest_raw_documents(files_df, warehouse)
    assert sum_task_metric(spark, "recordsWritten") - baseline == 100


def test_line_text_is_shuffled_only_for_duplicate_ids(spark):
    payload_sql = "array_join(transform(sequence(1, 16), n -> sha2(string(id * 16 + n), 256)), '')"
    lines_df = spark.range(5_000).selectExpr(
        "'a' AS file_name",
        "id AS line_pos",
        f"concat(id % 4990, ',', {payload_sql}) AS line",
    )
    stage = LineTable(materialize(lines_df))
    baseline = get_shuffle_write_bytes(spark)
    assert dumps.find_duplicate_ids(stage).count() == 9
    assert get_shuffle_write_bytes(spark) - baseline < 500_000


def test_short_interval_counts_have_bounded_shuffle_size(spark):
    num_rows = 200_000
    points_df = materialize(
        spark.range(num_rows).selectExpr("string(id % 500) AS g", "id AS at")
    )
    intervals_df = points_df.selectExpr("g", "at AS start", "at + 600 AS end")
    baseline = get_shuffle_write_bytes(spark)
    with settings(spark, CLUSTER_LIKE_CONF):
        counts_df = count_points_within(
            intervals_df, points_df, ["g"], lambda at: floor(at / 1_000)
        )
        assert counts_df.agg(F.sum("point_count")).first()[0] == 2 * num_rows - 500
    assert get_shuffle_write_bytes(spark) - baseline < 130 * num_rows


def test_snapshot_is_shuffled_once_for_uniqueness_check_and_diff(cluster):
    old_df, new_df = (
        materialize(cluster.range(n).selectExpr("string(id) AS v", "id"))
        for n in (5, 9)
    )
    diff = RowLog.between(old_df, require_unique_key(new_df, ["id"]), ["id"])
    assert get_executed_plan(diff.edits).count("Exchange") == 2
