"""Tests for exactly-once streaming results with incremental input and mid-batch failures.

The input files and their malformed lines are synthetic.
"""

import os
import random
import time
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from loadloom.literals import create_literal_df
from loadloom.plans.milk import SKIM_MILK_STEP, WHOLE_MILK_STEP
from loadloom.sources.folder import Folder
from loadloom.streaming import archives, dept_totals, feed, loads, milk, mirror
from loadloom.streaming.runner import warn_if_slower
from tests.replay import Replay
from tests.support import to_multiset, failing_write, write_files

COMMIT_BATCH_FILTERS = (
    lambda edit: edit["commit_no"] <= 9,
    lambda edit: edit["commit_no"] > 9,
)
# These batches overlap and ignore commit order, so some edits arrive twice or out of order.
ARRIVAL_BATCH_FILTERS = (
    lambda edit: edit["received_at"].month <= 3,
    lambda edit: edit["received_at"].month >= 3,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture(scope="module")
def replay():
    return Replay(random.Random(11))


def run_with_crash(publish_batch, start_query, failing_table, after_writing=False):
    """Publish two batches, inject a table write failure in the second, then restart the query."""
    publish_batch(0)
    start_query().awaitTermination()
    publish_batch(1)
    with failing_write(failing_table, after_writing=after_writing):
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_dumps_are_loaded_exactly_once(spark, warehouse, inbox):
    batches = [{"a b": "header\n1\n\n1\n", "c": "header\n2\n"}, {"d": "header\n3\n"}]
    folder = Folder(spark, write_files(inbox, {}))
    loads.start_dump_load(folder, warehouse).awaitTermination()
    assert warehouse.table(loads.DUMP_ROWS).read().isEmpty()
    run_with_crash(
        lambda batch_index: write_files(inbox, batches[batch_index]),
        lambda: loads.start_dump_load(folder, warehouse, files_per_batch=1),
        loads.DUMP_ROWS,
        after_writing=True,
    )
    loaded_df = warehouse.table(loads.DUMP_ROWS).read().dropna(subset="loaded_at")
    assert to_multiset(
        loaded_df.select("file_name", "file_row_number", "id")
    ) == to_multiset([("a b", 1, "1"), ("a b", 2, "1"), ("c", 1, "2"), ("d", 1, "3")])


def test_hidden_files_are_loaded_exactly_once(spark, warehouse, inbox):
    for files in (
        {"a.csv": "header\n1\n", "_b.csv": "header\n2\n"},
        {".c.csv": "header\n3\n"},
        {},
    ):
        folder = Folder(spark, write_files(inbox, files))
        loads.start_dump_load(folder, warehouse).awaitTermination()
    assert to_multiset(
        warehouse.read(loads.DUMP_ROWS).select("file_name", "id")
    ) == to_multiset([("a.csv", "1"), ("_b.csv", "2"), (".c.csv", "3")])


def test_file_with_old_modification_time_is_loaded(spark, warehouse, inbox):
    folder = Folder(spark, write_files(inbox, {"new": "header\n1\n"}))
    loads.start_dump_load(folder, warehouse).awaitTermination()
    write_files(inbox, {"old": "header\n2\n"})
    os.utime(inbox / "old", (1, 1))
    loads.start_dump_load(folder, warehouse).awaitTermination()
    assert warehouse.table(loads.DUMP_ROWS).read().count() == 2


def test_invalid_batch_file_does_not_stop_stream(spark, warehouse, inbox):
    valid_csv = "header\n1,a,b,c,d,e\n"
    invalid_csv = "header\n2,a,b,c,d,e\nx,a,b,c,d,e\n"
    batches = [
        {"a-1.csv": invalid_csv, "a-2.csv": valid_csv},
        {"b-1.csv": valid_csv, "c-1.csv": invalid_csv, "d-1.csv": " \n"},
    ]
    run_with_crash(
        lambda batch_index: write_files(inbox, batches[batch_index]),
        lambda: loads.start_batch_load(Folder(spark, str(inbox)), warehouse),
        loads.BATCH_ROWS,
    )
    assert warehouse.table(loads.BATCH_ROWS).read().collect() == [
        ("b-1.csv", 1, 1, *"abcd")
    ]
    report_df = warehouse.table(loads.BATCH_REPORT).read()
    assert to_multiset(report_df.select("file_name", "first_error")) == to_multiset(
        [
            ("a-1.csv", "bad_id"),
            ("b-1.csv", None),
            ("c-1.csv", "bad_id"),
            ("d-1.csv", None),
        ]
    )


def test_keyword_audit_accumulates_line_counts_across_batches(spark, warehouse, inbox):
    batches = [
        [("urgent 1", "x"), ("urgent 2", "x"), ("urgent 2", "x"), ("plain", "x")],
        [
            ("urgent 1", "x"),
            ("urgent 1", " "),
            *product(["urgent 2", "urgent 3", "plain"], "x"),
        ],
    ]
    keywords_df = create_literal_df(spark, [("urg_nt",), ("gent",)], "keyword STRING")
    lines_df = feed.read_feed(spark, str(inbox), loads.LINE_SCHEMA)
    run_with_crash(
        lambda batch_index: feed.publish(
            create_literal_df(spark, batches[batch_index], loads.LINE_SCHEMA),
            str(inbox),
        ),
        lambda: loads.start_keyword_audit(lines_df, keywords_df, warehouse),
        "streamed_keyword_audit",
        after_writing=True,
    )
    assert to_multiset(loads.get_keyword_audit_table(warehouse).read()) == to_multiset(
        [("urgent 1", 1), ("urgent 2", 2)]
    )


def test_keyword_audit_counts_lines_while_keyword_list_is_empty(
    spark, warehouse, inbox
):
    lines_df = feed.read_feed(spark, str(inbox), loads.LINE_SCHEMA)
    many_keywords = [(f"file {number}.",) for number in range(300)]
    for keywords in ([], many_keywords):
        feed.publish(
            create_literal_df(spark, [("file 7.", "x")] * 2, loads.LINE_SCHEMA),
            str(inbox),
        )
        keywords_df = create_literal_df(spark, keywords, "keyword STRING")
        loads.start_keyword_audit(lines_df, keywords_df, warehouse).awaitTermination()
    assert loads.get_keyword_audit_table(warehouse).read().collect() == [("file 7.", 3)]


@pytest.mark.parametrize("after_writing", [False, True])
def test_milk_totals_count_each_record_once(spark, warehouse, inbox, after_writing):
    run_fields = (
        "2024-01-01 06:00:00",
        "2024-01-01 07:30:00",
        "12.5",
        None,
        None,
        None,
    )
    records = [
        ("milk_data.csv", None, "1", fat, None, *run_fields)
        for fat in ("1", "3", "n/a")
    ]
    stream_df = feed.read_feed(spark, str(inbox), milk.RECORD_SCHEMA)
    run_with_crash(
        lambda _: feed.publish(
            create_literal_df(spark, records, milk.RECORD_SCHEMA), str(inbox)
        ),
        lambda: milk.start_enrichment(stream_df, warehouse),
        milk.TOTALS,
        after_writing,
    )
    assert warehouse.table(milk.ENRICHED).read().count() == 6
    assert to_multiset(warehouse.table(milk.TOTALS).read()) == to_multiset(
        [
            (None, SKIM_MILK_STEP, 2, 180, Decimal("37.50")),
            (None, WHOLE_MILK_STEP, 2, None, None),
        ]
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_role_changes_are_archived_by_commit(
    spark, warehouse, inbox, replay, after_writing
):
    edits_df = feed.read_feed(spark, str(inbox), feed.EMPLOYEE_EDIT_SCHEMA)

    def publish_batch(batch_index):
        feed.publish(
            replay.employee_edits(spark, COMMIT_BATCH_FILTERS[batch_index]), str(inbox)
        )

    def start_query():
        return archives.start_role_archive(edits_df, replay.employees(spark), warehouse)

    run_with_crash(publish_batch, start_query, "role_changes_employees", after_writing)
    publish_batch(0)
    start_query().awaitTermination()
    assert to_multiset(warehouse.table(archives.ROLE_CHANGES).read()) == to_multiset(
        (commit, *change)
        for commit in replay.commits
        for change in replay.role_changes(commit - 1, commit)
    )


def test_unapplied_late_edit_fails_stream(spark, warehouse, inbox, replay):
    edits_df = feed.read_feed(spark, str(inbox), feed.EMPLOYEE_EDIT_SCHEMA)

    def publish_and_process(*edit):
        feed.publish(
            create_literal_df(spark, [edit], feed.EMPLOYEE_EDIT_SCHEMA), str(inbox)
        )
        archives.start_role_archive(
            edits_df, replay.employees(spark), warehouse
        ).awaitTermination()

    publish_and_process(2, 2, "update", 1, "dept", "Legal")
    with pytest.raises(
        StreamingQueryException, match="after commit 2 and was never applied"
    ):
        publish_and_process(1, 1, "delete", 1, None, None)


def build_combined_edits(spark, replay, edit_filter):
    sale_edits_df = replay.sale_edits(spark, edit_filter)
    return feed.combine_edits(sale_edits_df, replay.employee_edits(spark, edit_filter))


def test_deletions_are_archived_by_commit(spark, warehouse, inbox, replay):
    edits_df = feed.read_feed(spark, str(inbox), feed.COMBINED_SCHEMA)
    initial_dfs = (replay.sales(spark), replay.employees(spark))
    archive_name = archives.DELETED_SALES

    def start_query():
        return archives.start_deletion_archive(edits_df, *initial_dfs, warehouse)

    run_with_crash(
        lambda batch_index: feed.publish(
            build_combined_edits(spark, replay, COMMIT_BATCH_FILTERS[batch_index]),
            str(inbox),
        ),
        start_query,
        "deleted_sales_sales",
    )
    version = warehouse.table(archive_name).version()
    start_query().awaitTermination()
    assert warehouse.table(archive_name).version() == version
    assert to_multiset(
        warehouse.table(archive_name).read().drop("row_id", "deleted_at")
    ) == to_multiset(
        (commit, *change)
        for commit in replay.commits
        for change in replay.view_changes(commit - 1, commit)
        if "DELETE" in change
    )


def test_insert_only_batch_updates_state_without_archiving(
    spark, warehouse, inbox, replay
):
    edits_df = feed.read_feed(spark, str(inbox), feed.COMBINED_SCHEMA)
    initial_dfs = replay.sales(spark), replay.employees(spark)
    for commit, op, expected_rows in ((1, "insert", []), (2, "delete", [(900,)])):
        sale_edit_df = create_literal_df(
            spark, [(commit, commit, op, 1, 900, None)], feed.SALE_EDIT_SCHEMA
        )
        feed.publish(
            feed.combine_edits(sale_edit_df, replay.employee_edits(spark).limit(0)),
            str(inbox),
        )
        archives.start_deletion_archive(
            edits_df, *initial_dfs, warehouse
        ).awaitTermination()
        assert (
            warehouse.read(archives.DELETED_SALES).select("sale_id").collect()
            == expected_rows
        )


def test_live_archive_writes_net_deletions_within_one_minute(
    spark, warehouse, inbox, replay
):
    edits_df = feed.read_feed(spark, str(inbox), feed.COMBINED_SCHEMA)
    query = archives.start_live_deletion_archive(
        edits_df,
        replay.sales(spark),
        replay.employees(spark),
        warehouse,
        timedelta(seconds=0.2),
    )
    archive = warehouse.table(archives.LIVE_DELETED_SALES)
    try:
        for edit_filter in COMMIT_BATCH_FILTERS:
            version, deadline = archive.version(), time.monotonic() + 60
            feed.publish(build_combined_edits(spark, replay, edit_filter), str(inbox))
            while archive.version() == version:
                assert not query.awaitTermination(0.2) and time.monotonic() < deadline
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(archive.read().drop("row_id", "deleted_at")) == to_multiset(
        (end_commit, *change)
        for start_commit, end_commit in ((-99, 9), (9, replay.commits[-1]))
        for change in replay.view_changes(start_commit, end_commit)
        if "DELETE" in change
    )


def test_slow_batch_logs_warning(caplog):
    warn_if_slower(lambda *_: time.sleep(0.01), timedelta(0))(None, "slow-1")
    assert "slow-1" in caplog.text


def test_sales_mirror_handles_out_of_order_edits(spark, warehouse, inbox, replay):
    edits_df = feed.read_feed(spark, str(inbox), feed.SALE_EDIT_SCHEMA)
    run_with_crash(
        lambda batch_index: feed.publish(
            replay.sale_edits(spark, ARRIVAL_BATCH_FILTERS[batch_index]), str(inbox)
        ),
        lambda: mirror.start_sales_mirror(edits_df, replay.sales(spark), warehouse),
        "sales_mirror",
        after_writing=True,
    )
    assert to_multiset(mirror.SalesMirror(warehouse).read()) == to_multiset(
        replay.sales_after(replay.commits[-1])
    )


@pytest.mark.parametrize("crash_at", ["dept_totals_sellers", "dept_totals_sales"])
def test_dept_totals_handle_out_of_order_edits_from_both_feeds(
    spark, warehouse, inbox, replay, crash_at
):
    sale_edits_df = feed.read_feed(spark, f"{inbox}/sales", feed.SALE_EDIT_SCHEMA)
    employee_edits_df = feed.read_feed(
        spark, f"{inbox}/staff", feed.EMPLOYEE_EDIT_SCHEMA
    )
    initial_dfs = replay.sales(spark), replay.employees(spark)

    def publish_batch(batch_index):
        feed.publish(
            replay.sale_edits(spark, ARRIVAL_BATCH_FILTERS[batch_index]),
            f"{inbox}/sales",
        )
        feed.publish(
            replay.employee_edits(spark, ARRIVAL_BATCH_FILTERS[batch_index]),
            f"{inbox}/staff",
        )

    run_with_crash(
        publish_batch,
        lambda: dept_totals.start_dept_totals(
            sale_edits_df, employee_edits_df, *initial_dfs, warehouse
        ),
        crash_at,
    )
    sellers_by_dept = defaultdict(list)
    amounts_by_dept = defaultdict(list)
    for _, seller, _, dept, amount in replay.view(replay.commits[-1]):
        sellers_by_dept[dept].append(seller)
        amounts_by_dept[dept] += [] if amount is None else [amount]
    assert to_multiset(dept_totals.read_dept_totals(warehouse)) == to_multiset(
        (
            dept,
            len(sellers),
            len(set(sellers)),
            sum(amounts_by_dept[dept]) if amounts_by_dept[dept] else None,
        )
        for dept, sellers in sellers_by_dept.items()
    )
