"""Check table snapshots and change feeds against a sequential replay of the edits in Python."""

import random

import pytest
from pyspark.errors import SparkRuntimeException

from loadloom.literals import create_literal_df
from loadloom.operators.edits import FieldLog, RowLog
from loadloom.operators.join_view import JoinView
from loadloom.operators.keyless import diff_multisets, build_rollback_commit, rows_as_of
from loadloom.plans import roles, sales
from loadloom.plans.sales_view import SELLER_COLUMNS, VIEW_COLUMNS
from tests.replay import Replay
from tests.support import to_multiset


def build_join_view(spark, replay):
    sellers_df = replay.employees(spark).select("employee_id", *SELLER_COLUMNS)
    return JoinView(
        RowLog.of(replay.sales(spark), replay.sale_edits(spark), ["sale_id"]),
        FieldLog.of(sellers_df, replay.employee_edits(spark), ["employee_id"]),
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_join_view_changes_match_snapshot_diff(spark, seed):
    replay = Replay(random.Random(seed))
    view = build_join_view(spark, replay)
    columns = [*VIEW_COLUMNS, "action", "is_update"]
    assert to_multiset(view.changes().select("commit_no", *columns)) == to_multiset(
        (commit, *change)
        for commit in replay.commits
        for change in replay.view_changes(commit - 1, commit)
    )
    after, until = sorted(random.Random(seed).sample(replay.commits, 2))
    netted_view = view.until(until).netted(after)
    assert to_multiset(netted_view.changes().select(*columns)) == to_multiset(
        replay.view_changes(after, until)
    )
    assert to_multiset(netted_view.state().select(*VIEW_COLUMNS)) == to_multiset(
        replay.view(until)
    )


def test_snapshot_diff_emits_inserts_deletes_and_update_pairs(spark):
    old_df = create_literal_df(
        spark, [(1, "a", None), (1, "b", 2), (2, "a", 3)], "x INT, y STRING, v INT"
    )
    new_df = create_literal_df(
        spark, [(1, "a", None), (1, "b", None), (3, "a", 3)], old_df.schema
    )
    assert to_multiset(
        RowLog.between(old_df, new_df, ["x", "y"]).changes().drop("commit_no")
    ) == to_multiset(
        [
            (1, "b", 2, "DELETE", True, '{"x":1,"y":"b"}'),
            (1, "b", None, "INSERT", True, '{"x":1,"y":"b"}'),
            (2, "a", 3, "DELETE", False, '{"x":2,"y":"a"}'),
            (3, "a", 3, "INSERT", False, '{"x":3,"y":"a"}'),
        ]
    )


def test_snapshot_diff_raises_on_duplicate_key(spark):
    df = create_literal_df(spark, [(1, "a"), (1, "b")], "id INT, v STRING")
    with pytest.raises(SparkRuntimeException, match="key is not unique"):
        RowLog.between(df, df, ["id"]).changes().collect()


def test_until_raises_on_netted_log(spark):
    netted_view = build_join_view(spark, Replay(random.Random(1))).netted(after=3)
    with pytest.raises(ValueError, match="netted"):
        netted_view.until(12)


def test_keyless_table_truncate_reload_and_rollback(spark):
    statements = [
        (1, "insert", 1),
        (1, "insert", 1),
        (1, "insert", None),
        (2, "truncate", None),
    ]
    log_df = create_literal_df(
        spark, [*statements, (2, "insert", 1)], "commit_no INT, op STRING, id INT"
    )
    assert to_multiset(
        diff_multisets(rows_as_of(log_df, 1), rows_as_of(log_df))
    ) == to_multiset([(1, "DELETE", 1), (None, "DELETE", 1)])
    restored_log_df = log_df.union(build_rollback_commit(log_df, 1))
    assert to_multiset(rows_as_of(restored_log_df)) == to_multiset(
        [(1,), (1,), (None,)]
    )
    assert rows_as_of(restored_log_df, 2).collect() == [(1,)]
    assert rows_as_of(restored_log_df, 0).collect() == []


def test_apply_edits_is_idempotent(spark, warehouse):
    replay = Replay(random.Random(4))
    sales_table = sales.get_or_create_sales_table(warehouse, replay.sales(spark))
    employee_table = roles.get_or_create_employee_table(
        warehouse, replay.employees(spark)
    )
    for table, apply_edits, edits_df in (
        (sales_table, sales.apply_edits, replay.sale_edits(spark)),
        (employee_table, roles.apply_edits, replay.employee_edits(spark)),
    ):
        first_apply_version = apply_edits(table, edits_df)
        apply_edits(table, edits_df)
        assert (
            table.changes(first_apply_version).isEmpty()
            and not table.changes(1).isEmpty()
        )
