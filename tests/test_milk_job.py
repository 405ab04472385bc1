"""Tests for the milk update job under failures, reloads and retries."""

from datetime import UTC, datetime

import pytest

from loadloom.plans import milk
from loadloom.sources.folder import Folder
from tests.support import (
    to_multiset,
    failing_write,
    get_fixture_dir,
    sum_task_metric,
    write_files,
)

RUN_TIME = datetime(2024, 7, 1, 12, tzinfo=UTC)
RECORDS_CSV = """header
2024-01-01 05:00:00,1,3.0,F,2024-01-01 06:00:00,2024-01-01 07:30:00,12.5,,,
2024-01-01 05:00:00,2,1,F,2024-01-01 06:00:59,2024-01-01 07:30:00,12.5,,,
2024-01-01 05:00:00,3,,F,,,,,,by hand
"""


@pytest.fixture
def job(spark, tmp_path, warehouse):
    files = {"milk_data_1.csv": RECORDS_CSV, "milk_data_1.csv.bak": RECORDS_CSV}
    job = milk.MilkJob(warehouse)
    job.load(
        milk.read_milk_files(Folder(spark, write_files(tmp_path / "landing", files)))
    )
    return job


@pytest.mark.parametrize("crash_at", ["milkings", "milk_step_audit"])
def test_retries_are_idempotent_for_table_and_audit(job, crash_at):
    for _ in range(2):
        with failing_write(crash_at), pytest.raises(OSError):
            job.run(RUN_TIME, zone="America/New_York")
    for _ in range(2):
        job.run(RUN_TIME, zone="America/New_York")
    assert job.milkings.version() == 2
    assert to_multiset(job.milkings.read().select(*milk.FIELDS[-4:])) == to_multiset(
        [
            (None, None, None, "whole_milk_updates_3at2024-07-01 08:00:00"),
            ("12.5", "18.75", "90", "skim_milk_updates_1or2at2024-07-01 08:00:00"),
            (None, None, None, "by hand"),
        ]
    )
    assert [row.row_count for row in job.step_audit().collect()] == [1, 1]
    assert [
        (row.attempt, row.state, bool(row.error)) for row in job.history().collect()
    ] == [
        (4, "SUCCEEDED", False),
        (3, "SUCCEEDED", False),
        (2, "FAILED", True),
        (1, "FAILED", True),
    ]


def test_failed_run_leaves_table_unchanged(job):
    with failing_write("milkings"), pytest.raises(OSError):
        job.run(RUN_TIME)
    assert [row.state for row in job.history().collect()] == ["FAILED"]
    assert job.milkings.version() == 1


def test_rerun_after_reload_updates_new_rows(job):
    original_df = job.milkings.read()
    job.run(RUN_TIME)
    updated_rows = to_multiset(job.milkings.read())
    job.load(original_df.union(original_df))
    job.run(RUN_TIME)
    assert to_multiset(job.milkings.read()) == updated_rows + updated_rows
    assert [row.row_count for row in job.step_audit().collect()] == [2, 2]


@pytest.mark.parametrize("copies", [0, 100])
def test_run_scans_table_once_for_update_and_audit(spark, job, copies):
    job.load(job.milkings.read().crossJoin(spark.range(copies)).drop("id"))
    baseline = sum_task_metric(spark, "recordsRead")
    job.run(RUN_TIME)
    assert sum_task_metric(spark, "recordsRead") - baseline == 3 * copies
    assert [row.row_count for row in job.step_audit().collect()] == [copies, copies]
    assert job.milkings.read().columns == list(milk.FIELDS)


def test_run_rejects_naive_datetime(warehouse):
    with pytest.raises(ValueError, match="time zone"):
        milk.MilkJob(warehouse).run(datetime(2024, 7, 1))


def test_history_lists_latest_run_first(spark):
    history = milk.milk_run_history(spark, get_fixture_dir("sf0.001")).collect()
    assert [row.scheduled_time.astimezone(UTC) for row in history] == [
        *milk.REPORTED_RUNS
    ][::-1]
    assert all(
        row.state == "SUCCEEDED" and row.started_at < row.completed_at
        for row in history
    )
