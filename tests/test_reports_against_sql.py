"""Compare each deterministic report with its DuckDB query on typical, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadloom.plans import (
    batches,
    batches_sql,
    dumps,
    dumps_sql,
    fragments,
    fragments_sql,
    ice_creams,
    ice_creams_sql,
    keywords,
    keywords_sql,
    milk,
    milk_reports,
    milk_sql,
    monarchs,
    monarchs_sql,
    roles,
    roles_sql,
    sales,
    sales_sql,
    sales_view,
    sales_view_sql,
    spans,
    spans_sql,
    staff,
    staff_sql,
    tripling,
    tripling_sql,
    wide,
    wide_sql,
)
from tests.support import assert_matches_sql

SQL_BY_REPORT = {
    batches.batch_first_ten: batches_sql.FIRST_TEN,
    batches.batch_load_all_or_nothing: batches_sql.UPLOAD_REPORT,
    batches.batch_load_report: batches_sql.FILE_REPORT,
    dumps.csv_header_check: dumps_sql.HEADER_CHECK,
    dumps.dump_rejected_lines: dumps_sql.REJECTED_LINES,
    dumps.dump_repeated_ids: dumps_sql.DUPLICATE_IDS,
    fragments.file_texts_in_parts: fragments_sql.FILE_TEXT_CHUNKS,
    fragments.fragment_load_balance: fragments_sql.LINE_RECONCILIATION,
    fragments.reassemble_text_in_parts: fragments_sql.TEXT_CHUNKS,
    fragments.reassemble_text_per_file: fragments_sql.TEXT_PER_FILE,
    ice_creams.conform_violations: ice_creams_sql.VIOLATIONS,
    ice_creams.ice_cream_catalog: ice_creams_sql.CATALOG,
    keywords.keyword_file_audit_literal: keywords_sql.LITERAL_FILE_AUDIT,
    keywords.keyword_line_search: keywords_sql.LINE_SEARCH,
    keywords.keyword_usage: keywords_sql.KEYWORD_USAGE,
    milk.milk_enrich_in_steps: milk_sql.ENRICHED_RECORDS,
    milk.milk_step_audit: milk_sql.STEP_AUDIT,
    milk_reports.distinct_fat_values: milk_sql.FAT_VALUES,
    milk_reports.farm_weekly_energy: milk_sql.WEEKLY_ENERGY,
    milk_reports.milk_update_check: milk_sql.UPDATE_CHECK,
    milk_reports.milkings_during_runs: milk_sql.MILKINGS_DURING_RUNS,
    monarchs.flatten_keep_parents: monarchs_sql.HIERARCHY_WITH_PARENTS,
    monarchs.house_succession_in_parts: monarchs_sql.SUCCESSION_CHUNKS,
    monarchs.house_summary: monarchs_sql.HOUSE_SUMMARY,
    monarchs.json_key_census: monarchs_sql.KEY_PROFILE,
    monarchs.monarch_name_lists: monarchs_sql.NAME_LISTS,
    monarchs.normalize_monarchs: monarchs_sql.FLAT_MONARCHS,
    roles.apply_employee_edits: roles_sql.EDITED_EMPLOYEES,
    roles.changed_columns_report: roles_sql.CHANGED_COLUMNS,
    roles.dept_moves: roles_sql.DEPT_TRANSFERS,
    roles.employee_role_history: roles_sql.ROLE_HISTORY,
    roles.snapshot_delivery_changes: roles_sql.SNAPSHOT_CHANGES,
    roles.tidy_dept_changes: roles_sql.CLEANED_DEPT_CHANGES,
    roles.track_role_changes: roles_sql.ROLE_CHANGES,
    sales.delete_worthless_sales: sales_sql.POSITIVE_OR_NULL_SALES,
    sales.merge_sale_edits: sales_sql.MERGED_SALES,
    sales.number_sales: sales_sql.NUMBERED_SALES,
    sales.restore_sales_changes: sales_sql.RESTORE_CHANGES,
    sales.stored_copies_and_views: sales_sql.COPIES_AND_VIEWS,
    sales_view.changes_has_data: sales_view_sql.PENDING_BY_COMMIT,
    sales_view.employee_sales_view: sales_view_sql.UNEDITED_VIEW,
    sales_view.late_edits: sales_view_sql.OUT_OF_ORDER_EDITS,
    sales_view.live_sales_view: sales_view_sql.LIVE_DEPT_TOTALS,
    sales_view.reconcile_counts: sales_view_sql.RECONCILED_COUNTS,
    sales_view.sales_view_as_of: sales_view_sql.VIEW_AS_OF,
    sales_view.vanished_sales_by_dept: sales_view_sql.DROPPED_SALES,
    sales_view.view_change_feed: sales_view_sql.CHANGE_FEED,
    sales_view.view_counts_by_commit: sales_view_sql.COUNTS_BY_COMMIT,
    sales_view.view_pending_changes: sales_view_sql.PENDING_CHANGES,
    spans.business_days_per_month: spans_sql.BUSINESS_DAYS_PER_MONTH,
    spans.business_days_with_holidays: spans_sql.WORKING_DAYS,
    spans.keyless_span_changes: spans_sql.KEYLESS_CHANGES,
    spans.open_spans_by_day: spans_sql.OPEN_SPANS_BY_DAY,
    spans.restored_span_day_counts: spans_sql.RESTORED_DAY_COUNTS,
    spans.span_business_days: spans_sql.BUSINESS_DAYS,
    spans.span_calendar_days: spans_sql.CALENDAR_DAYS,
    spans.truncate_reload: spans_sql.CURRENT_SPANS,
    staff.delivery_key_conflicts: staff_sql.KEY_CONFLICTS,
    staff.dept_title_lists: staff_sql.TITLES_BY_DEPT,
    staff.dept_titles_in_parts: staff_sql.TITLE_PARTS,
    staff.employee_load_by_name: staff_sql.LOAD_BY_NAME,
    staff.employee_load_inferred: staff_sql.LOAD_INFERRED,
    staff.infer_schema: staff_sql.DETECTED_COLUMNS,
    staff.union_roles: staff_sql.DISTINCT_ROLES,
    tripling.triple_generated_numbers: tripling_sql.TRIPLED_SEQUENCE,
    tripling.triple_python_function: tripling_sql.TRIPLED_ROWS,
    tripling.triple_sql_function: tripling_sql.TRIPLED_SUMS,
    wide.wide_renamed: wide_sql.RENAMED,
    wide.wide_sum_by_all_codes: wide_sql.SUM_BY_ALL_CODES,
    wide.wide_sum_by_position: wide_sql.SUM_BY_FIRST_THREE,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Return a future per selected report. Comparisons run concurrently to keep the cores busy."""

    def compare(report):
        assert_matches_sql(report(spark, data_dir), SQL_BY_REPORT[report], data_dir)

    tests = [item for item in request.session.items if item.function is test_report]
    selected_reports = dict.fromkeys(item.callspec.params["report"] for item in tests)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {report: pool.submit(compare, report) for report in selected_reports}


@pytest.mark.parametrize("report", SQL_BY_REPORT, ids=lambda report: report.__name__)
def test_report(comparisons, report):
    comparisons[report].result()


@pytest.mark.parametrize(
    "report",
    [
        batches.batch_first_ten,
        dumps.dump_repeated_ids,
        sales_view.changes_has_data,
        sales_view.sales_view_as_of,
        sales_view.vanished_sales_by_dept,
        sales_view.view_change_feed,
    ],
)
def test_report_with_salted_joins(cluster, odd_dir, report):
    assert_matches_sql(report(cluster, odd_dir), SQL_BY_REPORT[report], odd_dir)


def test_archive_view_changes(spark, data_dir):
    archive_df = sales_view.archive_view_changes(spark, data_dir)
    assert_matches_sql(
        archive_df, sales_view_sql.CONSUMED_CHANGES, data_dir, clock_column="deleted_at"
    )
