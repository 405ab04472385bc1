"""Registry of the jobs and reports that run against a dataset directory, keyed by name."""

from loadloom.plans import (
    batches,
    dumps,
    fragments,
    ice_creams,
    keywords,
    milk,
    milk_reports,
    monarchs,
    roles,
    sales,
    sales_view,
    spans,
    staff,
    tripling,
    wide,
)

REPORTS = {
    report.__name__: report
    for report in (
        fragments.fragment_load_balance,
        fragments.reassemble_text_per_file,
        fragments.reassemble_text_in_parts,
        fragments.file_texts_in_parts,
        dumps.csv_header_check,
        dumps.dump_rejected_lines,
        dumps.dump_repeated_ids,
        keywords.keyword_file_audit_literal,
        keywords.keyword_line_search,
        keywords.keyword_usage,
        batches.batch_load_report,
        batches.batch_load_all_or_nothing,
        batches.batch_first_ten,
        staff.parquet_record_scan,
        staff.infer_schema,
        staff.employee_load_by_name,
        staff.employee_load_inferred,
        staff.dept_title_lists,
        staff.dept_titles_in_parts,
        staff.union_roles,
        staff.delivery_key_conflicts,
        monarchs.json_key_census,
        monarchs.flatten_keep_parents,
        monarchs.normalize_monarchs,
        monarchs.monarch_name_lists,
        monarchs.house_summary,
        monarchs.house_succession_in_parts,
        milk_reports.milk_preview,
        milk_reports.distinct_fat_values,
        milk.milk_enrich_in_steps,
        milk.milk_step_audit,
        milk.milk_run_history,
        milk_reports.milk_update_check,
        milk_reports.farm_weekly_energy,
        milk_reports.centrifuge_minutes_percentiles,
        milk_reports.milkings_during_runs,
        spans.truncate_reload,
        spans.keyless_span_changes,
        spans.restored_span_day_counts,
        spans.span_calendar_days,
        spans.span_business_days,
        spans.business_days_with_holidays,
        spans.business_days_per_month,
        spans.open_spans_by_day,
        ice_creams.ice_cream_catalog,
        ice_creams.conform_violations,
        wide.random_wide_table,
        wide.wide_sum_by_position,
        wide.wide_sum_by_all_codes,
        wide.wide_renamed,
        wide.wide_distinct_estimates,
        tripling.triple_generated_numbers,
        tripling.triple_sql_function,
        tripling.triple_python_function,
        roles.apply_employee_edits,
        roles.track_role_changes,
        roles.tidy_dept_changes,
        roles.snapshot_delivery_changes,
        roles.changed_columns_report,
        roles.employee_role_history,
        roles.dept_moves,
        sales.delete_worthless_sales,
        sales.merge_sale_edits,
        sales.restore_sales_changes,
        sales.stored_copies_and_views,
        sales.number_sales,
        sales_view.employee_sales_view,
        sales_view.live_sales_view,
        sales_view.sales_view_as_of,
        sales_view.view_pending_changes,
        sales_view.view_change_feed,
        sales_view.changes_has_data,
        sales_view.archive_view_changes,
        sales_view.reconcile_counts,
        sales_view.view_counts_by_commit,
        sales_view.vanished_sales_by_dept,
        sales_view.late_edits,
    )
}
