"""DuckDB reference queries for the sales view reports, based on full snapshot comparisons."""

from loadloom.plans import common_sql as sql
from loadloom.plans.sales_sql import FINAL_SALES

_ROW_ID = sql.row_id("sale_id", "employee_id")


def view_as_of(commit: int) -> str:
    """Build a subquery for the view as of ``commit``, inclusive."""
    return f"(SELECT * EXCLUDE commit_no FROM {sql.sales_view_as_of(sql.select_single_commit(commit))})"


def changes_between(old_commit: int, new_commit: int) -> str:
    """Build a subquery for the view's net changes between two commits."""
    return f"""(
        WITH old AS {view_as_of(old_commit)}, new AS {view_as_of(new_commit)}
        SELECT *, {_ROW_ID} FROM {sql.changes("old", "new", "sale_id, employee_id")}
    )"""


UNEDITED_VIEW = """
SELECT sale_id, employee_id, last_name, dept, sale_amount
FROM staff_sales JOIN employees USING (employee_id)
"""

VIEW_AS_OF = f"FROM {view_as_of(12)}"

PENDING_CHANGES = f"FROM {changes_between(12, sql.END)}"

CHANGE_FEED = f"""
WITH old AS (
    SELECT * REPLACE (commit_no + 1 AS commit_no) FROM {sql.sales_view_as_of(sql.BEFORE_EACH_COMMIT)}),
new AS {sql.sales_view_as_of(sql.ALL_COMMITS)}
SELECT *, {_ROW_ID} FROM {sql.changes("old", "new", "commit_no, sale_id, employee_id")}
"""

RECONCILED_COUNTS = f"""
SELECT count(*) AS row_count, 'base table' AS source FROM {FINAL_SALES}
UNION ALL SELECT count(*), 'view' FROM {view_as_of(sql.END)}
UNION ALL SELECT count(*), 'deleted table' FROM {changes_between(sql.OUTSET, 12)}
UNION ALL SELECT count(*), 'stream' FROM {changes_between(12, sql.END)}
"""

DROPPED_SALES = f"""
SELECT dept,
       CASE WHEN sale_id IN (SELECT sale_id FROM {FINAL_SALES}) THEN 'no_employee'
            ELSE 'sale_deleted' END AS cause,
       count(*) AS sale_count, sum(sale_amount) AS total_amount
FROM ({UNEDITED_VIEW}) ANTI JOIN {view_as_of(sql.END)} USING (sale_id)
GROUP BY 1, 2
"""

COUNTS_BY_COMMIT = f"""
WITH counted AS (
    SELECT commit_no, 'employee' AS kind FROM {sql.employees_as_of(sql.ALL_COMMITS)}
    UNION ALL SELECT commit_no, 'sale' FROM {sql.sales_as_of(sql.ALL_COMMITS)}
    UNION ALL SELECT commit_no, 'view' FROM {sql.sales_view_as_of(sql.ALL_COMMITS)}
    UNION ALL SELECT commit_no, action FROM ({CHANGE_FEED}))
SELECT commit_no,
       count(*) FILTER (kind = 'employee') AS employee_rows,
       count(*) FILTER (kind = 'sale') AS sale_rows,
       count(*) FILTER (kind = 'view') AS view_rows,
       count(*) FILTER (kind = 'INSERT') AS inserted_rows,
       count(*) FILTER (kind = 'DELETE') AS deleted_rows
FROM {sql.ALL_COMMITS} LEFT JOIN counted USING (commit_no)
GROUP BY commit_no
"""

PENDING_BY_COMMIT = f"""
WITH old AS {sql.sales_view_as_of(sql.ALL_COMMITS)},
new AS (FROM {sql.ALL_COMMITS}, {view_as_of(sql.END)})
SELECT commit_no, count(sale_id) > 0 AS has_data, count(DISTINCT sale_id) AS pending_sales
FROM {sql.ALL_COMMITS} LEFT JOIN {sql.changes("old", "new", "commit_no, sale_id")} USING (commit_no)
GROUP BY commit_no
"""

# Excludes deleted_at, which is the time the changes were consumed.
CONSUMED_CHANGES = f"""
SELECT 1 AS drain_no, * FROM {changes_between(sql.OUTSET, 8)}
UNION ALL SELECT 2, * FROM {changes_between(8, 16)}
UNION ALL SELECT 3, * FROM {changes_between(16, sql.END)}
"""

LIVE_DEPT_TOTALS = f"""
SELECT reading_no, dept, count(*) AS sale_count, sum(sale_amount) AS total_amount
FROM (
    SELECT 1 AS reading_no, dept, sale_amount FROM ({UNEDITED_VIEW})
    UNION ALL SELECT 2, dept, sale_amount FROM {FINAL_SALES} JOIN employees USING (employee_id)
    UNION ALL SELECT 3, dept, sale_amount FROM {view_as_of(sql.END)}
    UNION ALL
    SELECT 4, dept, sale_amount FROM {FINAL_SALES} JOIN employee_snapshot USING (employee_id))
GROUP BY ALL
"""

OUT_OF_ORDER_EDITS = """
WITH edits AS (
    SELECT 'employee_edits' AS log_name, edit_id, commit_no, received_at, employee_id AS row_key
    FROM employee_edits
    UNION SELECT 'sale_edits', edit_id, commit_no, received_at, sale_id FROM sale_edits)
SELECT e.* EXCLUDE row_key, max(o.commit_no) AS newest_commit_no,
       bool_or(o.log_name = e.log_name AND o.row_key = e.row_key) AS same_row_overtaken
FROM edits e JOIN edits o ON o.commit_no > e.commit_no AND o.received_at < e.received_at
GROUP BY ALL
"""
