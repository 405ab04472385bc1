"""DuckDB reference queries for the sales table jobs."""

from loadloom.plans import common_sql as sql


def _sales_as_of(commit: int) -> str:
    sales = sql.sales_as_of(sql.select_single_commit(commit))
    return f"(SELECT sale_id, employee_id, sale_amount FROM {sales})"


FINAL_SALES = _sales_as_of(sql.END)

MERGED_SALES = f"SELECT * EXCLUDE commit_no FROM {sql.sales_as_of(sql.select_single_commit(sql.END))}"

POSITIVE_OR_NULL_SALES = "FROM staff_sales WHERE sale_amount > 0 OR sale_amount IS NULL"

RESTORE_CHANGES = f"""
WITH final AS {FINAL_SALES}, restored AS {_sales_as_of(12)}
FROM {sql.changes("final", "restored", "sale_id")}
"""

COPIES_AND_VIEWS = f"""
SELECT unnest(['kept', 'session']) AS object_name,
       count(*) AS row_count, sum(sale_amount) AS total_amount
FROM staff_sales
UNION ALL
SELECT unnest(['replaced', 'view']), count(*), sum(sale_amount) FROM {FINAL_SALES}
"""

NUMBERED_SALES = """
SELECT *,
       row_number() OVER (ORDER BY sale_amount DESC NULLS FIRST, sale_id) AS position,
       row_number() OVER (PARTITION BY employee_id ORDER BY sale_amount DESC NULLS FIRST, sale_id)
           AS employee_position
FROM staff_sales
"""
