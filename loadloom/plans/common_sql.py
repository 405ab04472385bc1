"""Shared SQL builders for the DuckDB reference queries.

They favour readability over speed and share no code with the Spark jobs.
"""

TRACKED_COLUMNS = ("last_name", "dept", "job_title")
# Commit numbers are 32-bit, so these sentinels sort before and after all of them.
OUTSET, END = -(2**40), 2**40
ALL_COMMITS = (
    "(SELECT commit_no FROM sale_edits UNION SELECT commit_no FROM employee_edits)"
)
BEFORE_EACH_COMMIT = f"(SELECT commit_no - 1 AS commit_no FROM {ALL_COMMITS})"


def select_data_lines(folder: str, skip_lines: int = 1, files: str = "true") -> str:
    """Build a subquery of ``file_name``, ``file_row_number`` and ``line`` for matching files."""
    return f"""(
        SELECT file_name, line,
               row_number() OVER (PARTITION BY file_name ORDER BY line_pos) - {skip_lines}
                   AS file_row_number
        FROM stage_lines
        WHERE folder = '{folder}' AND trim(line, ' ') <> '' AND {files}
        QUALIFY file_row_number > 0
    )"""


def file_names(folder: str, files: str = "true") -> str:
    """Build a subquery of the distinct file names matching the ``files`` predicate."""
    return f"(SELECT DISTINCT file_name FROM stage_lines WHERE folder = '{folder}' AND {files})"


def extract_unquoted_field(position: int, separator: str = ",") -> str:
    """Return SQL for the field of ``line`` at a 1-based position, treating quotes as plain text."""
    return f"nullif(string_split(line, '{separator}')[{position}], '')"


def parse_rounded_integer(expr: str) -> str:
    """Return SQL that parses an integer or decimal string, rounding half away from zero."""
    return f"""CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,30}}([.][0-9]+)?')
        THEN CAST(regexp_extract({expr}, '-?[0-9]+([.][0-9])?') AS DECIMAL(38,1))::DECIMAL(38,0)
        END"""


def parse_iso_date(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd date, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"""


def parse_date(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd or M/d/yyyy date, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        AND {expr} NOT LIKE '%0000' THEN try_strptime({expr}, '%m/%d/%Y')::DATE
        ELSE {parse_iso_date(expr)} END"""


def concat_in_chunks(
    relation: str, group_by: str, value_col: str, separator: str, order_by: str
) -> str:
    """Build a query that concatenates each group's non-null values in order, in chunks of 1,000."""
    return f"""
        SELECT {group_by}, (place - 1) // 1000 + 1 AS part_no,
               string_agg({value_col}, '{separator}' ORDER BY place) AS part_text,
               count(*) AS value_count
        FROM (SELECT *, row_number() OVER (PARTITION BY {group_by} ORDER BY {order_by}) AS place
              FROM {relation} WHERE {value_col} IS NOT NULL)
        GROUP BY ALL"""


def employees_as_of(commits: str) -> str:
    """Build a subquery of the tracked employee columns as of each ``commit_no`` in ``commits``."""
    select_list = ", ".join(
        employee_value_as_of(name, "c.commit_no") for name in TRACKED_COLUMNS
    )
    return f"""(
        SELECT c.commit_no, e.employee_id, {select_list}
        FROM {commits} c, employees e
        WHERE NOT EXISTS (
            FROM employee_edits x
            WHERE x.employee_id = e.employee_id AND x.op = 'delete' AND x.commit_no <= c.commit_no)
    )"""


def employee_value_as_of(column: str, commit: str) -> str:
    """Return SQL for a string column of employee alias ``e`` as of ``commit`` (inclusive)."""
    return f"""coalesce((
        SELECT [x.new_value] FROM employee_edits x
        WHERE x.employee_id = e.employee_id AND x.op = 'update' AND x.field_name = '{column}'
              AND x.commit_no <= {commit}
        ORDER BY x.commit_no DESC, x.edit_id DESC LIMIT 1), [e.{column}])[1] AS {column}"""


def sales_as_of(commits: str) -> str:
    """Build a subquery of the sales as of each ``commit_no`` in ``commits``."""
    return f"""(
        SELECT c.commit_no, sale_id, employee_id, sale_amount, v.commit_no AS last_commit_no
        FROM {commits} c
        JOIN (SELECT *, 'insert' AS op FROM staff_sales
              UNION ALL BY NAME
              FROM sale_edits WHERE op IN ('insert', 'update', 'delete')) v
          ON v.commit_no IS NULL OR v.commit_no <= c.commit_no
        QUALIFY op <> 'delete' AND 1 = row_number() OVER (
            PARTITION BY c.commit_no, sale_id ORDER BY v.commit_no DESC NULLS LAST, edit_id DESC)
    )"""


def sales_view_as_of(commits: str) -> str:
    """Build a subquery of the sales view as of each ``commit_no`` in ``commits``."""
    return f"""(
        SELECT commit_no, sale_id, employee_id, last_name, dept, sale_amount
        FROM {sales_as_of(commits)} JOIN {employees_as_of(commits)} USING (commit_no, employee_id)
    )"""


def select_single_commit(commit: int) -> str:
    """Build a one-row subquery with ``commit`` as its ``commit_no``."""
    return f"(SELECT {commit}::BIGINT AS commit_no)"


def changes(old: str, new: str, identity_cols: str) -> str:
    """Build a subquery that diffs two relations into DELETE and INSERT records."""

    def select_difference(relation: str, other: str, action: str) -> str:
        join_condition = " AND ".join(
            f"o.{name} = r.{name}" for name in identity_cols.split(", ")
        )
        return f"""
            SELECT r.*, '{action}' AS action, EXISTS (FROM {other} o WHERE {join_condition}) AS is_update
            FROM (FROM {relation} EXCEPT FROM {other}) r"""

    return f"({select_difference(old, new, 'DELETE')} UNION ALL {select_difference(new, old, 'INSERT')})"


def row_id(*key_cols: str) -> str:
    """Return SQL that serializes the key columns as a JSON ``row_id``."""
    json_args = ", ".join(f"'{name}', {name}" for name in key_cols)
    return f"json_object({json_args})::VARCHAR AS row_id"
