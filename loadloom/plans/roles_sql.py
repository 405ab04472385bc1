"""DuckDB reference queries for the employee jobs and role reports."""

from loadloom.plans import common_sql as sql

_TEXT_COLUMNS = (
    *("city", "country", "country_code", "dept", "education", "email", "first_name"),
    *(
        "job_title",
        "last_name",
        "payroll_iban",
        "postcode",
        "street_name",
        "time_zone",
        "title",
    ),
)
_ROLES = "(SELECT employee_id, dept, job_title FROM employees)"

EDITED_EMPLOYEES = f"""
SELECT * REPLACE ({", ".join(sql.employee_value_as_of(name, str(sql.END)) for name in _TEXT_COLUMNS)})
FROM employees e
WHERE employee_id NOT IN (SELECT employee_id FROM employee_edits WHERE op = 'delete')
"""

ROLE_CHANGES = f"""
WITH final AS (SELECT employee_id, dept, job_title FROM ({EDITED_EMPLOYEES}))
SELECT *, {sql.row_id("employee_id")} FROM {sql.changes(_ROLES, "final", "employee_id")}
"""

CLEANED_DEPT_CHANGES = f"""
WITH tidy AS (SELECT * REPLACE (nullif(trim(dept, ' '), '') AS dept) FROM {_ROLES})
SELECT *, {sql.row_id("employee_id")} FROM {sql.changes(_ROLES, "tidy", "employee_id")}
"""

_BEFORE_AFTER_COMMIT_CTES = f"""
    earlier AS (SELECT * REPLACE (commit_no + 1 AS commit_no)
                FROM {sql.employees_as_of(sql.BEFORE_EACH_COMMIT)}),
    later AS (FROM {sql.employees_as_of(sql.ALL_COMMITS)})
"""

ROLE_CHANGES_BY_COMMIT = f"""(
    WITH {_BEFORE_AFTER_COMMIT_CTES},
    old AS (SELECT * EXCLUDE last_name FROM earlier),
    new AS (SELECT * EXCLUDE last_name FROM later)
    FROM {sql.changes("old", "new", "commit_no, employee_id")}
)"""

ROLE_HISTORY = f"""
WITH feed AS (FROM {ROLE_CHANGES_BY_COMMIT}),
starts AS (
    SELECT *, NULL::INT AS from_commit FROM {_ROLES}
    UNION ALL
    SELECT employee_id, dept, job_title, commit_no FROM feed WHERE action = 'INSERT')
SELECT employee_id,
       row_number() OVER (PARTITION BY employee_id ORDER BY from_commit NULLS FIRST)::INT
           AS period_no,
       dept, job_title, from_commit,
       (SELECT min(commit_no) FROM feed f
        WHERE f.employee_id = s.employee_id AND action = 'DELETE'
              AND commit_no > coalesce(s.from_commit, {sql.OUTSET})) AS to_commit
FROM starts s
"""

DEPT_TRANSFERS = f"""
WITH {_BEFORE_AFTER_COMMIT_CTES}
SELECT earlier.dept AS from_dept, later.dept AS to_dept,
       count(*) AS move_count, count(DISTINCT employee_id) AS employee_count
FROM earlier JOIN later USING (commit_no, employee_id)
WHERE earlier.dept IS DISTINCT FROM later.dept
GROUP BY ALL
"""

CHANGED_COLUMNS = f"WITH final AS MATERIALIZED ({EDITED_EMPLOYEES})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
           count(DISTINCT edit_id) AS update_count,
           count(DISTINCT employee_id) AS touched_employees,
           (SELECT count(*) FROM employees e JOIN final f USING (employee_id)
            WHERE e.{name} IS DISTINCT FROM f.{name}) AS changed_employees
    FROM employee_edits SEMI JOIN final USING (employee_id)
    WHERE op = 'update' AND field_name = '{name}'
    """ for name in _TEXT_COLUMNS
)

SNAPSHOT_CHANGES = f"""
SELECT *, {sql.row_id("employee_id")}
FROM {sql.changes("employees", "employee_snapshot", "employee_id")}
"""
