"""DuckDB reference queries for the staff loads and reports."""

from loadloom.plans.common_sql import concat_in_chunks

LOAD_BY_NAME = """
FROM employees
UNION ALL BY NAME
SELECT * EXCLUDE (hired_on, works_remotely) REPLACE (try_cast(street_num AS BIGINT) AS street_num)
FROM new_hires
WHERE street_num IS NULL OR regexp_full_match(street_num, '-?[0-9]{1,18}')
"""

LOAD_INFERRED = """
SELECT * REPLACE (street_num::VARCHAR AS street_num) FROM employees
UNION ALL BY NAME
FROM new_hires
"""

DETECTED_COLUMNS = """
SELECT lower(column_name) AS column_name,
       CASE WHEN count(DISTINCT data_type) > 1 OR min(data_type) = 'VARCHAR' THEN 'string'
            ELSE lower(min(data_type)) END AS data_type,
       count(*)::INT AS source_count,
       row_number() OVER (ORDER BY min((table_name, ordinal_position)))::INT AS position
FROM information_schema.columns
WHERE table_name IN ('employees', 'new_hires')
GROUP BY lower(column_name)
"""

TITLES_BY_DEPT = """
SELECT dept, count(*) AS employee_count, count(DISTINCT job_title)::INT AS title_count,
       coalesce(string_agg(DISTINCT job_title, '|' ORDER BY job_title), '') AS job_titles
FROM employees
GROUP BY dept
"""

DISTINCT_ROLES = """
SELECT country, dept, job_title FROM employees
UNION
SELECT country, dept, job_title FROM new_hires
"""

TITLE_PARTS = concat_in_chunks(
    "(SELECT DISTINCT dept, job_title FROM employees)",
    "dept",
    "job_title",
    "|",
    "job_title",
)


def _find_key_conflicts(load_no: int, source_table: str, loaded_keys_sql: str) -> str:
    return f"""(
        SELECT {load_no} AS load_no, employee_id,
               CASE WHEN employee_id IS NULL THEN 'null_key'
                    WHEN employee_id IN ({loaded_keys_sql}) THEN 'already_loaded'
                    WHEN row_count > 1 THEN 'repeated_key' END AS problem,
               row_count
        FROM (SELECT employee_id, count(*) AS row_count FROM {source_table} GROUP BY employee_id)
        WHERE problem IS NOT NULL)"""


KEY_CONFLICTS = f"""
WITH one AS {_find_key_conflicts(1, "new_hires", "NULL")},
after_one AS (SELECT employee_id FROM new_hires WHERE NOT EXISTS (FROM one)),
two AS {_find_key_conflicts(2, "employees", "FROM after_one")},
after_two AS (FROM after_one UNION SELECT employee_id FROM employees WHERE NOT EXISTS (FROM two))
FROM one UNION ALL FROM two UNION ALL {_find_key_conflicts(3, "new_hires", "FROM after_two")}
"""
