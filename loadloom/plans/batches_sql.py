"""DuckDB reference queries for the batch reports."""

from loadloom.plans.common_sql import (
    select_data_lines,
    file_names,
    parse_rounded_integer,
)

FILE_FILTER = "ends_with(file_name, '1.csv')"
FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def parse_records(records: str) -> str:
    """Build a subquery that adds the ``fields`` list, the numeric ``id`` and any ``error``."""
    return f"""(
        SELECT *, {parse_rounded_integer("fields[1]")} AS id,
               CASE WHEN NOT regexp_full_match(line, '{FIELD_PATTERN}(?:,{FIELD_PATTERN})*') THEN 'quoting'
                    WHEN len(fields) <> 6 THEN 'field_count'
                    WHEN coalesce(fields[1], '') = '' THEN 'missing_id'
                    WHEN id IS NULL THEN 'bad_id' END AS error
        FROM (SELECT *, [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"')
                              ELSE nullif(f, '') END
                         FOR f IN regexp_extract_all(',' || line, ',({FIELD_PATTERN})', 1)] AS fields
              FROM {records})
    )"""


def select_valid_file_records(records: str) -> str:
    """Build a subquery of the typed records from files with no errors."""
    return f"""(
        SELECT file_name, file_row_number, id, fields[2] AS first_name, fields[3] AS last_name,
               fields[4] AS email, fields[5] AS gender, fields[6] AS ip_address
        FROM {parse_records(records)}
        QUALIFY count(error) OVER (PARTITION BY file_name) = 0
    )"""


SELECTED_LINES = select_data_lines("batches", files=FILE_FILTER)

FILE_REPORT = f"""
SELECT file_name,
       CASE WHEN count(error) = 0 THEN 'LOADED' ELSE 'SKIPPED' END AS status,
       count(line) AS rows_parsed,
       CASE WHEN count(error) = 0 THEN count(line) ELSE 0 END AS rows_loaded,
       count(error) AS errors_seen,
       min(file_row_number) FILTER (error IS NOT NULL) AS first_error_row,
       first(error ORDER BY file_row_number) FILTER (error IS NOT NULL) AS first_error
FROM {file_names("batches", FILE_FILTER)} LEFT JOIN {parse_records(SELECTED_LINES)} USING (file_name)
GROUP BY file_name
"""

UPLOAD_REPORT = f"""
SELECT CASE WHEN contains(file_name, '-') THEN regexp_extract(file_name, '(?s)(.*)-', 1)
            ELSE file_name END AS upload,
       CASE WHEN count(error) = 0 THEN 'LOADED' ELSE 'ABORTED' END AS status,
       count(DISTINCT file_name) AS file_count,
       count(error) AS bad_lines,
       CASE WHEN count(error) = 0 THEN count(line) ELSE 0 END AS rows_loaded
FROM {file_names("batches")} LEFT JOIN {parse_records(select_data_lines("batches"))} USING (file_name)
GROUP BY upload
"""

FIRST_TEN = f"""
SELECT row_number() OVER (ORDER BY id, file_name, file_row_number)::INT AS position,
       id, first_name, last_name, email, gender
FROM {select_valid_file_records(SELECTED_LINES)}
QUALIFY position <= 10
"""
