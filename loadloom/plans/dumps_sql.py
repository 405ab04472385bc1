"""DuckDB reference queries for the dump reports."""

from loadloom.plans.common_sql import (
    parse_date,
    select_data_lines,
    extract_unquoted_field,
    parse_rounded_integer,
)

HEADER_CHECK = f"""
WITH lines AS (SELECT *, len(string_split(line, ','))::INT AS width FROM {select_data_lines("dumps", 0)})
SELECT h.file_name, h.line AS header, h.width AS header_width,
       translate(h.line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           = 'id,first_name,last_name,catch_phrase,timestamp' AS as_expected,
       count(d.line) AS data_lines,
       count(*) FILTER (d.width <> h.width) AS ragged_lines
FROM lines h LEFT JOIN lines d ON d.file_name = h.file_name AND d.file_row_number > 1
WHERE h.file_row_number = 1
GROUP BY ALL
"""

DUPLICATE_IDS = f"""
SELECT {parse_rounded_integer(extract_unquoted_field(1))} AS id,
       count(*) AS line_count,
       count(DISTINCT file_name) AS file_count,
       count(DISTINCT line) AS variant_count,
       first(file_name ORDER BY file_name, file_row_number) AS first_file,
       first(file_row_number ORDER BY file_name, file_row_number) AS first_row_number
FROM {select_data_lines("dumps")}
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
"""


def parse_lines(lines: str, separator: str = ",") -> str:
    """Build a subquery of each data line's typed fields, raw text and validation error."""
    raw_id, first_name, last_name, catch_phrase, raw_date = (
        extract_unquoted_field(n, separator) for n in range(1, 6)
    )
    return f"""(
        SELECT file_name, file_row_number, {parse_rounded_integer(raw_id)} AS id,
               {first_name} AS first_name, {last_name} AS last_name,
               {catch_phrase} AS catch_phrase, {parse_date(raw_date)} AS time_stamp, line,
               CASE WHEN id IS NULL AND {raw_id} IS NOT NULL THEN 'bad_id'
                    WHEN time_stamp IS NULL AND {raw_date} IS NOT NULL THEN 'bad_time_stamp'
               END AS error
        FROM {lines}
    )"""


TYPED_LINES = parse_lines(
    select_data_lines(
        "dumps", files="regexp_full_match(file_name, '.*week3_data.+csv', 's')"
    )
)

REJECTED_LINES = f"""
SELECT file_name, file_row_number, line, error FROM {TYPED_LINES} WHERE error IS NOT NULL
"""
