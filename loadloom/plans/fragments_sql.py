"""DuckDB reference queries for the fragment reports."""

from loadloom.plans.common_sql import (
    select_data_lines,
    file_names,
    concat_in_chunks,
    extract_unquoted_field,
)

FRAGMENTS = f"""(
    FROM (SELECT file_name, file_row_number, {extract_unquoted_field(1)} AS fragment
          FROM {select_data_lines("fragments")})
    WHERE fragment NOT IN ('NULL', 'totally_empty')
)"""

TEXT_PER_FILE = f"""
SELECT file_name,
       coalesce(string_agg(fragment, ' ' ORDER BY file_row_number), '') AS full_text,
       count(fragment) AS fragment_count
FROM {file_names("fragments")} LEFT JOIN {FRAGMENTS} USING (file_name)
GROUP BY file_name
"""

TEXT_CHUNKS = f"""
SELECT (position - 1) // 1000 + 1 AS part_no,
       string_agg(fragment, ' ' ORDER BY position) AS part_text,
       count(*) AS fragment_count
FROM (SELECT fragment, row_number() OVER (ORDER BY file_name, file_row_number) AS position
      FROM {FRAGMENTS})
GROUP BY part_no
"""

FILE_TEXT_CHUNKS = concat_in_chunks(
    FRAGMENTS, "file_name", "fragment", " ", "file_row_number"
)

LINE_RECONCILIATION = f"""
WITH data AS (SELECT file_name, count(*) AS n FROM {select_data_lines("fragments")} GROUP BY file_name),
loaded AS (SELECT file_name, count(*) AS n FROM {FRAGMENTS} GROUP BY file_name),
files AS (
    SELECT file_name, count(*) AS total_lines,
           count(*) FILTER (trim(line, ' ') = '') AS blank_lines
    FROM stage_lines WHERE folder = 'fragments' GROUP BY file_name)
SELECT files.*, least(total_lines - blank_lines, 1) AS header_lines,
       coalesce(data.n, 0) - coalesce(loaded.n, 0) AS junk_rows,
       coalesce(loaded.n, 0) AS loaded_rows
FROM files LEFT JOIN data USING (file_name) LEFT JOIN loaded USING (file_name)
"""
