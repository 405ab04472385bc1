"""DuckDB reference queries for the keyword reports."""

from loadloom.plans.common_sql import select_data_lines

DUMP_ROW_COUNTS = f"""(
    SELECT file_name, count(*) AS number_of_rows FROM {select_data_lines("dumps")} GROUP BY file_name
)"""

LITERAL_FILE_AUDIT = f"""
FROM {DUMP_ROW_COUNTS} WHERE EXISTS (FROM file_keywords WHERE contains(file_name, keyword))
"""

LINE_SEARCH = f"""
SELECT file_name, file_row_number, line,
       EXISTS (FROM file_keywords WHERE contains(line, keyword)) AS is_literal
FROM {select_data_lines("dumps")}
WHERE EXISTS (FROM file_keywords WHERE line LIKE '%' || keyword || '%')
"""

KEYWORD_USAGE = f"""
SELECT keyword,
       count(file_name) AS pattern_files,
       coalesce(sum(number_of_rows), 0)::BIGINT AS pattern_rows,
       count(*) FILTER (contains(file_name, keyword)) AS literal_files,
       coalesce(sum(number_of_rows) FILTER (contains(file_name, keyword)), 0)::BIGINT
           AS literal_rows
FROM (SELECT DISTINCT keyword FROM file_keywords WHERE keyword IS NOT NULL)
LEFT JOIN {DUMP_ROW_COUNTS} ON file_name LIKE '%' || keyword || '%'
GROUP BY keyword
"""
