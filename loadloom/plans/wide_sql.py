"""DuckDB reference queries for the wide table reports."""

_CODE_COLUMNS = ", ".join(f"c{n}" for n in range(1, 99))

SUM_BY_FIRST_THREE = """
SELECT c1, c2, c3, count(*) AS row_count, sum(c100)::DECIMAL(38,0) AS sum_c100
FROM wide_facts
GROUP BY c1, c2, c3
"""

SUM_BY_ALL_CODES = f"""
SELECT {_CODE_COLUMNS}, sum(c100)::DECIMAL(38,0) AS sum_c100 FROM wide_facts GROUP BY {_CODE_COLUMNS}
"""

RENAMED = f"""
SELECT c1, c2, c1 AS rename_c1, c2 AS rename_c2, {", ".join(f"c{n}" for n in range(3, 101))}
FROM wide_facts
"""
