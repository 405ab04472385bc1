"""DuckDB reference queries for the UDF jobs."""

TRIPLED_SEQUENCE = """
SELECT start_int, start_int * 3 AS times_three_sql, start_int * 3 AS times_three_python
FROM (SELECT row_number() OVER () AS start_int FROM staff_sales)
"""

TRIPLED_SUMS = """
SELECT c1, count(c100) AS tripled_count, (3 * sum(c100))::DECIMAL(38,0) AS tripled_sum
FROM wide_facts
GROUP BY c1
"""

TRIPLED_ROWS = """
SELECT c100 AS start_int, (3 * c100::HUGEINT)::DECIMAL(38,0) AS times_three FROM wide_facts
"""
