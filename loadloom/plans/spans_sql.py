"""DuckDB reference queries for the span reports."""

from loadloom.plans.common_sql import END, parse_date

_INSERTS = f"""(
    SELECT commit_no, span_id,
           {parse_date("start_date")} AS start_date, {parse_date("end_date")} AS end_date
    FROM span_log WHERE op = 'insert'
)"""
_SPANS = f"(SELECT * EXCLUDE commit_no FROM {_INSERTS})"
_CALENDAR = "(SELECT DATE '2020-01-01' + range::INT AS date FROM range(36600))"


def _spans_as_of(commit: int) -> str:
    return f"""(
        SELECT * EXCLUDE commit_no FROM {_INSERTS} i
        WHERE commit_no <= {commit} AND NOT EXISTS (
            FROM span_log t
            WHERE t.op = 'truncate' AND t.commit_no > i.commit_no AND t.commit_no <= {commit})
    )"""


def _count_weekdays(start: str, end: str) -> str:
    """Build SQL that counts five weekdays per full week, then checks each remaining day."""
    day_count = f"greatest({end} - {start} + 1, 0)"
    return f"""CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN
        {day_count} // 7 * 5
        + len([n FOR n IN range({day_count} % 7) IF isodow({start} + n::INT) <= 5]) END"""


CURRENT_SPANS = f"FROM {_spans_as_of(END)}"

RESTORED_DAY_COUNTS = f"""
SELECT *, end_date - start_date + 1 AS including1, end_date - start_date AS excluding1,
       {_count_weekdays("greatest(start_date, DATE '2020-01-01')", "least(end_date, DATE '2120-03-16')")}
           AS including2,
       including2 - 1 AS excluding2
FROM {_spans_as_of(20)}
"""

KEYLESS_CHANGES = f"""
WITH old AS {_spans_as_of(20)}, new AS {_spans_as_of(END)}
SELECT *, 'INSERT' AS action, count(*) AS copies FROM (FROM new EXCEPT ALL FROM old) GROUP BY ALL
UNION ALL
SELECT *, 'DELETE', count(*) FROM (FROM old EXCEPT ALL FROM new) GROUP BY ALL
"""

CALENDAR_DAYS = f"""
SELECT *, end_date - start_date + 1 AS including, end_date - start_date AS excluding FROM {_SPANS}
"""

BUSINESS_DAYS = f"""
SELECT *, {_count_weekdays("start_date", "end_date")} AS including, including - 1 AS excluding,
       {_count_weekdays("start_date", "(end_date - 1)")} AS half_open
FROM {_SPANS}
"""

WORKING_DAYS = f"""
SELECT span_id, start_date, end_date, weekdays - days_off AS including, including - 1 AS excluding,
       weekdays - including AS holiday_count
FROM (
    SELECT *,
           {_count_weekdays("first_day", "last_day")} AS weekdays,
           (SELECT count(DISTINCT holiday_date) FROM holidays
            WHERE holiday_date BETWEEN first_day AND last_day AND isodow(holiday_date) <= 5)
               AS days_off
    FROM (SELECT *, greatest(start_date, DATE '2020-01-01') AS first_day,
                 least(end_date, DATE '2120-03-16') AS last_day
          FROM {_SPANS}))
"""

BUSINESS_DAYS_PER_MONTH = f"""
WITH months AS (
    SELECT min(date) AS month_start, max(date) AS month_end
    FROM {_CALENDAR} GROUP BY year(date), month(date))
SELECT month_start, count(start_date) AS span_count,
       coalesce(sum({_count_weekdays("greatest(start_date, month_start)", "least(end_date, month_end)")}),
                0)::BIGINT AS business_days
FROM months
LEFT JOIN (FROM {_SPANS} WHERE start_date <= end_date)
       ON start_date <= month_end AND end_date >= month_start
GROUP BY month_start
"""

OPEN_SPANS_BY_DAY = f"""
SELECT date,
       strftime(date, '%Y')::INT AS year, strftime(date, '%b') AS month,
       strftime(date, '%B') AS full_month_name, strftime(date, '%d')::INT AS day_of_month,
       strftime(date, '%w')::INT AS day_of_week, strftime(date, '%V')::INT AS week_of_year,
       strftime(date, '%j')::INT AS date_of_year,
       count(start_date) AS open_spans,
       count(start_date) FILTER (date = greatest(start_date, DATE '2020-01-01')) AS new_spans
FROM {_CALENDAR} LEFT JOIN {_SPANS} ON date BETWEEN start_date AND end_date
GROUP BY date
"""
