"""DuckDB reference queries for the milk job and its reports."""


def _parse_number(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,9}}([.][0-9]{{1,6}})?')
        THEN {expr}::DECIMAL(15,6) END"""


def _parse_timestamp(expr: str) -> str:
    """Build SQL that parses a timestamp, accepting it only if it round-trips to the same string."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"""CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0
        THEN {parsed} END"""


_RECORDS = """(
    SELECT * EXCLUDE file_name FROM milkings
    WHERE regexp_full_match(file_name, '.*milk_data.*[.]csv', 's')
)"""

# Compute energy in integer hundredths because DuckDB uses floating point for decimal division.
PARSED_RECORDS = f"""(
    SELECT *, ((sign(work) * ((abs(work) + 300000) // 600000))::DECIMAL(36,0) * 0.01) AS energy
    FROM (
        SELECT *, date_diff('second', date_trunc('minute', run_start),
                            date_trunc('minute', run_end)) // 60 AS minutes,
               minutes * ({_parse_number("centrifuge_kwph")}::DECIMAL(30,6) * 1000000)::HUGEINT AS work
        FROM (SELECT *, {_parse_number("fat_percentage")} AS fat,
                     {_parse_timestamp("milking_datetime")} AS milked_at,
                     {_parse_timestamp("centrifuge_start_time")} AS run_start,
                     {_parse_timestamp("centrifuge_end_time")} AS run_end
              FROM {_RECORDS}))
)"""

ENRICHED_RECORDS = f"""
WITH parsed AS (FROM {PARSED_RECORDS})
SELECT milking_datetime, cow_number, fat_percentage, farm_code,
       centrifuge_start_time, centrifuge_end_time, centrifuge_kwph,
       centrifuge_electricity_used, centrifuge_processing_time, task_used
FROM parsed WHERE fat IS NULL
UNION ALL
SELECT milking_datetime, cow_number, fat_percentage, farm_code, NULL, NULL, NULL, NULL, NULL,
       'whole_milk_updates_3at2024-07-01 09:00:00'
FROM parsed WHERE fat = 3
UNION ALL
SELECT milking_datetime, cow_number, fat_percentage, farm_code,
       centrifuge_start_time, centrifuge_end_time, centrifuge_kwph,
       energy::VARCHAR, minutes::VARCHAR, 'skim_milk_updates_1or2at2024-07-01 09:00:00'
FROM parsed WHERE fat <> 3
"""

STEP_AUDIT = f"""
WITH steps AS (
    SELECT unnest(['whole_milk_updates_3', 'skim_milk_updates_1or2']) AS step,
           unnest([count(*) FILTER (fat = 3), count(*) FILTER (fat <> 3)]) AS row_count,
           unnest([1, 2]) AS step_no
    FROM {PARSED_RECORDS}),
runs AS (SELECT '2024-07-01 ' || unnest(['09', '10', '11']) || ':00:00' AS run_time)
SELECT row_number() OVER (ORDER BY run_time DESC, step_no DESC) AS position,
       run_time, step, row_count
FROM runs, steps
"""

FAT_VALUES = f"""
SELECT DISTINCT fat_percentage, {_parse_number("fat_percentage")} AS fat_number FROM {_RECORDS}
"""

UPDATE_CHECK = f"""
SELECT task_used, count(*) AS row_count,
       count(*) - count(centrifuge_processing_time) AS without_minutes,
       count(*) - count(centrifuge_electricity_used) AS without_energy
FROM ({ENRICHED_RECORDS})
GROUP BY task_used
"""

WEEKLY_ENERGY = f"""
SELECT farm_code, date_trunc('week', milked_at)::DATE AS week_start,
       week(milked_at)::INT AS week_of_year, count(*) AS milking_count,
       sum(minutes)::BIGINT AS total_minutes, sum(energy) AS total_energy
FROM {PARSED_RECORDS}
WHERE fat <> 3 AND milked_at IS NOT NULL
GROUP BY ALL
"""

MILKINGS_DURING_RUNS = f"""
WITH parsed AS (FROM {PARSED_RECORDS}),
runs AS (
    SELECT DISTINCT farm_code, run_start, run_end FROM parsed
    WHERE farm_code IS NOT NULL AND run_start IS NOT NULL AND run_end IS NOT NULL)
SELECT r.farm_code, r.run_start, r.run_end, count(m.milked_at) AS milking_count
FROM runs r
LEFT JOIN parsed m ON m.farm_code = r.farm_code AND m.milked_at BETWEEN r.run_start AND r.run_end
GROUP BY ALL
"""

# Sorted durations per farm, used to check the rank of an approximate quantile.
SORTED_MINUTES = f"""
SELECT farm_code, list(minutes ORDER BY minutes) AS minutes
FROM {PARSED_RECORDS}
WHERE fat <> 3 AND minutes IS NOT NULL
GROUP BY farm_code
"""
