"""What the chronicle reports return, in DuckDB SQL.

DuckDB takes repeated keys, trailing commas and NaN for valid JSON, so these statements hold only
for documents without them.
"""

from loadloom.plans.common_sql import concat_in_chunks, parse_iso_date

_CONSORT = "Consort/Queen Consort"
_FILE_ORDER = "file_name, era_index, house_index, monarch_index"
_DOCUMENTS = """(
    SELECT file_name, CASE WHEN json_valid(src) THEN src::JSON END AS document FROM monarch_docs
)"""


def _unnest(parents: str, array: str, name: str) -> str:
    children = f"CASE WHEN json_array_length({array}) > 0 THEN json_extract({array}, '$[*]') END"
    return f"""(
        SELECT * EXCLUDE children,
               unnest(coalesce(range(len(children)), [NULL]))::INT AS {name}_index,
               unnest(children) AS {name}_json
        FROM (SELECT *, {children} AS children FROM {parents})
    )"""


def _extract_text(key: str, of: str = "monarch", index: int | None = None) -> str:
    path = f'$."{key}"' + ("" if index is None else f"[{index}]")
    return f"""CASE WHEN json_type({of}_json, '{path}') = 'VARCHAR'
        THEN json_extract_string({of}_json, '{path}') END"""


_ERAS = _unnest(_DOCUMENTS, "document", "era")
_HOUSES = _unnest(
    f"(SELECT * EXCLUDE document FROM {_ERAS})", "(era_json -> 'Houses')", "house"
)
_HIERARCHY = _unnest(_HOUSES, "(house_json -> 'Monarchs')", "monarch")
_MONARCHS = f"(FROM {_HIERARCHY} WHERE monarch_index IS NOT NULL)"
_NAMES = f"""
    {_extract_text("Era", "era")} AS era, {_extract_text("House", "house")} AS house, {_extract_text("Name")} AS name
"""
_AGE = (
    f"trim(replace(lower({_extract_text('Age at Time of Death')}), 'years', ''), ' ')"
)

HIERARCHY_WITH_PARENTS = f"SELECT {_FILE_ORDER}, {_NAMES} FROM {_HIERARCHY}"

FLAT_MONARCHS = f"""
WITH flat AS (
    SELECT {_FILE_ORDER}, {_NAMES},
           {", ".join(f"{_extract_text('Nickname', index=i)} AS nickname_{i + 1}" for i in range(3))},
           {parse_iso_date(_extract_text("Birth"))} AS birth,
           {_extract_text("Place of Birth")} AS place_of_birth,
           {parse_iso_date(_extract_text("Start of Reign"))} AS start_of_reign,
           coalesce({_extract_text(_CONSORT)}, {_extract_text(_CONSORT, index=0)}) AS queen_or_queen_consort_1,
           {_extract_text(_CONSORT, index=1)} AS queen_or_queen_consort_2,
           {_extract_text(_CONSORT, index=2)} AS queen_or_queen_consort_3,
           {parse_iso_date(_extract_text("End of Reign"))} AS end_of_reign,
           {_extract_text("Duration")} AS duration,
           {parse_iso_date(_extract_text("Death"))} AS death,
           CASE WHEN regexp_full_match({_AGE}, '[0-9]{{1,9}}') THEN {_AGE}::BIGINT END
               AS age_at_the_time_of_death_years,
           {_extract_text("Place of Death")} AS place_of_death,
           {_extract_text("Burial Place")} AS burial_place
    FROM {_MONARCHS})
SELECT row_number() OVER (ORDER BY birth NULLS LAST, {_FILE_ORDER}) AS id,
       row_number() OVER (PARTITION BY house ORDER BY {_FILE_ORDER}) AS inter_house_id,
       * EXCLUDE ({_FILE_ORDER})
FROM flat
"""

NAME_LISTS = f"""
WITH lists AS (
    SELECT {_FILE_ORDER}, unnest(['nickname', 'consort']) AS kind,
           unnest([monarch_json -> '$.Nickname', monarch_json -> '$."{_CONSORT}"']) AS names
    FROM {_MONARCHS}),
entries AS (
    SELECT *, unnest(range(len(items)))::INT AS entry_index, unnest(items) AS item
    FROM (SELECT *, CASE WHEN json_type(names) = 'ARRAY' THEN json_extract(names, '$[*]')
                         ELSE [names] END AS items
          FROM lists))
SELECT {_FILE_ORDER}, kind, entry_index, item ->> '$' AS entry
FROM entries
WHERE json_type(item) = 'VARCHAR'
"""

KEY_PROFILE = f"""
SELECT m.key AS key_name,
       CASE WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS json_type,
       count(*) AS monarch_count, count(DISTINCT file_name) AS file_count
FROM (SELECT file_name, monarch_json FROM {_MONARCHS} WHERE json_type(monarch_json) = 'OBJECT'),
     json_each(monarch_json) m
GROUP BY 1, 2
"""

HOUSE_SUMMARY = f"""
SELECT house, count(*) AS monarch_count, count(DISTINCT era) AS era_count,
       min(start_of_reign) AS first_reign_start, max(end_of_reign) AS last_reign_end,
       coalesce(string_agg(name, ' > ' ORDER BY start_of_reign NULLS LAST, name), '') AS succession
FROM ({FLAT_MONARCHS})
GROUP BY house
"""

SUCCESSION_CHUNKS = concat_in_chunks(
    f"({FLAT_MONARCHS})", "house", "name", " > ", "start_of_reign NULLS LAST, name"
)

BIRTHS = f"SELECT {_FILE_ORDER}, {_NAMES}, {parse_iso_date(_extract_text('Birth'))} AS birth FROM {_MONARCHS}"
