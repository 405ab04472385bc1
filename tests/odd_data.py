"""Small edge-case datasets. All names and malformed text are synthetic test data."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_fixture_dir

SMALLEST, LARGEST = -(2**63), 2**63 - 1
DUMP_HEADER = "id,first_name,last_name,catch_phrase,timestamp"
BATCH_HEADER = "id,first_name,last_name,email,gender,ip_address"

FILES = {
    "fragments": {
        "piece_2.csv": [
            "",
            "result",
            "two,ignored",
            "NULL",
            " NULL",
            "null",
            "  ",
            ",x",
            '"a,b"',
        ],
        "piece_10.csv": [
            "NULL",
            "ten",
            "ten",
            "totally_empty",
            "\t",
            "carriage\rreturn",
        ],
        "Piece 1+copy.csv": ["result", " ", "café", "café"],
        "header only.csv": ["result"],
        "_piece.csv": ["result", "underscore"],
        ".piece [1].csv": ["result", "dot"],
        "junk.csv": ["result", "NULL", "totally_empty"],
        "blank.csv": ["", "   "],
        "mark for a header.csv": ["\ufeff", "kept"],
        "\U0001f600.csv": ["result", "last by code point"],
        "～.csv": ["result", "last by UTF-16 unit"],
    },
    "dumps": {
        "_week3_data_urgent.csv": [DUMP_HEADER, "8,Hid,Den,,2024-01-01"],
        "week3_data1_urgent.csv": [
            DUMP_HEADER,
            "7,Ann,Ash,hi,2024-02-29",
            "7,Ann,Ash,hi,2024-02-29",
            "007,,,,2/9/2024,extra,more,most",
            "6.5,Bo",
            '-0.5,NULL,"q,u",02/09/0001',
            "-0.4,zero",
            " 7,padded id",
            "1e3,exponent",
            "9" * 30 + ".5" + "0" * 60,
            "9" * 31,
            "8,a,b,late-drop at 100%,2023-02-29",
            "8,a,b,redo it: final \U0001f600!x,13/1/2024",
            "9,a,b,old\\copy,0000-01-01",
            "9,a,b,c,2024-2-09",
            "9,a,b,c,2024-02-09 ",
            ",,,,1582-10-10",
        ],
        "week3_data2 q1+q2_csv": [
            "  ",
            DUMP_HEADER.upper(),
            "7.0,Ann,Ash,v2x1,12/31/9999",
        ],
        "week3_datacsv": [DUMP_HEADER.replace("s", "ſ", 1), "0,long s"],
        "Week3_Data3_late-drop.csv": [
            DUMP_HEADER + ",remark",
            "1,a,b,c,d",
            "2,a,b,c,d,e",
        ],
        "urgent header only.csv": [DUMP_HEADER],
        "marked.csv": ["\ufeff" + DUMP_HEADER, "\ufeff15,mark inside", "16,none"],
        "urgent blank.csv": [" "],
        "_week3_data_hidden.csv": [DUMP_HEADER, "11,underscore"],
        ".week3_data 50%25 #?[x]:y.csv": [DUMP_HEADER, "12,punctuation"],
        "redo/final.gz": [DUMP_HEADER, "13,not compressed"],
        "old\\copy \U0001f600-x.csv": [DUMP_HEADER, "14," + "x" * 100_000],
    },
    "exports": {
        "export_1.csv": ["title", "", "id;name", '1;a,b;"c;d";e;f', ";", "2"],
        "export_2.csv": ["title only"],
    },
    "batches": {
        "data_batch_1-1.csv": [
            BATCH_HEADER,
            '10,"Ash, Ann","say ""hi""","",,192.0.2.1',
            '"9.5","""",b,c,d,',
            "",
            "-2.5, padded ,b,c,d,e",
            '3,"' + 'long ""field"" ' * 5_000 + '",b,c,d,e',
            *[f"3,twin {n},b,c,d,e" for n in range(10)],
        ],
        "data_batch_1-11.csv": ['broken "header', "1,a,b,c,d,e"],
        "data_batch_2-1.csv": [
            BATCH_HEADER,
            "1,a,b,c,d,e",
            '"",a,b,c,d,e',
            ",a,b,c,d,e",
        ],
        "data_batch_2-2.csv": [BATCH_HEADER, "1,a,b,c,d,e"],
        "data_batch_3-1.csv": [
            BATCH_HEADER,
            "x,a,b,c,d,e",
            "1,a",
            "1," * 20_000 + '"z"',
        ],
        "data_batch_4-1.csv": [
            BATCH_HEADER,
            '1,a"b,c,d,e,f',
            '2,"a"b,c,d,e,f',
            '3,a"",b,c,d,e',
        ],
        "data_batch_5-1.csv": [
            'id,"two',
            'lines"',
            '1,"a',
            "",
            "  ",
            'b ""c""","d',
            '",e,f,g',
            "",
        ],
        "data_batch_6-1.csv": [
            BATCH_HEADER,
            "1,a,b,c,d,e",
            '2,a,b,c,d,"open',
            "3,a,b,c,d,e",
        ],
        "data_batch_7-1.csv": [BATCH_HEADER, '"1', '",a,b,c,d,e'],
        "data_batch_8-1.csv": [BATCH_HEADER],
        "data-batch-9-1.csv": ["", " "],
        "data_batch_10-1.CSV": [BATCH_HEADER, "bad"],
        "nodash1.csv": [BATCH_HEADER, "1,a,b,c,d,e,f"],
    },
}

KEYWORDS = [
    *(
        "urgent",
        "urgent",
        "gent",
        None,
        "late_drop",
        "redo%final",
        "old\\copy",
        "q1+q2",
        "v2.1",
    ),
    *("Ash", "unused", "100%", "\U0001f600_x", "[x]", "(_", "a%a%a%a%a%zz"),
]

CONSORT_KEY = "Consort/Queen Consort"
MONARCHS = [
    {
        "Name": "Ada I",
        "Nickname": ["the A", None, "the C", "the D"],
        CONSORT_KEY: "Bo",
        "Birth": "1582-10-10",
        "Start of Reign": "0001-01-01",
        "End of Reign": "9999-12-31",
        "Age at Time of Death": " 61 YEARS ",
    },
    {
        "Name": "Ada I",
        "Nickname": "lone",
        CONSORT_KEY: [3, "Cy"],
        "Birth": "1582-10-10",
    },
    {
        "name": "lower",
        "Name": 5,
        "Nickname": [],
        CONSORT_KEY: [],
        "Birth": "1500-02-30",
    },
    {
        "Name": "",
        "Nickname": [["deep"]],
        "Birth": "1500-1-1",
        "Age at Time of Death": 61,
    },
    {
        "Name": "Zoë",
        "Duration": True,
        "Death": "0000-01-01",
        "Age at Time of Death": "6years1",
    },
    {"Name": "Al", "Nickname": {"0": "object"}, "Start of Reign": "1700-01-01"},
    {"Height": 1.5, "": None},
    {
        "Nickname": '["text that looks like an array"]',
        "Age at Time of Death": "1234567890 years",
    },
    {},
    None,
    "text",
    ["array"],
]

DOCUMENTS = {
    "_no bytes.json": "",
    ".hidden.json": "[]",
    "a.json": json.dumps(
        [{"Era": "E1", "Houses": [{"House": "H", "Monarchs": MONARCHS}]}]
    ),
    "B 2+.json": json.dumps(
        [
            {"Era": "E2", "Houses": [{"House": "H", "Monarchs": MONARCHS[:2]}, None]},
            {
                "Era": 7,
                "Houses": [{"Monarchs": [{}]}, {"House": "None", "Monarchs": []}],
            },
            {"Era": "E3", "Houses": [{"House": "Text", "Monarchs": "[1]"}]},
            {
                "Era": "E4",
                "Houses": {"House": "Object", "Monarchs": [{"Name": "Hidden"}]},
            },
            {"era": "E5", "houses": [{"House": "Lower"}]},
            None,
        ],
        indent=1,
    ).replace("/", "\\/"),
    "cut.json": '[{"Era": "E1", "Houses": [',
    "trailing.json": '[{"Era": "E1"}] x',
    "twice.json": "[1][2]",
    "bracket.json": "[1]]",
    "_empty.json": "",
    "no eras.json": " [ ]\n",
    "object.json": '{"Era": "E1", "Houses": []}',
    "null.json": "null",
    "string.json": '"[1]"',
    "number.json": "-1.5e3",
    "boolean.json": "false",
}

DATES = [
    *(
        "2020-11-02",
        "11/6/2020",
        "11/07/2020",
        "2020-11-08",
        "12/31/2019",
        "2020-01-01",
    ),
    *(
        "2120-03-16",
        "3/17/2120",
        "12/31/9999",
        "0001-01-01",
        "1582-10-10",
        "2024-02-29",
    ),
    *("2/29/2023", " 2020-11-02", "2020-11-02\n", "2020-1-2", "1/1/0000", "", None),
]
TIMES = [
    *(
        "2024-03-31 01:59:59",
        "2024-03-31 02:00:00",
        "2024-03-31 03:30:00",
        "2024-04-01 00:00:00",
    ),
    *(
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "2021-01-03 12:00:00",
        "2024-02-30 00:00:00",
    ),
    *("2024-03-31 24:00:00", "2024-03-31T02:00:00", None),
]


def build_datasets() -> dict[str, list[dict]]:
    """Return the rows of each dataset, keyed by name. Columns omitted from a row are null."""
    rng = random.Random(7)
    return {
        "stage_lines": _generate_stage_lines(rng),
        "file_keywords": [{"keyword": keyword} for keyword in KEYWORDS],
        "monarch_docs": [
            {"file_name": name, "src": src} for name, src in DOCUMENTS.items()
        ],
        "milkings": _generate_milking_records(rng),
        "span_log": _generate_span_log(rng),
        "new_hires": [
            {
                "employee_id": employee_id,
                "street_num": street_num,
                "hired_on": date(1, 1, 1),
            }
            for employee_id in (1, 1, None)
            for street_num in (
                "007",
                "-3",
                "14b",
                "",
                " 1",
                "+1",
                "9" * 18,
                "9" * 19,
                "1.0",
                None,
            )
        ],
        "ice_creams": [
            {
                "icecream_id": rng.choice([1, 2, None]),
                "icecream_flavour": flavour,
                "milktype": rng.choice(["normal", "m" * 16, None, None]),
                "icecreambrandowner": rng.choice(["o" * 50, "o" * 50, "o" * 51]),
                "recomendad_price": Decimal(price),
            }
            for flavour in ("\U0001f366" * 15, "é" * 8, "a" * 15 + " ", "", None)
            for price in ("2.50", "-2.50", "-0.49", "99999999.99")
        ],
        "wide_facts": [
            {
                **{f"c{n}": n for n in range(1, 98)},
                "c1": first_key,
                "c98": last_key,
                "c100": measure,
            }
            for first_key, last_key in product((None, 0, SMALLEST), (None, 1))
            for measure in (
                LARGEST,
                LARGEST,
                SMALLEST + 1 if first_key else SMALLEST,
                None,
            )
        ]
        + [{"c1": 5}, {"c1": 6, "c100": LARGEST}, {"c1": 6, "c100": LARGEST}],
        **generate_cdc_tables(rng),
        "employee_snapshot": [
            {"employee_id": n, "dept": rng.choice(["A", "", None])}
            for n in range(3, 15)
        ],
        "holidays": [
            {"holiday_date": day and date.fromisoformat(day)}
            for day in (
                None,
                "2019-12-31",
                "2020-01-01",
                "2020-01-01",
                "2024-03-02",
                "2120-03-18",
            )
        ],
    }


def generate_cdc_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Generate employees, sales and their CDC logs. Low cardinality forces conflicting edits."""
    texts = ["A", "a", "A ", "", None]
    amounts = [None, *map(Decimal, ("0", "-2.5", "99999999.99"))]
    edit_ids = rng.sample(range(-500, 500), 1_000)

    def make_sale(sale_id: int) -> dict:
        seller_id = rng.choice([None, 1, 1, 1, *range(14)])
        return {
            "sale_id": sale_id,
            "employee_id": seller_id,
            "sale_amount": rng.choice(amounts),
        }

    def make_edit(ops: list[str], **fields) -> dict:
        return {
            "edit_id": edit_ids.pop(),
            "commit_no": rng.choice([-1, 0, 3, 8, 9, 12, 13, 16, 17, 30]),
            "op": rng.choice(ops),
            "received_at": datetime(2024, 1, 1) + timedelta(days=rng.randrange(180)),
            **fields,
        }

    employee_edits = [
        make_edit(
            ["update"] * 25 + ["delete", "insert", "DELETE"],
            employee_id=rng.randrange(14),
            field_name=rng.choice(
                [
                    "dept",
                    "dept",
                    "last_name",
                    "job_title",
                    "title",
                    "DEPT",
                    "street_num",
                    None,
                ]
            ),
            new_value=rng.choice(texts),
        )
        for _ in range(150)
    ]
    sale_edits = [
        make_edit(
            ["insert", "update", "update", "delete", "merge"],
            **make_sale(rng.randrange(20, 90)),
        )
        for _ in range(200)
    ]
    sale_edits.append({**make_edit(["noop"], **make_sale(1)), "commit_no": 31})
    tracked_columns = ("dept", "last_name", "job_title")
    employees = [
        {"employee_id": n, **{c: rng.choice(texts) for c in tracked_columns}}
        for n in range(12)
    ]
    unreferenced_employee = {
        "employee_id": LARGEST,
        "dept": "alone",
        "city": 'q"\\\n\U0001f600',
        "street_num": 7,
    }
    return {
        "employees": [*employees, unreferenced_employee],
        "staff_sales": [make_sale(n) for n in range(70)],
        "employee_edits": employee_edits + employee_edits[:20],
        "sale_edits": sale_edits + sale_edits[:20],
    }


def write(output_dir: Path, empty: bool = False) -> str:
    """Write the datasets as Parquet (schema only if ``empty``) and return the directory path."""
    for name, rows in build_datasets().items():
        schema = pq.read_schema(f"{get_fixture_dir('sf0.001')}/{name}.parquet")
        table = pa.Table.from_pylist([] if empty else rows, schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_stage_lines(rng: random.Random) -> list[dict]:
    rows = [
        {
            "folder": folder,
            "file_name": name,
            "line_pos": (index - 2) * 700_000,
            "line": line,
            "landed_at": datetime(2024, 4, 1) - timedelta(seconds=rng.randrange(5)),
        }
        for folder, files in FILES.items()
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_milking_records(rng: random.Random) -> list[dict]:
    file_names = ["milk_data.csv"] * 8 + ["milk_data.csv.bak", "Milk_data.csv"]
    rows = [
        {
            "file_name": rng.choice(file_names),
            "milking_datetime": rng.choice(TIMES),
            "fat_percentage": fat_percentage,
            "farm_code": rng.choice(["F", "F", "f", "", None]),
            "centrifuge_start_time": start,
            "centrifuge_end_time": end,
            "centrifuge_kwph": rng.choice(
                [
                    "12.5",
                    "0.3",
                    "0.299999",
                    "-0.3",
                    "0",
                    "999999999.999999",
                    "1.1234567",
                    None,
                ]
            ),
            "centrifuge_processing_time": rng.choice([None, "stale"]),
            "task_used": rng.choice(
                [None, "whole_milk_updates_3at2024-07-01 09:00:00"]
            ),
        }
        for start, end in product(TIMES, TIMES)
        for fat_percentage in (
            "1",
            "2.96",
            "-3",
            rng.choice(["3", "03", "3.000000", "3%", " 3", None]),
        )
    ]
    return rows + rows[:30]


def _generate_span_log(rng: random.Random) -> list[dict]:
    inserts = [
        {
            "commit_no": rng.choice([1, 3, 3, 20, 20, 21, 24]),
            "op": rng.choice(["insert"] * 9 + ["INSERT"]),
            "span_id": rng.choice([1, None]),
            "start_date": start,
            "end_date": end,
        }
        for start, end, _ in product(DATES, DATES, range(2))
    ]
    return inserts + [{"commit_no": commit, "op": "truncate"} for commit in (3, 21, 21)]
