"""Test the load jobs against files on disk. All personal data and malformed lines are synthetic."""

import json
from datetime import date

import pytest

from loadloom.literals import create_literal_df
from loadloom.plans import (
    batches,
    dumps,
    fragments,
    ice_creams,
    inventory,
    keywords,
    monarchs,
    staff,
)
from loadloom.sources.datasets import read_dataset
from loadloom.sources.folder import Folder
from tests.support import to_multiset, failing_write, write_files

FRAGMENT_FILES = {
    "piece_2.csv": "result\n\nright\nNULL\nnow,ignored\n",
    "piece_10.csv": "result\nit\ntotally_empty\nis\n",
    "piece_3.csv": "result\n",
}
UPLOAD_FILES = {
    "a-1.csv": 'header\n1.5,"Ash, Ann",,"",F,192.0.2.1\n',
    "a-2.csv": "header\n2,Bo,Birch,bo@example.org,M,192.0.2.2\n",
    "b-1.csv": 'header\n3,Cy,"two\nlines",cy@example.org,X,192.0.2.3\n',
    "b-11.csv": "header\n4,Di,Dale,di@example.org,F,192.0.2.4\n",
}


@pytest.fixture
def landed(spark, tmp_path):
    return lambda files: Folder(spark, write_files(tmp_path / "landing", files))


def test_first_field_table_is_created_only_once(landed, warehouse):
    first_df = fragments.create_first_field_table(
        landed({"a": "result\n \nNULL,x\n,y\n"}), warehouse
    )
    second_df = fragments.create_first_field_table(landed({"b": "more\n"}), warehouse)
    assert (
        to_multiset(first_df)
        == to_multiset(second_df)
        == to_multiset([("result",), ("NULL",), (None,)])
    )


def test_load_fragments_deletes_placeholder_rows_after_load(landed, warehouse):
    loaded_df = fragments.load_fragments(landed(FRAGMENT_FILES), warehouse)
    assert to_multiset(loaded_df.select("result", "file_row_number")) == to_multiset(
        [("right", 1), ("now", 3), ("it", 1), ("is", 3)]
    )
    assert warehouse.table("fragments").read(version=1).count() == 6


def test_fragments_are_concatenated_in_file_name_and_row_order(spark, landed):
    folder = landed(FRAGMENT_FILES)
    fragments.whole_text(folder)
    assert spark.table("whole_text").collect() == [("it is right now", 4)]
    assert to_multiset(fragments.concat_fragments_in_chunks(folder, 3)) == to_multiset(
        [(1, "it is right", 3), (2, "now", 1)]
    )
    assert ("piece_3.csv", "", 0) in to_multiset(
        fragments.concat_fragments_by_file(folder)
    )
    assert ("piece_2.csv", 5, 1, 1, 1, 2) in to_multiset(
        fragments.reconcile_line_counts(folder)
    )


def test_inventory_reports_top_level_folder(landed):
    files_df = inventory.list_landing_folders(
        landed({"dumps/day 1/a+b": "12345", "loose": "é"})
    )
    assert to_multiset(files_df.drop("last_modified")) == to_multiset(
        [("dumps", "day 1/a+b", 5), ("", "loose", 2)]
    )


def test_typed_load_quarantines_invalid_lines_with_lineage(landed, warehouse):
    text = dumps.EXPECTED_HEADER.upper() + "\nx,Al\n2.5,Bo,,,1/2/2024,more\n3,,,,soon\n"
    folder = landed({"week3_data1.csv": text, "other.csv": "header\n4\n"})
    assert dumps.load_typed(folder, warehouse).collect() == [
        ("week3_data1.csv", 2, 3, "Bo", None, None, date(2024, 1, 2))
    ]
    assert to_multiset(
        warehouse.table("dump_quarantine").read().drop("file_name")
    ) == to_multiset([(1, "x,Al", "bad_id"), (3, "3,,,,soon", "bad_time_stamp")])
    assert dumps.load_raw(folder, warehouse).count() == 4
    assert to_multiset(dumps.check_headers(folder).drop("header")) == to_multiset(
        [("week3_data1.csv", 5, True, 3, 2), ("other.csv", 1, False, 1, 0)]
    )


@pytest.mark.parametrize("crash_at", ["dump_files", "dump_history"])
def test_incremental_load_ingests_files_exactly_once_after_crash(
    landed, warehouse, crash_at
):
    dumps.load_new_files(
        landed({"a": "header\n1\n1\n", "no rows": "header\n"}), warehouse
    )
    with failing_write(crash_at), pytest.raises(OSError):
        dumps.load_new_files(landed({"b": "header\n2\n"}), warehouse)
    folder = landed({"a": "header\nsent again\n", "A": "header\n1\n1\n"})
    dumps.load_new_files(folder, warehouse)
    version = warehouse.table("dump_history").version()
    dumps.load_new_files(folder, warehouse)
    assert warehouse.table("dump_history").version() == version
    assert to_multiset(
        dumps.get_loaded_files(warehouse).drop("load_run")
    ) == to_multiset([("a", 2), ("no rows", 0), ("b", 1), ("A", 2)])


def test_audit_reads_keyword_file_and_publishes_view(spark, landed, warehouse):
    folder = landed(
        {
            "keywords.csv": "keyword,added_by\nlate_drop,Ann\ndrop,Bo\n",
            "late-drop.csv": "header\n1\n\n2\n",
            "late-DROP.csv": "header\n1\n",
        }
    )
    keywords_df = keywords.read_keyword_file(folder.matching("keywords.csv"))
    audit_df = keywords.audit_files(folder, keywords_df, warehouse)
    assert (
        audit_df.collect()
        == spark.table("keyword_files").collect()
        == [("late-drop.csv", 2)]
    )
    warehouse.table("keywords").append(keywords_df.replace("drop", "DROP"))
    assert ("late-DROP.csv", 1) in to_multiset(spark.table("keyword_files"))


def test_append_typed_adds_new_files_and_is_idempotent(landed, warehouse):
    dumps.append_typed(landed({"dumps/a": "header\n1\nx\n"}), warehouse)
    folder = landed({"exports/a": "title\nheader\n2;Bo\ny\n", "other/a": "header\n3\n"})
    with failing_write("dump_typed"), pytest.raises(OSError):
        dumps.append_typed(folder, warehouse)
    for _ in range(2):
        loaded_df = dumps.append_typed(folder, warehouse).select(
            "file_name", "id", "load_run"
        )
        assert to_multiset(loaded_df) == to_multiset(
            [("dumps/a", 1, 1), ("exports/a", 2, 2)]
        )
    assert to_multiset(
        warehouse.table("dump_quarantine").read().select("line")
    ) == to_multiset("xy")


def test_fragment_and_batch_loads_append_new_files(landed, warehouse):
    for files in (
        {"a-1.csv": UPLOAD_FILES["a-2.csv"]},
        {"b-1.csv": UPLOAD_FILES["b-11.csv"]},
    ):
        fragments_df = fragments.load_fragments(landed(files), warehouse)
        batches.load_with_report(landed(files), warehouse)
    assert to_multiset(fragments_df.select("result")) == to_multiset("24")
    assert to_multiset(
        warehouse.table("batch_rows").read().select("id")
    ) == to_multiset([(2,), (4,)])


def test_malformed_batch_file_is_skipped_entirely(spark, landed, warehouse):
    folder = landed(UPLOAD_FILES)
    report_df = batches.load_with_report(folder, warehouse)
    assert ("b-1.csv", "SKIPPED", 2, 0, 2, 1, "quoting") in to_multiset(report_df)
    assert to_multiset(
        warehouse.table("batch_rows").read().select("id")
    ) == to_multiset([(2,), (4,)])
    batches.load_for_session(folder)
    assert (2, "Ash, Ann", None, "", "F", "") in to_multiset(
        spark.table("batch_people")
    )


def test_multiline_load_allows_newlines_in_quoted_fields(landed, warehouse):
    records_df = batches.load_multiline(landed(UPLOAD_FILES), warehouse)
    assert to_multiset(records_df.select("last_name")) == to_multiset(
        [(None,), ("two\nlines",), ("Dale",)]
    )


def test_aborted_upload_loads_no_rows(landed, warehouse):
    for _ in range(2):
        report_df = batches.load_uploads(
            landed(UPLOAD_FILES), warehouse, label="monday"
        )
    assert to_multiset(report_df) == to_multiset(
        [("a", "LOADED", 2, 0, 2), ("b", "ABORTED", 2, 2, 0)]
    )
    assert to_multiset(
        warehouse.table("upload_rows").read().select("upload")
    ) == to_multiset([("a",)] * 2)


def test_ingest_stores_valid_json_as_variant_and_invalid_json_as_text(
    landed, warehouse
):
    files = {
        "good.json": '[\n {"Era": "First"},\n null\n]',
        "bad.json": '[{"Era": 1, "Era": 2}]',
    }
    report_df = monarchs.ingest_raw_documents(landed(files).documents(), warehouse)
    assert to_multiset(report_df) == to_multiset(
        [("good.json", True, "array", 2), ("bad.json", False, None, None)]
    )
    raw_df = warehouse.table("raw_documents").read()
    extracted_df = raw_df.selectExpr(
        "variant_get(document, '$[0].Era', 'string')", "invalid_text"
    )
    assert to_multiset(extracted_df) == to_multiset(
        [("First", None), (None, files["bad.json"])]
    )


def test_ingest_preserves_json_keys_differing_only_in_case(spark, warehouse):
    document = [
        {"Name": "a", "name": 1.25, "": None, "a.b c": [], "NAME": {"x": 10**30}}
    ] * 3
    files_df = create_literal_df(
        spark, [("f", json.dumps(document))], "file_name STRING, src STRING"
    )
    monarchs.ingest_raw_documents(files_df, warehouse)
    (stored_json,) = (
        warehouse.table("raw_documents").read().selectExpr("to_json(document)").first()
    )
    assert json.loads(stored_json) == document


def test_staff_rows_that_fail_a_cast_are_quarantined(spark, warehouse):
    source_df = create_literal_df(
        spark, [("007", 1), ("14b", 2)], "Street_Num STRING, EMPLOYEE_ID INT"
    )
    loaded_df = staff.load_by_name([source_df], warehouse)
    assert loaded_df.select("employee_id", "street_num", "city").collect() == [
        (1, 7, None)
    ]
    (quarantined_row,) = warehouse.table("staff_quarantine").read().collect()
    assert json.loads(quarantined_row.row) == {"employee_id": 2, "street_num": "14b"}
    assert quarantined_row.violations == [("street_num", "bad", None)]


def test_every_product_is_either_inserted_or_quarantined(spark, warehouse, odd_dir):
    source_df = read_dataset(spark, odd_dir, "ice_creams")
    inserted_count = ice_creams.insert_products(source_df, warehouse).count()
    quarantined_count = warehouse.table("ice_cream_quarantine").read().count()
    assert (
        inserted_count
        and quarantined_count
        and inserted_count + quarantined_count == source_df.count()
    )


def test_schema_evolution_preserves_existing_rows_and_loads_files_exactly_once(
    spark, warehouse, tmp_path
):
    source_dir = str(tmp_path / "staff [new] 100%")

    def append_source_row(row, schema):
        create_literal_df(spark, [row], schema).write.parquet(source_dir, mode="append")

    append_source_row((1, 7), "id BIGINT, street_num BIGINT")
    assert staff.load_new_files(source_dir, warehouse).collect() == [(1, 7)]
    append_source_row((2, "7b", True), "ID BIGINT, street_num STRING, remote BOOLEAN")
    with failing_write(staff.INFERRED_TABLE), pytest.raises(OSError):
        staff.load_new_files(source_dir, warehouse)
    append_source_row((3,), "id BIGINT")
    expected = to_multiset([(1, "7", None), (2, "7b", True), (3, None, None)])
    for _ in range(2):
        assert to_multiset(staff.load_new_files(source_dir, warehouse)) == expected
    commits = warehouse.table(staff.INFERRED_TABLE).newest_first()
    assert [commit.mode for commit in commits] == [
        "append",
        "replace",
        "append",
        "replace",
    ]
