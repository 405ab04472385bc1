"""Tests for file sources: names, pruning, line numbers and CSV parsing. Malformed files are synthetic."""

import csv
import io
import os

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from loadloom.literals import create_literal_df
from loadloom.session import settings
from loadloom.sources import multiline
from loadloom.sources.csv import CsvFormat, count_data_lines, scan_csv, split_lines
from loadloom.sources.folder import Folder, ScannedFiles
from loadloom.sources.generate import generate_random_integers
from loadloom.sources.parquet import read_with_merged_schema
from loadloom.sources.stage import LineTable
from tests.support import to_multiset, get_executed_plan, write_files

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 1_000,
    "spark.sql.files.openCostInBytes": 1,
}


def test_file_names_are_relative_and_preserve_special_characters(spark, tmp_path):
    names = ["a b+c.csv", "100%25 #?[1].csv", "prüfen", "day 1/piece.csv"]
    folder = Folder(
        spark, write_files(tmp_path / "länd ing", dict.fromkeys(names, "é\n"))
    )
    assert to_multiset(folder.files().drop("last_modified")) == to_multiset(
        (name, 3) for name in names
    )
    assert to_multiset(folder.documents()) == to_multiset(
        (name, "é\n") for name in names
    )
    assert to_multiset(folder.numbered_lines()) == to_multiset(
        (name, "é", 1) for name in names
    )


def test_folder_includes_hidden_and_empty_files(spark, tmp_path):
    non_empty_names = [
        "a.csv",
        "_b.csv",
        ".c c.csv",
        "_day/d.csv",
        "day/_e",
        "f.csv._COPYING_",
    ]
    files = dict.fromkeys(non_empty_names, "x\n") | dict.fromkeys(
        ["no bytes.csv", "day/_none.csv"], ""
    )
    folder = Folder(spark, write_files(tmp_path / "landing", files))
    assert to_multiset(folder.files().dropna().drop("last_modified")) == to_multiset(
        (name, len(text)) for name, text in files.items()
    )
    assert to_multiset(folder.documents()) == to_multiset(files.items())
    assert to_multiset(folder.numbered_lines()) == to_multiset(
        (name, "x", 1) for name in non_empty_names
    )
    assert to_multiset(folder.matching("_b.*|no.*").file_names()) == to_multiset(
        [("_b.csv",), ("no bytes.csv",)]
    )
    assert Folder(spark, f"{folder.path}/_b.csv").documents().collect() == [
        ("_b.csv", "x\n")
    ]


def test_folder_accepts_single_file_path(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "1,2\r\n3\r\n", "b.csv": "other\n"})
    df = scan_csv(Folder(spark, str(tmp_path / "a.csv")), CsvFormat(), fields=3)
    assert to_multiset(df) == to_multiset(
        [("a.csv", 1, "1", "2", None), ("a.csv", 2, "3", None, None)]
    )


def test_folder_requires_existing_path_and_does_not_expand_globs(spark, tmp_path):
    write_files(tmp_path, {"day 1/a.csv": "1\n"})
    with pytest.raises(FileNotFoundError):
        Folder(spark, f"{tmp_path}/*/a.csv").lines()


def test_percent_encoded_file_names_are_decoded(spark, tmp_path):
    folder = Folder(
        spark, write_files(tmp_path, {"%5Fa+%25.csv": "x\n"}), encoded_names=True
    )
    assert folder.matching("_a.*").file_names().collect() == [("_a+%.csv",)]


def test_pruned_files_are_never_opened(spark, tmp_path):
    files = {"new1.csv": "x\n", "old1.csv.gz": "opening this would fail"}
    folder = Folder(spark, write_files(tmp_path, files))
    os.utime(tmp_path / "old1.csv.gz", (1, 1))
    filtered_by_name = folder.matching(r"\w+[.]csv"), folder.matching_glob("*1.csv")
    for filtered_folder in (*filtered_by_name, folder.modified_since(10**7)):
        assert filtered_folder.numbered_lines().collect() == [("new1.csv", "x", 1)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_row_numbers_are_independent_of_file_splits(spark, tmp_path, broadcast_limit):
    body = "".join(f"{n}\n" + " \n" * (n % 3) for n in range(1, 2_001))
    files = {
        "long.csv": "\n" * 2_500 + "title\nheader\n" + body,
        "short.csv": "title\nheader\n1",
    }
    folder = Folder(spark, write_files(tmp_path, files))
    csv_format = CsvFormat(skip_lines=2)
    with settings(
        spark,
        {**SMALL_SPLITS_CONF, "spark.sql.autoBroadcastJoinThreshold": broadcast_limit},
    ):
        assert folder.lines().rdd.getNumPartitions() > 10
        rows = to_multiset(scan_csv(folder, csv_format, fields=1))
        counts = to_multiset(count_data_lines(folder.lines(), csv_format))
    assert rows == to_multiset(
        [*(("long.csv", n, str(n)) for n in range(1, 2_001)), ("short.csv", 1, "1")]
    )
    assert counts == to_multiset([("long.csv", 2_000), ("short.csv", 1)])


def test_folder_pins_splits_without_modifying_session(spark, tmp_path):
    original_conf = spark.conf.getAll
    numbered_df = Folder(
        spark, write_files(tmp_path, {"a.csv": "line\n" * 1_000})
    ).numbered_lines()
    assert numbered_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert SparkSession.active() is spark
    with settings(spark, SMALL_SPLITS_CONF):
        assert sorted(row.line_no for row in numbered_df.collect()) == list(
            range(1, 1_001)
        )


def test_line_numbering_fails_when_file_splits_change(spark, tmp_path):
    scan_df = spark.read.text(
        write_files(tmp_path, {"a.csv": "line\n" * 1_000})
    ).selectExpr(
        "'a.csv' AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )
    numbered_df = ScannedFiles(scan_df).numbered_lines()
    with settings(spark, SMALL_SPLITS_CONF), pytest.raises(
        Exception, match="split differently"
    ):
        numbered_df.collect()


def test_line_numbering_does_not_shuffle_lines(spark, tmp_path):
    folder = Folder(spark, write_files(tmp_path, {"a.csv": "1\n2\n"}))
    assert "hashpartitioning" not in get_executed_plan(
        scan_csv(folder, CsvFormat(), fields=1)
    )


def test_csv_format_supports_custom_separator_quote_and_null_markers(spark, tmp_path):
    text = "'a|b'|'it''s'|''||N/A| N/A\nbro'ken|x\n"
    csv_format = CsvFormat(separator="|", quote="'", null_markers=("N/A",))
    df = scan_csv(
        Folder(spark, write_files(tmp_path, {"f": text})), csv_format, fields=6
    )
    assert to_multiset(df) == to_multiset(
        [("f", 1, "a|b", "it's", "", None, None, " N/A"), ("f", 2, *[None] * 6)]
    )


@pytest.mark.parametrize(
    "options", [{"separator": "::"}, {"quote": ","}, {"skip_lines": -1}]
)
def test_csv_format_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        CsvFormat(**options)


RECORDS_STRATEGY = st.lists(
    st.tuples(*[st.text('a ,"\né', min_size=1, max_size=6)] * 3), max_size=40
)


@hypothesis_settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(files=st.lists(RECORDS_STRATEGY, min_size=4, max_size=6))
def test_csv_writer_records_round_trip(spark, tmp_path_factory, files):
    file_contents = {"unclosed": 'a,b,c\n"a,b,c\nd,e,f\n', "stray": 'a,b"\nb",c\n'}
    for file_index, records in enumerate(files):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(records)
        file_contents[str(file_index)] = buffer.getvalue()
    folder = Folder(
        spark, write_files(tmp_path_factory.mktemp("records"), file_contents)
    )
    csv_format = CsvFormat(quote='"')
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(multiline, "LINES_PER_BLOCK", 3)
        df = split_lines(
            multiline.read_data_records(folder, csv_format), csv_format, ["a", "b", "c"]
        )
    assert to_multiset(df.drop("line", "field_count")) == to_multiset(
        (str(file_index), row_number, *record)
        for file_index, records in enumerate(files)
        for row_number, record in enumerate(records, start=1)
    )


def test_random_integers_depend_on_seed_not_partitioning(spark):
    def generate_rows(seed, num_partitions):
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": num_partitions}):
            return to_multiset(generate_random_integers(spark, 200, 3, seed))

    assert (
        generate_rows(1, num_partitions=2)
        == generate_rows(1, num_partitions=7)
        != generate_rows(-1, num_partitions=2)
    )


def test_parquet_schema_merge_resolves_type_conflicts(spark, tmp_path):
    for columns in (["1L AS id", "true AS flag"], ["'2b' AS id"]):
        spark.range(1).selectExpr(*columns).write.parquet(
            str(tmp_path / "a b"), mode="append"
        )
    assert to_multiset(
        read_with_merged_schema(spark, str(tmp_path / "a b"))
    ) == to_multiset([("1", True), ("2b", None)])


def test_strict_scan_reports_file_with_unclosed_quote(spark, tmp_path):
    folder = Folder(spark, write_files(tmp_path, {"open.csv": '"a,b\n'}))
    with pytest.raises(ValueError, match="open.csv"):
        multiline.scan_records(folder, CsvFormat(quote='"'), ["a"])


def test_multiline_reader_skips_null_lines_and_keeps_null_file_names_and_duplicates(
    cluster, monkeypatch
):
    monkeypatch.setattr(multiline, "LINES_PER_BLOCK", 2)
    lines = [None, "header", "a", '"b', None, None, None, "", 'c"', "d", "e", " "]
    rows = [
        (name, *line) for name in ("f", None) for line in [*enumerate(lines), (10, "e")]
    ]
    rows += [("only null", 1, None), ("only blank", 1, "")]
    stage = LineTable(
        create_literal_df(
            cluster, rows, "file_name STRING, line_pos BIGINT, line STRING"
        )
    )
    csv_format = CsvFormat(skip_lines=1, quote='"')
    assert to_multiset(
        multiline.read_data_records(stage, csv_format, strict=True)
    ) == to_multiset(
        (name, *record)
        for name in ("f", None)
        for record in enumerate(["a", '"b\n\nc"', "d", "e", "e"], start=1)
    )
    assert multiline.read_data_records(
        stage.matching("none"), csv_format, strict=True
    ).isEmpty()
