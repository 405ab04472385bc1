"""Tests for stored tables: versioning, idempotent and failed writes, keyed changes and the catalog."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import assert_true, col, lit

from loadloom.filesystem import Location
from loadloom.literals import create_literal_df
from loadloom.plans.sales import import_sales
from loadloom.scratch import (
    materialize,
    materialized,
    scratch_released,
    get_shared_folder,
)
from loadloom.tables import table as table_module
from loadloom.tables.catalog import Database
from loadloom.tables.keyed import KeyedTable
from tests.support import to_multiset


def ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    return spark.range(8).where(assert_true(col("id") < 7).isNull())


def test_all_table_versions_remain_readable(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.range(2))
    table.append(spark.range(2, 4))
    table.update(col("id") == 0, {"id": lit(9)})
    table.delete(col("id") < 3)
    table.truncate()
    table.restore(2)
    reopened = warehouse.table("t")
    snapshots = [ids(reopened.read(version)) for version in range(1, 7)]
    assert snapshots == [[0, 1], [0, 1, 2, 3], [1, 2, 3, 9], [3, 9], [], [0, 1, 2, 3]]
    assert reopened.read(5).columns == ["id"]
    for version in (-1, 0, 7):
        with pytest.raises(LookupError):
            reopened.read(version)


def test_writes_are_atomic_and_repeated_writes_are_not_evaluated(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="is not true"):
        table.append(make_failing_df(spark), "batch-1")
    assert ids(table.read()) == [0]
    table.append(spark.range(1, 2), "batch-1")
    warehouse.table("t").append(make_failing_df(spark), "batch-1")
    warehouse.table("t").create_if_absent(make_failing_df(spark))
    assert ids(table.read()) == [0, 1]


def test_append_fills_defaults_and_validates_schema_and_label(spark, warehouse):
    table = warehouse.table("t", defaults={"origin": lit("import")}).declare(
        "id BIGINT"
    )
    table.append(spark.range(1))
    table.append(create_literal_df(spark, [(None, 1)], "origin STRING, id BIGINT"))
    assert to_multiset(table.read()) == to_multiset([(0, "import"), (1, None)])
    with pytest.raises(ValueError, match="has the columns"):
        table.append(create_literal_df(spark, [("2",)], "id STRING"))
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


@pytest.mark.parametrize("compact_after", [100, 2])
def test_keyed_table_tracks_snapshots_and_net_changes(spark, warehouse, compact_after):
    def make_df(*rows):
        return create_literal_df(spark, rows, "v STRING, id INT")

    table = KeyedTable(warehouse.table("t"), ["id"], compact_after)
    table.create_if_absent(make_df(("a", 1), ("b", 2), (None, 3)))
    update_version = table.update(col("v") == "a", {"v": lit("A")})
    table.delete(col("v") != "A")
    table.upsert(make_df(("a", 1), ("d", 4)))
    assert to_multiset(table.read()) == to_multiset([("a", 1), (None, 3), ("d", 4)])
    assert to_multiset(
        table.changes(1).select("id", "v", "action", "is_update")
    ) == to_multiset([(2, "b", "DELETE", False), (4, "d", "INSERT", False)])
    replace_version = table.replace(make_df(("a", 1), ("c", 3)))
    table.restore(update_version)
    assert to_multiset(table.read(replace_version)) == to_multiset([("a", 1), ("c", 3)])
    assert (
        to_multiset(table.read())
        == to_multiset(table.read(update_version))
        == to_multiset([("A", 1), ("b", 2), (None, 3)])
    )
    assert table.changes(update_version).isEmpty()
    table.truncate()
    assert to_multiset(table.changes(update_version).select("action")) == to_multiset(
        [("DELETE",)] * 3
    )


def test_keyed_table_writes_only_changed_rows(spark, warehouse):
    table = warehouse.keyed_table("t", ["id"])
    table.create_if_absent(spark.range(1_000))
    table.delete(col("id") == 5)
    assert table.storage.rows_of(table.storage.parts()[-1:]).count() == 1
    assert ids(table.changes(1)) == [5]
    with pytest.raises(ValueError, match="key"):
        table.update(lit(True), {"id": lit(0)})


@pytest.mark.parametrize("keys", [[(7,), (7,)], [(None,)]])
def test_initial_load_and_upsert_reject_duplicate_or_null_keys(spark, warehouse, keys):
    table = warehouse.keyed_table("t", ["id"])
    with pytest.raises(Exception, match="key is null or not unique"):
        table.create_if_absent(create_literal_df(spark, keys, "id BIGINT"))
    table.create_if_absent(spark.range(1))
    with pytest.raises(Exception, match="key is null or not unique"):
        table.upsert(create_literal_df(spark, keys, "id BIGINT"))
    assert ids(table.read()) == [0]


@pytest.mark.parametrize("stored", [[], [(7, "a")]])
@pytest.mark.parametrize("delivery", [[(7, "a"), (7, "a")], [(7, "a"), (None, "b")]])
def test_replace_rejects_duplicate_or_null_keys(spark, warehouse, stored, delivery):
    table = warehouse.keyed_table("t", ["id"])
    table.create_if_absent(create_literal_df(spark, stored, "id BIGINT, v STRING"))
    with pytest.raises(Exception, match="key is null or not unique"):
        table.replace(create_literal_df(spark, delivery, "id BIGINT, v STRING"))
    assert table.version() == 1


def test_replace_handles_null_values_and_repeated_or_empty_snapshots(spark, warehouse):
    def make_df(rows):
        return create_literal_df(spark, rows, "`v.w` STRING, x INT, y STRING")

    def replace_and_get_changes(rows):
        changes_df = table.changes(table.replace(make_df(rows)) - 1)
        assert to_multiset(table.read()) == to_multiset(rows)
        return to_multiset(changes_df.select("`v.w`", "x", "y", "action", "is_update"))

    table = warehouse.keyed_table("t", ["y", "x"])
    table.create_if_absent(make_df([(None, 1, "a"), (None, 1, "")]))
    snapshot = [(None, 1, "a"), ("", 1, "")]
    assert replace_and_get_changes(snapshot) == to_multiset(
        [(None, 1, "", "DELETE", True), ("", 1, "", "INSERT", True)]
    )
    assert not replace_and_get_changes(snapshot)
    assert replace_and_get_changes([]) == to_multiset(
        (*row, "DELETE", False) for row in snapshot
    )


def test_catalog_table_enforces_varchar_length_and_fills_defaults(spark):
    database = Database.scratch(spark)
    database.create_table("t", "code VARCHAR(2), origin STRING DEFAULT 'import'")
    assert database.read("t").isEmpty()
    database.insert("t", create_literal_df(spark, [("ab",)], "code STRING"))
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        database.insert("t", create_literal_df(spark, [("abc",)], "code STRING"))
    assert database.read("t").collect() == [("ab", "import")]


def test_import_sales_rounds_amounts_and_defaults_only_omitted_columns(spark):
    amounts_df = create_literal_df(
        spark, [(Decimal("-1.5"),)], "sale_amount DECIMAL(10,2)"
    )
    null_origin_df = amounts_df.withColumn("origin", lit(None))
    imported_df = import_sales(
        Database.scratch(spark), amounts_df, null_origin_df
    ).dropna(subset="added_at")
    assert to_multiset(imported_df.drop("added_at")) == to_multiset(
        [(None, None, -2, "import"), (None, None, -2, None)]
    )


def test_sql_reads_plain_and_keyed_tables_by_name(spark, warehouse):
    warehouse.table("plain").replace(spark.range(3))
    keyed_table = warehouse.keyed_table("keyed", ["id"])
    keyed_table.create_if_absent(spark.range(3))
    keyed_table.delete(col("id") == 1)
    warehouse.publish_tables()
    assert ids(spark.sql("TABLE plain EXCEPT TABLE keyed")) == [1]


def test_existing_view_reflects_appends_updates_and_deletes(spark, warehouse):
    warehouse.table("numbers").replace(spark.range(2))
    warehouse.publish_tables()
    spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW doubled AS SELECT 2 * id AS id FROM numbers"
    )
    warehouse.table("numbers").append(spark.range(2, 3))
    assert ids(spark.table("doubled")) == [0, 2, 4]
    warehouse.table("numbers").update(col("id") == 0, {"id": lit(5)})
    assert ids(spark.table("doubled")) == [2, 4, 10]
    warehouse.table("numbers").delete(col("id") < 3)
    assert ids(spark.table("doubled")) == [10]


def test_opening_and_reading_table_lists_few_version_directories(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table_module, "APPENDS_PER_MERGE", 3)
    table = warehouse.table("t").declare("id BIGINT")
    for version in range(2, 32):
        table.append(
            spark.range(version, version + 1, numPartitions=1), f"batch-{version}"
        )
    with patch.object(
        Location, "names_in", autospec=True, side_effect=Location.names_in
    ) as names_in_spy:
        reopened = warehouse.table("t")
        assert ids(reopened.read()) == list(range(2, 32))
        assert reopened.find("batch-5").version == 5 and not reopened.find("batch-32")
    listed_versions = {
        call.args[1] for call in names_in_spy.call_args_list if call.args[1].isdigit()
    }
    assert len(listed_versions) < 16
    assert len(reopened.parts()) == 4
    assert ids(reopened.read(version=20)) == list(range(2, 21))


def test_scratch_cleanup_deletes_only_data_created_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with scratch_released():
        (file_uri,) = materialize(outer_df.coalesce(1)).inputFiles()
    assert not Path.from_uri(file_uri).parent.exists()
    assert outer_df.count() == 1


def test_materialized_job_keeps_result_and_deletes_intermediate_data(spark):
    intermediate_dfs = []

    @materialized
    def run_job(num_rows):
        intermediate_dfs.append(materialize(spark.range(num_rows, numPartitions=1)))
        return intermediate_dfs[0]

    assert ids(run_job(2)) == [0, 1]
    assert not Path.from_uri(intermediate_dfs[0].inputFiles()[0]).exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path.from_uri(file_uri).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
