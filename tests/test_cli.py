"""End-to-end CLI tests, from landing files to stored results. All records are synthetic."""

import pytest

from loadloom import cli
from loadloom.plans.reports import REPORTS
from tests.support import get_fixture_dir, write_files


def test_help_lists_all_commands_and_reports(capsys):
    for argv in (["--help"], ["report", "--help"]):
        with pytest.raises(SystemExit):
            cli.main(argv)
    help_text = capsys.readouterr().out
    assert all(
        command.__name__.replace("_", "-") in help_text for command in cli.COMMANDS
    )
    assert all(f"{name}: " in help_text for name in REPORTS)


def test_warehouse_state_persists_across_commands(spark, tmp_path, capsys):
    landing_dir = write_files(tmp_path / "landing", {"milk_data.csv": "header\n,7,3\n"})
    warehouse_dir = str(tmp_path / "warehouse")
    cli.main(["load-milk", warehouse_dir, landing_dir])
    cli.main(
        [
            "update-milk",
            warehouse_dir,
            "--run-time",
            "2024-07-01T00:00Z",
            "--zone",
            "UTC",
        ]
    )
    capsys.readouterr()
    cli.main(["show-table", warehouse_dir, "milkings"])
    assert "whole_milk_updates_3at2024-07-01 00:00:00" in capsys.readouterr().out
    cli.main(["show-table", warehouse_dir, "milkings", "--version", "1"])
    assert "whole_milk" not in capsys.readouterr().out
    cli.main(
        ["sql", warehouse_dir, "SELECT triple_sql(cow_number::INT) AS n FROM milkings"]
    )
    assert " 21|" in capsys.readouterr().out


def test_report_writes_parquet_output(spark, tmp_path):
    output_dir = str(tmp_path / "result")
    cli.main(
        ["report", "infer_schema", get_fixture_dir("sf0.001"), "--output", output_dir]
    )
    assert spark.read.parquet(output_dir).count() == 18
