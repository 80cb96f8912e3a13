"""Tests for the CLI, run in the shared test Spark session."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from cuadre import cli
from cuadre.catalog import JOBS
from cuadre.session import temporary_settings
from tests.tables import read_published_table


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for arguments in (["--help"], *([job, "--help"] for job in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(arguments)
    assert "--cutoff" in capsys.readouterr().out


def test_options_are_parsed_to_expected_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["reports_over_threshold", "--threshold", "0.10"]
    ).threshold == Decimal("0.10")
    assert parse(["guarded_sql", "--time-limit", "1.5"]).time_limit == 1.5
    assert parse(["reports_per_month", "--chronological", "--conf", "a=b=c"]).conf == [
        ("a", "b=c")
    ]
    with pytest.raises(SystemExit, match="2"):
        parse(["reports_over_threshold", "--threshold", "much"])


def test_publishes_result_of_query_only_job(spark, rough_source, output, capsys):
    assert (
        cli.main(
            [
                "top_deposit_employees",
                "--source",
                rough_source,
                "--output",
                output,
                "--count",
                "2",
            ]
        )
        == 0
    )
    assert [
        row["place"]
        for row in read_published_table(spark, output, "top_deposit_employees")
    ] == [1, 2]
    assert "|place|" in capsys.readouterr().out


def test_failures_return_exit_code_one(spark, rough_source, tmp_path, caplog):
    assert (
        cli.main(["work_order_master_load", "--source", str(tmp_path / "absent")]) == 1
    )
    assert (
        cli.main(
            ["balance_at_cutoff", "--source", rough_source, "--cutoff", "yesterday"]
        )
        == 1
    )
    assert "'yesterday' is not a day" in caplog.text


def test_csv_export_preserves_headers_row_order_and_text(spark, rough_source, output):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            cli.main(
                ["ledger_employee_names", "--source", rough_source, "--output", output]
            )
            == 0
        )
    assert (
        cli.main(
            [
                "export_csv",
                "--source",
                f"{output}/ledger_employee_names",
                "--output",
                output,
            ]
        )
        == 0
    )
    exported_rows = []
    for path in sorted(Path(output, "export_csv").rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            exported_rows += csv.DictReader(file)
    assert len(exported_rows) > 3 and exported_rows == read_published_table(
        spark, output, "ledger_employee_names"
    )
