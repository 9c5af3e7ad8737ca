"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tallyhouse.catalog import all_jobs
from tallyhouse.cli import main
from tallyhouse.sources.csv_files import read_csv

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(odd, capsys):
    assert main(["top_zips", odd, "--k", "2"]) == 0
    table_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert len(table_lines) == 3


def test_save_writes_result_and_fails_if_output_exists(spark, odd, tmp_path):
    output_path = str(tmp_path / "flags.csv")
    command = [
        "calendar_flag_summary",
        odd,
        "--period",
        "2017-01-01..2017-01-07",
        "--save",
        output_path,
    ]
    assert main(command) == 0
    fridays = read_csv(spark, output_path).filter("feature = 'is_friday'").first()
    assert fridays.flagged_dates == '["2017-01-06"]'
    with pytest.raises(Exception, match="already exists"):
        main(command)


def test_missing_input_logs_error_and_returns_nonzero_exit_code(tmp_path, caplog):
    assert (
        main(["zip_summary", str(tmp_path)])
        == main(["validate_warehouse", str(tmp_path)])
        == 1
    )
    assert (
        "raw_customers.parquet" in caplog.text
        and "Nothing has been published" in caplog.text
    )
