"""End-to-end tests for the batch job, from CSV files to tables. Corrupted records are synthetic."""

import logging

import pytest

from blotter.__main__ import main
from tests.made_up import make_csv_text, make_valid_export


@pytest.fixture
def export(tmp_path):
    """Provide a function that writes rows to a CSV file and returns its path."""

    def write_csv(rows):
        path = tmp_path / f"export-{len(rows)}.csv"
        path.write_text(make_csv_text(rows))
        return str(path)

    return write_csv


def test_command_line(spark, export, tmp_path, capsys):
    tables_dir = tmp_path / "tables"
    args = [export(make_valid_export()), "--folder", str(tables_dir)]
    assert main([*args, "--dry-run"]) == 0
    assert main([*args, "--dry-run", "--as-of", "2020-03-05"]) == 1
    assert "date_range" in capsys.readouterr().err
    assert not tables_dir.exists()
    assert main(args) == 0
    assert "crimes: exported" in capsys.readouterr().out
