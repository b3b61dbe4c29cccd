"""Tests for the command-line interface."""

import json

import pytest

from tablemend.cli import main
from tests.support.statements import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tablemend.cli.build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_accepts_parameters_as_cli_options(example_dir, tmp_path, capsys):
    main(["clean_dataset", example_dir, "--output-dir", str(tmp_path), "--sort-items"])
    assert capsys.readouterr().out.endswith("13 rows\n")
    assert (tmp_path / "MenuItem.csv").is_dir()


def test_malformed_data_exits_with_error_message(malformed_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["clean_dataset", malformed_dir])
    assert "malformed record time in 1 rows, such as 'junk'" in capsys.readouterr().err


def test_fail_if_condition_sets_exit_code(spark, example_dir):
    main(["check_year_range", example_dir, "--fail-if", "id > 7"])
    with pytest.raises(SystemExit) as exc_info:
        main(["check_year_range", example_dir, "--show", "1", "--fail-if", "id = 7"])
    assert exc_info.value.code == 3
