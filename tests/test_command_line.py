"""Tests for the CLI, using the shared test SparkSession and synthetic CSV data."""

import json

import pytest

from callsheet import command_line
from callsheet.catalog import discover_queries
from callsheet.plans.reporting.sql import GENDER_DISTRIBUTION
from callsheet.streaming.lists import CsvIngest
from tests.comparing import assert_matches_sql


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command and returns its exit code and combined stdout and stderr."""
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    return lambda *args: (
        command_line.main([str(arg) for arg in args]),
        "".join(capsys.readouterr()),
    )


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "csv" / "people.csv"
    path.parent.mkdir()
    path.write_text(
        "name,gender,known_for_department,original_name,popularity\n"
        + "Ann,1,Acting,,2\n" * 3
    )
    return path


def test_report_supports_localized_wording(run, tmp_path, export):
    wording_path = tmp_path / "wording.json"
    wording_path.write_text(
        json.dumps({"title": "Übersicht", "warning": "Nur %s Zeilen"})
    )
    output_dir = tmp_path / "output"
    assert run(
        "report", export, output_dir, "--record-floor", 2, "--wording", wording_path
    ) == (0, "Nur 3 Zeilen\n")
    assert (
        (output_dir / "final_report.txt")
        .read_text(encoding="utf-8")
        .startswith("Übersicht\n")
    )


def test_check_prints_data_profile_and_all_failures(run, spark, tmp_path, export):
    exit_code, output = run("check", export, "--record-floor", 2)
    assert exit_code == 0
    assert f"3 records in 1 files, read with Spark {spark.version}" in output
    assert (
        "Columns: name, gender, known_for_department, original_name, popularity"
        in output
    )

    (export.parent / "short.csv").write_text("popularity,name,note\n")
    exit_code, output = run("check", export.parent)
    assert exit_code == 1
    assert "Missing columns: gender, known_for_department, original_name" in output
    assert "Failed checks: missing_columns, too_few_rows" in output

    assert run("check", tmp_path / "absent")[0] == 1
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "csv",
        "people.csv",
        "short.csv",
    ]


def test_dated_report_records_validation_failure_in_history(
    run, spark, tmp_path, export
):
    assert run("report", export, tmp_path / "output", "--date", "2024-03-01")[0] == 1
    assert (
        spark.read.parquet(str(tmp_path / "output" / "history")).first().status
        == "too_few_rows"
    )


def test_ingest_reports_exit_code_and_status_message(run, tmp_path, export):
    output_dir = tmp_path / "output"
    for args, expected_code, expected_message in [
        ((tmp_path / "absent", output_dir), 1, "Missing input"),
        ((export, output_dir), 1, "Check failed: too_few_rows"),
        ((export, output_dir, "--record-floor", 2), 0, "Wrote 3 of 3 records"),
    ]:
        exit_code, output = run("ingest", *args)
        assert exit_code == expected_code
        assert expected_message in output


def test_stream_processes_available_data_and_stops(run, spark, tmp_path, export):
    assert run("stream", "csv-ingest", export.parent, tmp_path / "job") == (0, "")
    assert CsvIngest(spark, str(tmp_path / "job")).read().count() == 3


def test_query_previews_or_writes_results(run, spark, tmp_path, awkward):
    assert "Female" in run("query", "gender_distribution", awkward)[1]
    run("query", "gender_distribution", awkward, "--output", tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), GENDER_DISTRIBUTION, awkward
    )


def test_list_prints_every_query_with_description(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list")[1].splitlines())
    assert descriptions.keys() == discover_queries().keys()
