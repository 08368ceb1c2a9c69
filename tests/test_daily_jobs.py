"""End-to-end tests for the daily report and guarded ingest jobs, using synthetic CSV files."""

import datetime
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from callsheet.operators.checks import CheckFailed
from callsheet.plans.exports.ingest import run_guarded_ingest
from callsheet.plans.reporting.job import (
    ReportSettings,
    audit_outputs,
    run_daily_report,
)
from callsheet.plans.reporting.reports import (
    GENDER_REPORT,
    LEADER_REPORT,
    REPORTS,
    write_reports,
)
from callsheet.plans.reporting.run_history import DailyRuns, daily_run_history
from callsheet.plans.reporting.sql import RUN_HISTORY_WITHOUT_TIMES
from callsheet.plans.reporting.text import write_text_report
from callsheet.plans.reporting.verdict import with_verdict
from callsheet.sources.tables import inline_table
from tests.building import day, get_file_mtimes
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.measuring import track_file_reads

HEADER = "name,gender,known_for_department,original_name,popularity\n"
RECORD = "Ann,1,Acting,Ann,40\n"
SETTINGS = ReportSettings(
    record_floor=2, success_floor=5, created_at=datetime.datetime(2024, 3, 1, 6, 30)
)

EXPORT = {
    "a.csv": (
        f"{HEADER}{RECORD}Bob,2,Acting,Bob,39.9999\nCy,3,Acting,Cy,20\n,1,Acting,Hal,50\nIvy,1,,Ivy,50\n"
    ),
    "b.csv": (
        "popularity,note,original_name,known_for_department,gender,name\n"
        '20,"kept, whole",,Acting,3,Cy\n0.0004,,Dee,007,0,Dee\n0.0004,,Dee,007,0,Dee\nn/a,,Fay,Sound,,Éva\n'
    ),
}

EXPECTED_REPORT_TEXT = """\
People report
Created at: 2024-03-01T06:30:00
Total rows: 7
Cleaned rows: 7
Average popularity: 20.0001

Top 5 departments by people:
Acting: 4, average 30.0000
007: 2, average 0.0004
Sound: 1, average 0.0000

Distribution by gender:
Unknown: 3
Other: 2
Female: 1
Male: 1

Top 3 in each department:
007 | 1 | Dee | 0.0004
007 | 2 | Dee | 0.0004
Acting | 1 | Ann | 40.0
Acting | 2 | Bob | 39.9999
Acting | 3 | Cy | 20.0
Sound | 1 | Éva | None
"""


def write_export_files(export_dir, files):
    export_dir.mkdir()
    for name, text in files.items():
        (export_dir / name).write_text(text, encoding="utf-8")
    return str(export_dir)


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export_files(tmp_path_factory.mktemp("export") / "csv", EXPORT)


@pytest.fixture(scope="module")
def output_root(tmp_path_factory):
    return tmp_path_factory.mktemp("output")


@pytest.fixture(scope="module")
def published(spark, export, output_root):
    profile, published = run_daily_report(spark, export, str(output_root), SETTINGS)
    assert (profile.row_count, profile.engine_version) == (9, spark.version)
    assert profile.column_names == [*HEADER.strip().split(","), "note"]
    assert published.text.created_at == "2024-03-01T06:30:00"
    return published


def test_report_matches_expected_text(published, output_root):
    assert (output_root / "final_report.txt").read_text(
        encoding="utf-8"
    ) == EXPECTED_REPORT_TEXT
    assert published.message == "Pipeline finished successfully: 7 rows processed"


def test_extra_columns_propagate_to_all_people_tables(published):
    for table in (
        published.cleaned,
        published.partitioned,
        published.reports[LEADER_REPORT],
    ):
        assert_same_rows(
            table.read().select("name", "note").dropna(), [("Cy", "kept, whole")]
        )


def test_stored_reports_preserve_sort_order(published):
    stored_report = pq.read_table(published.reports[GENDER_REPORT].path)
    assert stored_report["gender_label"].to_pylist() == [
        "Unknown",
        "Other",
        "Female",
        "Male",
    ]


@pytest.mark.parametrize(
    ("files", "status"),
    [
        ({"a.csv": HEADER + RECORD * 2}, "too_few_rows"),
        ({"a.csv": HEADER + RECORD * 3, "b.csv": HEADER.title()}, "missing_columns"),
        ({"a.csv": HEADER + RECORD * 3, "b.csv": ""}, "missing_columns"),
        ({"a.csv": "name,gender\nAnn,1\n"}, "missing_columns"),
    ],
)
def test_rejected_export_leaves_outputs_unchanged(
    spark, tmp_path, published, output_root, files, status
):
    mtimes_before = get_file_mtimes(output_root)
    with pytest.raises(CheckFailed, match=status):
        run_daily_report(
            spark,
            write_export_files(tmp_path / "csv", files),
            str(output_root),
            SETTINGS,
        )
    assert get_file_mtimes(output_root) == mtimes_before


@pytest.mark.parametrize(
    ("cleaned_count", "status"),
    [(None, "missing_count"), (True, "missing_count"), (8, "total_mismatch")],
)
def test_text_report_is_not_written_unless_totals_match(
    tmp_path, published, cleaned_count, status
):
    with pytest.raises(CheckFailed, match=status):
        write_text_report(
            published.reports,
            cleaned_count,
            str(tmp_path / "text"),
            SETTINGS.created_at,
        )
    assert not get_file_mtimes(tmp_path)


def test_custom_sql_reports_run_on_cleaned_table(tmp_path, published):
    sql = """
        WITH stars AS (SELECT * FROM people WHERE popularity_tier = 'A-list')
        SELECT '{' || name FROM stars;
    """
    reports = write_reports(published.cleaned, str(tmp_path), {"stars": sql})
    assert_same_rows(reports["stars"].read(), [("{Ann",)])


def test_restart_reuses_completed_outputs_and_new_run_overwrites_all(
    spark, tmp_path, export, monkeypatch
):
    root = tmp_path / "output"
    settings = replace(SETTINGS, run_id="2024/03/01")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setitem(
            REPORTS,
            GENDER_REPORT,
            "SELECT string(raise_error('stopped')) AS label FROM people",
        )
        run_daily_report(spark, export, str(root), settings)
    assert not (root / "final_report.txt").exists()

    completed_mtimes = get_file_mtimes(root / "cleaned") | get_file_mtimes(
        root / "partitioned"
    )
    _, restarted_run = run_daily_report(spark, export, str(root), settings)
    assert completed_mtimes.items() <= get_file_mtimes(root).items()
    assert (root / "final_report.txt").read_text(
        encoding="utf-8"
    ) == EXPECTED_REPORT_TEXT
    assert {row.people_counted for row in audit_outputs(restarted_run).collect()} == {
        7,
        None,
    }

    next_export = write_export_files(tmp_path / "next", {"a.csv": HEADER + RECORD * 3})
    _, next_run = run_daily_report(
        spark, next_export, str(root), replace(settings, run_id="2024/03/02")
    )
    assert not completed_mtimes.items() & get_file_mtimes(root).items()
    assert (next_run.partitioned.read().count(), next_run.verdict) == (
        3,
        "notify_warning",
    )


def test_corrected_files_are_published_under_the_same_run_id(spark, tmp_path):
    root = str(tmp_path / "output")
    settings = replace(SETTINGS, run_id="2024-03-01")
    export = write_export_files(tmp_path / "csv", {"a.csv": HEADER + RECORD * 3})
    run_daily_report(spark, export, root, settings)
    (tmp_path / "csv" / "a.csv").write_text(HEADER + RECORD.replace("40", "41") * 3)
    _, corrected_run = run_daily_report(spark, export, root, settings)
    assert corrected_run.text.summary["avg_popularity"] == 41


def test_run_history_records_rejected_runs_and_upserts_corrections(spark, tmp_path):
    runs = DailyRuns(spark, str(tmp_path / "output"), SETTINGS)
    valid, undersized, corrected = (
        write_export_files(tmp_path / f"{n}", {"a.csv": HEADER + RECORD * n})
        for n in (3, 1, 4)
    )
    columns = "export_date", "status", "raw_rows", "published_date", "published_rows"
    day1_row = day(1), "ok", 3, day(1), 3

    assert [runs.run(day(1), valid), runs.run(day(2), undersized)] == [
        "ok",
        "too_few_rows",
    ]
    assert_same_rows(
        runs.history.read().select(*columns),
        [day1_row, (day(2), "too_few_rows", None, day(1), 3)],
    )
    runs.run(day(2), corrected)
    assert_same_rows(
        runs.history.read().select(*columns), [day1_row, (day(2), "ok", 4, day(2), 4)]
    )
    with pytest.raises(CheckFailed, match="late_day"):
        runs.run(day(1), valid)


def test_rejected_run_reads_only_latest_history_row(spark, tmp_path):
    runs = DailyRuns(spark, str(tmp_path / "output"), SETTINGS)
    for day_num in (1, 2, 3):
        runs.run(day(day_num), str(tmp_path / "absent"))
    with track_file_reads(spark) as stages:
        assert runs.run(day(4), str(tmp_path / "absent")) == "missing_file"
    assert sum(map(sum, stages)) == 1


def test_published_date_carries_forward_across_rejected_runs_and_reruns(
    spark, tmp_path, export
):
    runs = DailyRuns(spark, str(tmp_path / "output"), SETTINGS)
    missing_path = str(tmp_path / "absent")
    for day_num, path in [
        (1, missing_path),
        (2, export),
        (2, missing_path),
        (3, missing_path),
        (10, missing_path),
    ]:
        runs.run(day(day_num), path)
    assert_same_rows(
        runs.history.read().select("export_date", "published_date", "published_rows"),
        [(day(1), None, None), *((day(day_num), day(2), 7) for day_num in (2, 3, 10))],
    )


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_run_history_covers_all_scheduled_exports(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    history_df = daily_run_history(spark, tables_dir)
    assert_matches_sql(
        history_df.drop("created_at", "published_created_at"),
        RUN_HISTORY_WITHOUT_TIMES,
        tables_dir,
    )
    runs = history_df.collect()
    created_at_by_date = {run.export_date: run.created_at for run in runs}
    assert all((run.created_at is not None) == (run.status == "ok") for run in runs)
    assert all(
        run.published_created_at == created_at_by_date.get(run.published_date)
        for run in runs
    )


def test_success_verdict_requires_more_than_100_rows(spark):
    assert_same_rows(
        with_verdict(inline_table(spark, [(0,), (100,), (101,)], "row_count bigint")),
        [
            (0, "notify_warning", "WARNING: fewer rows than expected — 0"),
            (100, "notify_warning", "WARNING: fewer rows than expected — 100"),
            (
                101,
                "notify_success",
                "Pipeline finished successfully: 101 rows processed",
            ),
        ],
    )
    with pytest.raises(Exception, match="needs a row count"):
        with_verdict(inline_table(spark, [(None,)], "row_count bigint")).collect()


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("ingest")
    without_original_name = (
        "name,gender,known_for_department,popularity\n"
        + "Bo,2,Sound,10\n" * 3
        + ",,,\n"
    )
    export = write_export_files(base_dir / "csv", {"a.csv": without_original_name})
    for _ in range(2):
        result = run_guarded_ingest(
            spark, export, str(base_dir / "output"), record_floor=2
        )
    return result, base_dir / "output"


def test_ingest_allows_missing_original_name_and_is_idempotent(ingested):
    result, root = ingested
    assert result.record_count == 4
    assert_same_rows(
        result.cleaned.read(), [("Bo", 2, "Sound", None, 10.0, "Male", "C-list")] * 3
    )
    assert [entry.name for entry in root.iterdir()] == ["ingest"]


@pytest.mark.parametrize(
    ("text", "status"),
    [
        (HEADER + RECORD * 2, "too_few_rows"),
        (HEADER + RECORD * 3 + '"Bo\nLee",2,Sound,Bo,1\n', "count_mismatch"),
        (HEADER + RECORD * 3 + "  \n", "count_mismatch"),
        (HEADER.replace("popularity", "score") + RECORD * 3, "clean_failed"),
    ],
)
def test_rejected_ingest_leaves_outputs_unchanged(
    spark, tmp_path, ingested, text, status
):
    _, root = ingested
    mtimes_before = get_file_mtimes(root)
    with pytest.raises(CheckFailed, match=status):
        run_guarded_ingest(
            spark,
            write_export_files(tmp_path / "csv", {"a.csv": text}),
            str(root),
            record_floor=2,
        )
    assert get_file_mtimes(root) == mtimes_before
