"""Daily report job: validate and clean an export, publish the reports and emit a quality verdict."""

import datetime
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callsheet.operators.checks import CheckFailed, check_counts_match, enforce
from callsheet.plans.exports.archive import run_for_each_export
from callsheet.plans.exports.loading import extra_columns, open_export, read_people
from callsheet.plans.exports.preflight import ExportProfile, profile_export
from callsheet.plans.reporting.reports import (
    DEPARTMENT_REPORT,
    GENDER_REPORT,
    LEADER_REPORT,
    REPORTS,
    store_report,
)
from callsheet.plans.reporting.text import (
    REPORT_FILE,
    TextReport,
    retract_text_report,
    write_text_report,
)
from callsheet.plans.reporting.verdict import with_verdict
from callsheet.rules import EXPORT_RECORD_THRESHOLD, REPORT_ROW_THRESHOLD, clean
from callsheet.session import run_concurrently
from callsheet.sources.departments import open_by_department, replace_by_department
from callsheet.sources.files import Folder
from callsheet.sources.parquet import StoredTable, open_table, replace_table
from callsheet.sources.tables import inline_table, read_table
from callsheet.sources.text import read_text_file
from callsheet.wording import ReportTemplates
from callsheet.workspace import work_folder


@dataclass(frozen=True)
class ReportSettings:
    """Configuration for a report run.

    Attributes:
        record_floor: record count that an export must exceed to be loaded.
        success_floor: row count that a report must exceed to count as a success.
        created_at: timestamp shown in the text report; defaults to the local time of the run.
        run_id: run identifier, such as the run date. A restart with the same id and input files
            reuses completed outputs. Otherwise all outputs are overwritten.
    """

    record_floor: int = EXPORT_RECORD_THRESHOLD
    success_floor: int = REPORT_ROW_THRESHOLD
    created_at: datetime.datetime | None = None
    run_id: str | None = None
    wording: ReportTemplates = ReportTemplates()


@dataclass(frozen=True)
class PublishedReport:
    """The six outputs of a run and its quality verdict."""

    cleaned: StoredTable
    partitioned: StoredTable
    reports: dict[str, StoredTable]
    text: TextReport
    verdict: str
    message: str


class ReportRun:
    """Publishes a people dataset under one output root in resumable stages.

    Each completed stage writes a marker file to its directory, named after the run id and the input
    ``fingerprint``. A directory without that marker (a partial write or another run's output) is
    overwritten. The previous text report is retracted before the first table is overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: ReportSettings = ReportSettings(),
        fingerprint: str = "",
    ):
        self.spark = spark
        self.root = root
        self.settings = settings
        self._marker = f"_FINISHED_{quote(settings.run_id or uuid.uuid4().hex, safe='')}_{fingerprint}"

    def store_cleaned(
        self, people_df: DataFrame, expected_count: int | None = None
    ) -> StoredTable:
        """Write ``cleaned``, validating the input row count against ``expected_count`` if given."""

        def write(path: str) -> StoredTable:
            retract_text_report(
                self.spark, f"{self.root}/{REPORT_FILE}", self.settings.wording
            )
            metrics = Observation()
            table = replace_table(
                clean(people_df.observe(metrics, F.count("*").alias("parsed_rows"))),
                path,
            )
            if expected_count not in (None, metrics.get["parsed_rows"]):
                raise CheckFailed(
                    "count_mismatch", {"raw_rows": expected_count, **metrics.get}
                )
            return table

        return self._stage("cleaned", write)

    def store_report(self, cleaned: StoredTable, name: str) -> StoredTable:
        """Write the named report to ``reports/<name>``."""
        return self._stage(
            f"reports/{name}", partial(store_report, cleaned, REPORTS[name])
        )

    def store_partitioned(self, cleaned: StoredTable) -> StoredTable:
        """Write ``partitioned``, a copy of the cleaned table partitioned by department."""
        open_fn = partial(open_by_department, schema=cleaned.schema)
        return self._stage(
            "partitioned", partial(replace_by_department, cleaned.read()), open_fn
        )

    def complete(
        self, people_df: DataFrame, expected_count: int | None = None
    ) -> PublishedReport:
        """Run all pending stages, then write the text report and print the verdict message."""
        cleaned = self.store_cleaned(people_df, expected_count)
        report_stages = [partial(self.store_report, cleaned, name) for name in REPORTS]
        partitioned, *report_tables = run_concurrently(
            self.spark, [partial(self.store_partitioned, cleaned), *report_stages]
        )
        reports = dict(zip(REPORTS, report_tables, strict=True))

        templates = self.settings.wording
        created_at = self.settings.created_at or datetime.datetime.now()
        path = f"{self.root}/{REPORT_FILE}"
        text_report = write_text_report(
            reports, cleaned.row_count, path, created_at, templates
        )

        row_count_df = inline_table(
            self.spark, [(text_report.summary["row_count"],)], "row_count bigint"
        )
        result = with_verdict(
            row_count_df, self.settings.success_floor, templates
        ).first()
        print(result["message"])
        return PublishedReport(
            cleaned,
            partitioned,
            reports,
            text_report,
            result["verdict"],
            result["message"],
        )

    def _stage(
        self,
        name: str,
        write_fn: Callable[[str], StoredTable],
        open_fn: Callable[[SparkSession, str], StoredTable] = open_table,
    ) -> StoredTable:
        stage_dir = Folder(self.spark, f"{self.root}/{name}")
        if stage_dir.has(self._marker):
            return open_fn(self.spark, stage_dir.path)
        table = write_fn(stage_dir.path)
        stage_dir.touch(self._marker)
        return table


def run_daily_report(
    spark: SparkSession,
    csv_path: str,
    output_root: str,
    settings: ReportSettings = ReportSettings(),
) -> tuple[ExportProfile, PublishedReport]:
    """Validate the CSV file or directory at ``csv_path`` and publish it under ``output_root``.

    Returns the input profile and the published outputs.

    Raises:
        FileNotFoundError: if there are no input files.
        CheckFailed: with status ``missing_columns`` or ``too_few_rows`` before anything is
            written, or ``count_mismatch`` or ``total_mismatch`` before the text report is written.
    """
    files = open_export(spark, csv_path)
    profile = profile_export(files, settings.record_floor)
    profile.enforce()
    people_df = read_people(files, extras=extra_columns(profile.column_names))
    run = ReportRun(spark, output_root, settings, files.fingerprint)
    return profile, run.complete(people_df, profile.row_count)


def audit_outputs(published: PublishedReport) -> DataFrame:
    """Read back all six outputs and return their row counts and, where applicable, person counts.

    Raises:
        CheckFailed: if an output's person count differs from the cleaned row count.
    """
    spark = published.cleaned.spark
    row_count = F.count("*")
    null_lit = F.lit(None).cast("bigint")
    person_count = F.coalesce(F.sum("person_count"), F.lit(0))
    # Names may contain embedded newlines, which must not count as extra report lines.
    embedded_newlines = published.text.lines.agg(
        F.sum(F.regexp_count("line", F.lit("\n")))
    ).scalar()

    outputs = [
        ("cleaned", published.cleaned.read(), row_count, row_count),
        ("partitioned", published.partitioned.read(), row_count, row_count),
        (
            DEPARTMENT_REPORT,
            published.reports[DEPARTMENT_REPORT].read(),
            row_count,
            person_count,
        ),
        (
            GENDER_REPORT,
            published.reports[GENDER_REPORT].read(),
            row_count,
            person_count,
        ),
        (LEADER_REPORT, published.reports[LEADER_REPORT].read(), row_count, null_lit),
        (
            "final_report",
            read_text_file(spark, published.text.path),
            row_count - embedded_newlines,
            null_lit,
        ),
    ]
    count_dfs = (
        df.agg(F.lit(name), rows_expr, people_expr)
        for name, df, rows_expr, people_expr in outputs
    )
    audit_df = inline_table(
        spark,
        reduce(DataFrame.union, count_dfs).collect(),
        "output_name string, row_count bigint, people_counted bigint",
    )
    totals_df = audit_df.dropna().withColumn(
        "cleaned_count", F.lit(published.cleaned.row_count)
    )
    enforce(
        check_counts_match(totals_df, "people_counted", "cleaned_count"),
        "total_mismatch",
    )
    return audit_df


def daily_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily report for each scheduled export; a failed date does not stop the others."""
    result_schema = (
        "status string, raw_rows bigint, cleaned_rows bigint, department_count bigint, "
        "avg_popularity double, verdict string"
    )
    return run_for_each_export(spark, tables, _run_and_summarise, result_schema)


def report_job_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Stop a run after its first report, resume it in a second run, and audit the outputs."""
    people_df = read_table(spark, tables, "people")
    root = work_folder(spark, "report")
    settings = ReportSettings(run_id="restart")

    interrupted_run = ReportRun(spark, root, settings)
    interrupted_run.store_report(
        interrupted_run.store_cleaned(people_df), DEPARTMENT_REPORT
    )

    return audit_outputs(ReportRun(spark, root, settings).complete(people_df))


def _run_and_summarise(spark: SparkSession, csv_folder: str, output_root: str) -> tuple:
    try:
        profile, published = run_daily_report(spark, csv_folder, output_root)
    except FileNotFoundError:
        return "missing_file", 0, None, None, None, None
    except CheckFailed as exc:
        return exc.status, exc.observed.get("raw_rows"), None, None, None, None
    department_count = published.reports[DEPARTMENT_REPORT].row_count
    avg_score = published.text.summary["avg_popularity"]
    return (
        "ok",
        profile.row_count,
        published.cleaned.row_count,
        department_count,
        avg_score,
        published.verdict,
    )
