"""Render the final text report from the three stored reports."""

import datetime
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.numbers import format_decimal, plain_decimal
from callsheet.operators.ranking import order_by_count_desc, with_position
from callsheet.plans.reporting.publishing import write_cleaned_table
from callsheet.plans.reporting.reports import (
    DEPARTMENT_REPORT,
    GENDER_REPORT,
    LEADER_REPORT,
    build_reconciled_summary,
    write_reports,
)
from callsheet.rules import DEPARTMENT, NUM_LARGEST_DEPARTMENTS
from callsheet.sources.files import Folder
from callsheet.sources.parquet import StoredTable
from callsheet.sources.tables import inline_table
from callsheet.sources.text import read_text_file, replace_text_file
from callsheet.wording import ReportTemplates
from callsheet.workspace import work_folder

REPORT_FILE = "final_report.txt"
MEAN_DECIMALS = 4
# Fixed creation time for runs that need deterministic output.
FIXED_CREATION_TIME = datetime.datetime(2024, 1, 1)

OVERVIEW, DEPARTMENTS, GENDERS, LEADERS = range(4)


@dataclass(frozen=True)
class TextReport:
    """A written report's path, creation timestamp, summary metrics and numbered lines."""

    path: str
    created_at: str
    summary: Row
    lines: DataFrame


def write_text_report(
    reports: Mapping[str, StoredTable],
    cleaned_count: int | None,
    path: str,
    created_at: datetime.datetime,
    templates: ReportTemplates = ReportTemplates(),
) -> TextReport:
    """Overwrite the text report at ``path``, provided the reports reconcile with ``cleaned_count``."""
    summary = build_reconciled_summary(
        reports[DEPARTMENT_REPORT].read(), cleaned_count
    ).first()
    created_at_iso = created_at.isoformat(timespec="seconds")
    lines_df = _render_report_lines(reports, summary, created_at_iso, templates)
    replace_text_file(lines_df, path)
    return TextReport(path, created_at_iso, summary, lines_df)


def retract_text_report(
    spark: SparkSession, path: str, templates: ReportTemplates = ReportTemplates()
) -> None:
    """Overwrite the report at ``path``, if it exists, with a retraction notice."""
    if Folder(spark, path).matches_anything():
        replace_text_file(
            inline_table(
                spark, [(1, templates.withdrawn)], "position int, line string"
            ),
            path,
        )


def read_creation_time(
    spark: SparkSession, path: str, templates: ReportTemplates = ReportTemplates()
) -> str | None:
    """Return the creation timestamp in the report at ``path``, or None if it was retracted."""
    prefix, _, suffix = templates.created_at.partition("%s")
    timestamp_row = (
        read_text_file(spark, path).filter(F.col("line").startswith(prefix)).first()
    )
    return timestamp_row and timestamp_row["line"].removeprefix(prefix).removesuffix(
        suffix
    )


def text_report(
    spark: SparkSession,
    tables_dir: str,
    created_at: datetime.datetime = FIXED_CREATION_TIME,
) -> DataFrame:
    """Store the reports, write the text report from them and return its numbered lines."""
    return _generate_text_report(spark, tables_dir, created_at).lines


def text_report_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the text report and read it back, one row per line."""
    return read_text_file(
        spark, _generate_text_report(spark, tables_dir, FIXED_CREATION_TIME).path
    )


def _generate_text_report(
    spark: SparkSession, tables_dir: str, created_at: datetime.datetime
) -> TextReport:
    cleaned_table = write_cleaned_table(spark, tables_dir)
    root = work_folder(spark, "report")
    reports = write_reports(cleaned_table, f"{root}/reports")
    return write_text_report(
        reports, cleaned_table.row_count, f"{root}/{REPORT_FILE}", created_at
    )


def _render_report_lines(
    reports: Mapping[str, StoredTable],
    summary: Row,
    created_at: str,
    templates: ReportTemplates,
) -> DataFrame:
    departments_df = (
        reports[DEPARTMENT_REPORT].read().orderBy(*order_by_count_desc(DEPARTMENT))
    )
    formatted_mean = format_decimal(
        F.coalesce("avg_popularity", F.lit(0.0)), MEAN_DECIMALS
    )
    formatted_score = F.coalesce(
        plain_decimal(F.col("popularity")), F.lit(templates.no_score)
    )
    count_desc_key = -F.col("person_count")
    sections = [
        _render_section(
            departments_df.limit(NUM_LARGEST_DEPARTMENTS),
            (DEPARTMENTS, count_desc_key, F.col(DEPARTMENT), 0),
            F.format_string(
                templates.department_line, DEPARTMENT, "person_count", formatted_mean
            ),
        ),
        _render_section(
            reports[GENDER_REPORT].read(),
            (GENDERS, count_desc_key, F.col("gender_label"), 0),
            F.format_string(templates.gender_line, "gender_label", "person_count"),
        ),
        _render_section(
            reports[LEADER_REPORT].read(),
            (LEADERS, 0, F.col(DEPARTMENT), F.col("row_number")),
            F.format_string(
                templates.leader_line, DEPARTMENT, "row_number", "name", formatted_score
            ),
        ),
    ]
    lines_df = _render_overview_and_headings(
        departments_df.sparkSession, summary, created_at, templates
    )
    for section_df in sections:
        lines_df = lines_df.union(section_df)
    return with_position(lines_df, lines_df.columns[:-1]).select("position", "line")


def _render_section(
    df: DataFrame, sort_key: tuple[Column | int, ...], line: Column
) -> DataFrame:
    return df.select(*map(F.lit, sort_key), line)


def _render_overview_and_headings(
    spark: SparkSession, summary: Row, created_at: str, templates: ReportTemplates
) -> DataFrame:
    """Render the overview and headings. Null sort keys place them first in their sections."""
    lines_by_section = {
        OVERVIEW: [
            templates.title,
            templates.created_at % created_at,
            templates.total_rows % summary["row_count"],
            templates.cleaned_rows % summary["cleaned_count"],
            templates.average % f"{summary['avg_popularity']:.{MEAN_DECIMALS}f}",
        ],
        DEPARTMENTS: ["", templates.departments_heading],
        GENDERS: ["", templates.genders_heading],
        LEADERS: ["", templates.leaders_heading],
    }
    rows = [
        (section, None, None, line_index, line)
        for section, lines in lines_by_section.items()
        for line_index, line in enumerate(lines)
    ]
    return inline_table(
        spark, rows, "section int, size bigint, label string, place int, line string"
    )
