"""Text templates for the daily report, kept in one place for localization."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportTemplates:
    """Report line templates. Inline comments list the values of the ``%s`` placeholders in order."""

    title: str = "People report"
    created_at: str = "Created at: %s"  # time
    total_rows: str = "Total rows: %s"  # count
    cleaned_rows: str = "Cleaned rows: %s"  # count
    average: str = "Average popularity: %s"  # mean
    departments_heading: str = "Top 5 departments by people:"
    department_line: str = "%s: %s, average %s"  # department, count, mean
    genders_heading: str = "Distribution by gender:"
    gender_line: str = "%s: %s"  # label, count
    leaders_heading: str = "Top 3 in each department:"
    leader_line: str = "%s | %s | %s | %s"  # department, rank, name, score
    no_score: str = "None"
    withdrawn: str = (
        "No report: the tables are being replaced, or the last run did not finish"
    )
    success: str = "Pipeline finished successfully: %s rows processed"  # count
    warning: str = "WARNING: fewer rows than expected — %s"  # count
