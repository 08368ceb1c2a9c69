"""Named SQL reports over the cleaned table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.operators.aggregates import MEASURES_SCHEMA, merge_score_measures
from callsheet.operators.checks import CheckFailed, check_counts_match, enforce
from callsheet.operators.ranking import order_by_count_desc, with_position
from callsheet.plans.reporting.publishing import write_cleaned_table
from callsheet.rules import DEPARTMENT
from callsheet.session import run_concurrently
from callsheet.sources.parquet import StoredTable, replace_table
from callsheet.sources.tables import inline_table
from callsheet.workspace import work_folder

DEPARTMENT_REPORT = "dept_stats"
GENDER_REPORT = "gender_distribution"
LEADER_REPORT = "top3_by_dept"

# Standard reports keyed by output directory name; downstream consumers depend on the column names.
# `people` is the cleaned table. Spark does not guarantee read order, so reports are re-sorted for display.
REPORTS = {
    DEPARTMENT_REPORT: """
        SELECT known_for_department,
               count(*) AS person_count,
               avg(popularity) AS avg_popularity,
               count(popularity) AS popularity_count
        FROM people
        GROUP BY ALL
        ORDER BY person_count DESC, known_for_department
    """,
    GENDER_REPORT: """
        SELECT gender_label, count(*) AS person_count
        FROM people
        GROUP BY ALL
        ORDER BY person_count DESC, gender_label
    """,
    LEADER_REPORT: """
        WITH placed AS (
            SELECT people.*, row_number() OVER board AS row_number
            FROM people
            WINDOW board AS (
                PARTITION BY known_for_department
                ORDER BY popularity DESC NULLS LAST, name, original_name NULLS FIRST, gender
            )
        )
        SELECT * FROM placed WHERE row_number <= 3 ORDER BY known_for_department, row_number
    """,
}

# Schema for the union of all standard reports; columns missing from a report are null.
LISTING_SCHEMA = (
    f"report string, position int, group_name string, {MEASURES_SCHEMA}, "
    "row_number int, name string, original_name string, popularity double"
)


def run_report(cleaned: DataFrame, sql: str) -> DataFrame:
    """Run a SQL query with ``cleaned`` bound to the table name ``people``.

    The name is a query-scoped CTE, so it cannot collide across runs that share a session.
    """
    escaped_sql = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    query = f"WITH people AS (SELECT * FROM {{cleaned}}) ({escaped_sql}\n)"
    return cleaned.sparkSession.sql(query, cleaned=cleaned)


def store_report(cleaned: StoredTable, sql: str, path: str) -> StoredTable:
    """Run one report on the stored cleaned table and overwrite the table at ``path``."""
    return replace_table(run_report(cleaned.read(), sql), path)


def write_reports(
    cleaned: StoredTable, output_dir: str, reports: Mapping[str, str] = REPORTS
) -> dict[str, StoredTable]:
    """Run the named reports concurrently, each overwriting ``<output_dir>/<name>``."""
    tasks = (
        partial(store_report, cleaned, sql, f"{output_dir}/{name}")
        for name, sql in reports.items()
    )
    return dict(zip(reports, run_concurrently(cleaned.spark, tasks), strict=True))


def build_reconciled_summary(
    department_stats_df: DataFrame, cleaned_count: int | None
) -> DataFrame:
    """Roll up the department report into one summary row without rescanning the cleaned table.

    Raises:
        CheckFailed: if ``cleaned_count`` is missing or does not match the report total.
    """
    if type(cleaned_count) is not int:
        raise CheckFailed("missing_count", {"cleaned_count": cleaned_count})
    row_count, avg_score, score_count = department_stats_df.agg(
        *merge_score_measures()
    ).first()
    totals_df = inline_table(
        department_stats_df.sparkSession,
        [(row_count, score_count, avg_score, cleaned_count)],
        "row_count bigint, popularity_count bigint, avg_popularity double, cleaned_count bigint",
    )
    check_df = check_counts_match(totals_df, "row_count", "cleaned_count")
    enforce(check_df, "total_mismatch")
    return check_df.withColumnRenamed("passed", "totals_match")


def sql_report_set(spark: SparkSession, tables: str) -> DataFrame:
    """Write each standard report to its own directory and return all rows, numbered in report order."""
    reports = write_reports(
        write_cleaned_table(spark, tables), work_folder(spark, "reports")
    )
    combined_df = inline_table(spark, [], LISTING_SCHEMA)
    for name, report in reports.items():
        print(f"Report {name}: {report.path}")
        group_col = "gender_label" if name == GENDER_REPORT else DEPARTMENT
        report_df = report.read().withColumns(
            {"report": F.lit(name), "group_name": F.col(group_col)}
        )
        combined_df = combined_df.unionByName(
            report_df, allowMissingColumns=True
        ).select(combined_df.columns)
    # Top-3 rows have a null person_count, so the same ordering sorts them by department and rank.
    return with_position(
        combined_df,
        [*order_by_count_desc("group_name"), "row_number"],
        within=["report"],
    )


def weighted_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the department report's total and weighted mean, reconciled with the cleaned row count."""
    cleaned = write_cleaned_table(spark, tables)
    report = store_report(
        cleaned, REPORTS[DEPARTMENT_REPORT], work_folder(spark, DEPARTMENT_REPORT)
    )
    return build_reconciled_summary(report.read(), cleaned.row_count)


def report_total_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether the stored department and gender report totals each match the cleaned row count."""
    cleaned = write_cleaned_table(spark, tables)
    count_reports = {name: REPORTS[name] for name in (DEPARTMENT_REPORT, GENDER_REPORT)}
    department_df, gender_df = (
        report.read().agg(
            F.lit(name).alias("report"),
            F.coalesce(F.sum("person_count"), F.lit(0)).alias("report_total"),
            F.lit(cleaned.row_count).cast("bigint").alias("cleaned_count"),
        )
        for name, report in write_reports(
            cleaned, work_folder(spark, "reports"), count_reports
        ).items()
    )
    return check_counts_match(
        department_df.unionByName(gender_df), "report_total", "cleaned_count"
    )
