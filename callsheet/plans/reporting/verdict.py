"""Row count check for a finished report, resulting in success or a low-count warning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.rules import REPORT_ROW_THRESHOLD, is_complete
from callsheet.sources.tables import inline_table, read_table
from callsheet.wording import ReportTemplates

SUCCESS = "notify_success"
WARNING = "notify_warning"


def with_verdict(
    counts_df: DataFrame,
    threshold: int = REPORT_ROW_THRESHOLD,
    templates: ReportTemplates = ReportTemplates(),
) -> DataFrame:
    """Add ``verdict`` and ``message`` columns, reporting success if ``row_count`` exceeds ``threshold``.

    A low count is a warning, not a failure; only a null count raises an error.
    """
    row_count = F.coalesce("row_count", F.raise_error("A verdict needs a row count"))
    verdict = F.when(row_count > threshold, SUCCESS).otherwise(WARNING)
    template = F.when(row_count > threshold, templates.success).otherwise(
        templates.warning
    )
    return counts_df.withColumns(
        {"verdict": verdict, "message": F.printf(template, row_count)}
    )


def quality_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the verdict for each daily snapshot and print its message. No notification is sent."""
    daily_df = read_table(spark, tables_dir, "people_daily")
    counts_df = daily_df.groupBy("snapshot_date").agg(
        F.count_if(is_complete()).alias("row_count")
    )
    verdicts_df = with_verdict(counts_df)
    rows = sorted(verdicts_df.collect())
    for row in rows:
        print(row["message"])
    return inline_table(spark, rows, verdicts_df.schema.toDDL())


def status_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the verdict and status message for the current people table."""
    people_df = read_table(spark, tables_dir, "people")
    return with_verdict(
        people_df.filter(is_complete()).agg(F.count("*").alias("row_count"))
    )
