"""Maintain the department report incrementally from daily batches of received messages."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsheet.operators.aggregates import (
    MEASURES_SCHEMA,
    distinct_dates,
    latest_per_key,
    merge_score_measures,
    score_stats,
)
from callsheet.operators.checks import CheckFailed
from callsheet.plans.feed.messages import UPDATE_ORDER, is_valid_upsert, received_date
from callsheet.rules import DEPARTMENT
from callsheet.sources.daily import DailyTable
from callsheet.sources.tables import read_table
from callsheet.sources.versioned import VersionedTable
from callsheet.workspace import checkpoint, work_folder


class IncrementalDepartmentReport:
    """The department report as of each daily batch of received messages.

    Each person's state is stored alongside the reports, so a new batch does not replay earlier
    messages. Aggregates are never updated by subtraction, which avoids numerical drift over time.
    """

    def __init__(self, spark: SparkSession, root: str):
        state_schema = f"changed_at timestamp_ntz, update_id bigint, {DEPARTMENT} string, popularity double"
        report_schema = f"batch_date date, {DEPARTMENT} string, {MEASURES_SCHEMA}"
        self._persons = VersionedTable(
            spark, f"{root}/persons", f"person_id bigint, {state_schema}"
        )
        self.reports = DailyTable(spark, f"{root}/reports", "batch_date", report_schema)

    def apply(self, updates: DataFrame) -> None:
        """Apply one or more complete daily batches, skipping dates that were already applied.

        Raises:
            CheckFailed: with status ``late_day`` if a new date precedes the latest applied date.
                Later reports would be incorrect and must be rebuilt under a new root path.
        """
        applied_dates = self._persons.days()
        if not (
            new_dates := sorted(
                set(distinct_dates(updates, received_date())) - applied_dates
            )
        ):
            return
        if new_dates[0] < max(applied_dates, default=new_dates[0]):
            raise CheckFailed(
                "late_day",
                {"batch_date": str(new_dates[0]), "latest": str(max(applied_dates))},
            )

        state_columns = [*UPDATE_ORDER, DEPARTMENT, "popularity"]
        messages = (
            updates.filter(received_date() >= new_dates[0])
            .withColumn(DEPARTMENT, F.when(is_valid_upsert(), F.col(DEPARTMENT)))
            .select("person_id", *state_columns, received_date().alias("batch_date"))
        )
        stored_state = self._persons.read().withColumn(
            "batch_date", F.lit(new_dates[0])
        )
        latest_per_day = latest_per_key(
            messages.unionByName(stored_state),
            ["person_id", "batch_date"],
            UPDATE_ORDER,
        )
        person_window = Window.partitionBy("person_id").orderBy("batch_date")
        intervals = latest_per_day.select(
            "person_id",
            F.max(F.struct(*state_columns)).over(person_window).alias("state"),
            F.col("batch_date").alias("since"),
            F.lead("batch_date").over(person_window).alias("until"),
        )
        intervals = checkpoint(
            intervals.select("person_id", "state.*", "since", "until")
        )

        self.reports.replace_days(_build_daily_reports(new_dates, intervals), new_dates)
        current_state = intervals.filter(F.col("until").isNull()).drop("since", "until")
        self._persons.replace(current_state, days=applied_dates.union(new_dates))


def incremental_department_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Build the daily department reports: backfill earlier dates, then apply the last incrementally."""
    updates = read_table(spark, tables, "person_updates")
    report = IncrementalDepartmentReport(spark, work_folder(spark, "running-report"))
    for batch_date in distinct_dates(updates, received_date())[-2:]:
        report.apply(updates.filter(received_date() <= batch_date))
    return report.reports.read()


def _build_daily_reports(dates: list[datetime.date], intervals: DataFrame) -> DataFrame:
    """Pre-aggregate by department and validity interval, then merge the aggregates for each date covered."""
    interval_stats = score_stats(
        intervals.filter(F.col(DEPARTMENT).isNotNull()), DEPARTMENT, "since", "until"
    )
    until = F.col("until")
    covered_dates = F.filter(
        F.lit(dates),
        lambda day: (day >= F.col("since")) & (until.isNull() | (day < until)),
    )
    return (
        interval_stats.withColumn("batch_date", F.explode(covered_dates))
        .groupBy("batch_date", DEPARTMENT)
        .agg(*merge_score_measures(mean_of_none=None))
    )
