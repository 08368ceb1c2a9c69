"""Persisted daily aggregates and the weekly rollups computed solely from them."""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.sketches import distinct_sketch
from callsheet.operators.aggregates import (
    MEASURES_SCHEMA,
    distinct_dates,
    merge_score_measures,
    score_stats,
)
from callsheet.operators.ranking import order_by_count_desc, with_position
from callsheet.plans.archive.snapshots import DAY, trailing_week_window
from callsheet.rules import DEPARTMENT, is_complete
from callsheet.sources.daily import DailyTable
from callsheet.sources.tables import read_table
from callsheet.workspace import work_folder


def report_history(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of daily department reports, partitioned by date."""
    schema = f"{DAY} date, {DEPARTMENT} string, {MEASURES_SCHEMA}, position int"
    return DailyTable(spark, path, DAY, schema)


def rebuild_reports(
    daily_df: DataFrame, history: DailyTable, days: Collection[datetime.date]
) -> None:
    """Overwrite the report partitions for ``days`` in one pass, leaving other partitions unchanged."""
    stats_df = score_stats(
        daily_df.filter(F.col(DAY).isin(*days) & is_complete()), DAY, DEPARTMENT
    )
    history.replace_days(
        with_position(stats_df, order_by_count_desc(DEPARTMENT), [DAY]), days
    )


def backfill_reports(daily_df: DataFrame, history: DailyTable) -> list[datetime.date]:
    """Backfill reports for archived days that have none, and return those days."""
    missing_days = sorted(set(distinct_dates(daily_df, DAY)) - set(history.days()))
    if missing_days:
        rebuild_reports(daily_df, history, missing_days)
    return missing_days


def roll_up_weeks(reports_df: DataFrame) -> DataFrame:
    """Aggregate daily department reports into weeks starting on Monday."""
    week_start = F.date_sub(DAY, F.weekday(DAY)).alias("week_start")
    return reports_df.groupBy(week_start, DEPARTMENT).agg(
        F.count("*").alias("day_count"), *merge_score_measures()
    )


def store_reach_sketches(daily_df: DataFrame, path: str) -> DailyTable:
    """Write an HLL sketch of person IDs per department and day in ``daily_df``, leaving other days unchanged."""
    table = DailyTable(
        daily_df.sparkSession,
        path,
        DAY,
        f"{DAY} date, {DEPARTMENT} string, persons binary",
    )
    cleaned_df = daily_df.filter(is_complete())
    table.replace_days(
        cleaned_df.groupBy(DAY, DEPARTMENT).agg(
            distinct_sketch("person_id").alias("persons")
        )
    )
    return table


def estimate_weekly_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate the distinct person count per department for the seven days ending on each date."""
    week_window = trailing_week_window(DEPARTMENT)
    return sketches_df.select(
        DAY,
        DEPARTMENT,
        F.count("*").over(week_window).alias("day_count"),
        F.hll_sketch_estimate(F.hll_union_agg("persons").over(week_window)).alias(
            "distinct_persons_7d"
        ),
    )


def daily_reports_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the department report for every archived day and return the report history."""
    history = report_history(spark, work_folder(spark, "report-history"))
    backfill_reports(read_table(spark, tables, "people_daily"), history)
    return history.read()


def weekly_summary_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weekly department metrics from the stored daily reports rather than the raw snapshots."""
    return roll_up_weeks(daily_reports_backfill(spark, tables))


def approx_weekly_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Return the approximate distinct person count per department over a rolling 7-day window."""
    daily_df = read_table(spark, tables, "people_daily")
    return estimate_weekly_reach(
        store_reach_sketches(daily_df, work_folder(spark, "reach")).read()
    )
