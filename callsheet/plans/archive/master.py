"""Load daily snapshots by full refresh or by incremental upsert into a master table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.operators.aggregates import distinct_dates
from callsheet.plans.archive.snapshots import DAY, latest_entry_per_day
from callsheet.rules import PERSON_COLUMNS, clean
from callsheet.sources.departments import (
    list_department_partitions,
    replace_by_department,
)
from callsheet.sources.parquet import replace_table
from callsheet.sources.tables import SCHEMAS, inline_table, read_table
from callsheet.sources.versioned import VersionedTable
from callsheet.workspace import scratch_folder, work_folder

MASTER_SCHEMA = (
    f"person_id bigint, {SCHEMAS['people']}, "
    "first_seen date, last_seen date, days_listed bigint, is_listed boolean"
)


class RefreshResult(NamedTuple):
    """Statistics for a published table after a refresh, including the number of departments removed."""

    row_count: int
    department_count: int
    avg_popularity: float
    departments_removed: int


def refresh_published(cleaned_df: DataFrame, path: str) -> RefreshResult:
    """Overwrite the partitioned table at ``path`` with one day's rows and return statistics on the result."""
    old_partitions = list_department_partitions(cleaned_df.sparkSession, path)
    published_df = replace_by_department(cleaned_df, path).read()
    new_partitions = list_department_partitions(cleaned_df.sparkSession, path)
    row_count, avg_popularity = published_df.agg(
        F.count("*"), F.coalesce(F.avg("popularity"), F.lit(0.0))
    ).first()
    return RefreshResult(
        row_count,
        len(new_partitions),
        avg_popularity,
        len(old_partitions - new_partitions),
    )


def master_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the master table, which holds the latest values for every person ever listed."""
    return VersionedTable(spark, root, MASTER_SCHEMA)


def merge_snapshots(daily_df: DataFrame, master: VersionedTable) -> None:
    """Upsert all unmerged snapshots into ``master`` in one pass. Snapshots may arrive out of order."""
    merged_days = master.days()
    if not (new_days := set(distinct_dates(daily_df, DAY)) - merged_days):
        return
    updates_df = latest_entry_per_day(
        daily_df.filter(F.col(DAY).isin(new_days)), *PERSON_COLUMNS
    ).withColumns(
        {"first_seen": F.col(DAY), "last_seen": F.col(DAY), "days_listed": F.lit(1)}
    )
    merged_df = (
        updates_df.unionByName(master.read(), allowMissingColumns=True)
        .groupBy("person_id")
        .agg(
            *(F.max_by(column, "last_seen").alias(column) for column in PERSON_COLUMNS),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("days_listed").alias("days_listed"),
        )
    )
    all_days = merged_days | new_days
    master.replace(
        merged_df.withColumn("is_listed", F.col("last_seen") == max(all_days)),
        days=all_days,
    )


def daily_full_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Fully refresh one published table with each archived day in turn, and return statistics per refresh.

    The archive is partitioned by date first to avoid a full scan for each day.
    """
    daily_df = read_table(spark, tables, "people_daily")
    published_path = work_folder(spark, "published")
    with scratch_folder(spark, "days") as folder:
        partitioned_df = replace_table(clean(daily_df), folder, partition_by=DAY).read()
        refresh_results = [
            (
                day,
                *refresh_published(
                    partitioned_df.filter(F.col(DAY) == day), published_path
                ),
            )
            for day in distinct_dates(daily_df, DAY)
        ]
    return inline_table(
        spark,
        refresh_results,
        f"{DAY} date, row_count bigint, department_count bigint, avg_popularity double, "
        "departments_removed bigint",
    )


def snapshot_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Build the master table from the earlier snapshots, then upsert the latest snapshot."""
    daily_df = read_table(spark, tables, "people_daily")
    master = master_table(spark, work_folder(spark, "master"))
    for day in distinct_dates(daily_df, DAY)[-2:]:
        merge_snapshots(daily_df.filter(F.col(DAY) <= day), master)
    return master.read()
