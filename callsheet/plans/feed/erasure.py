"""Purge people who were deleted at the source from the stored archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.operators.aggregates import distinct_dates
from callsheet.operators.checks import check_counts_match, enforce
from callsheet.operators.lookup import broadcast_if_small
from callsheet.plans.archive.snapshots import DAY
from callsheet.plans.feed.messages import UPDATE_ORDER, is_delete, last_updates
from callsheet.sources.daily import DailyTable
from callsheet.sources.tables import read_table
from callsheet.workspace import checkpoint, work_folder


def purge_deleted_from_archive(archive: DailyTable, updates: DataFrame) -> DataFrame:
    """Remove people whose latest message is a delete from every date partition of the archive.

    Only the affected partitions are rewritten. Returns the counts for every date.

    Raises:
        CheckFailed: if a deleted person's row remains, or any other row is lost.
    """
    latest_updates = last_updates(
        updates.select("person_id", "change_type", *UPDATE_ORDER)
    )
    deleted_ids = broadcast_if_small(
        latest_updates.filter(is_delete()).select(F.col("person_id").alias("erased_id"))
    )
    join_condition = F.col("person_id") == F.col("erased_id")

    def count_by_date(*column_names: str) -> DataFrame:
        counts = F.count("*"), F.count("erased_id"), F.count_distinct("erased_id")
        return (
            archive.read()
            .join(deleted_ids, join_condition, "left")
            .groupBy(DAY)
            .agg(*counts)
            .toDF(DAY, *column_names)
        )

    counts_before = checkpoint(
        count_by_date("rows_before", "rows_removed", "persons_removed")
    )
    if affected_dates := distinct_dates(
        counts_before.filter(F.col("rows_removed") > 0), DAY
    ):
        partition_rows = archive.read().filter(F.col(DAY).isin(affected_dates))
        archive.replace_days(
            partition_rows.join(deleted_ids, join_condition, "left_anti"),
            affected_dates,
        )

    counts_after = count_by_date("rows_after", "rows_missed", "persons_missed")
    summary = checkpoint(counts_before.join(counts_after, DAY, "left").fillna(0))
    expected = summary.withColumns(
        {"none": F.lit(0), "rows_kept": F.col("rows_before") - F.col("rows_removed")}
    )
    enforce(check_counts_match(expected, "rows_missed", "none"), "purge_incomplete")
    enforce(check_counts_match(expected, "rows_after", "rows_kept"), "rows_lost")
    return summary.drop("rows_missed", "persons_missed")


def purge_deleted_people(spark: SparkSession, tables: str) -> DataFrame:
    """Write the archive partitioned by date, purge deleted people and return the counts per date."""
    snapshots = read_table(spark, tables, "people_daily")
    archive = DailyTable(spark, work_folder(spark, "archive"), DAY, snapshots.schema)
    archive.replace_days(snapshots)
    return purge_deleted_from_archive(
        archive, read_table(spark, tables, "person_updates")
    )
