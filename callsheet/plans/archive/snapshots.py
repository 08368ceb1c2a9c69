"""Helpers for reading the archive as a series of snapshots with one row per person.

The previous snapshot is the nearest earlier date in the archive, so missing days are tolerated.
Entries are deduplicated per person and day, keeping the one archived last.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from callsheet.operators.aggregates import distinct_dates, latest_per_key
from callsheet.sources.tables import inline_table

DAY = "snapshot_date"
ENTRY_ORDER = (DAY, "entry_id")


def calendar(spark: SparkSession, days: Sequence[datetime.date]) -> DataFrame:
    """Return each of the sorted ``days`` with its ``snapshot_no``, ``previous_date`` and ``next_date``."""
    padded_days = [None, *days, None]
    rows = [
        (day, index, padded_days[index], padded_days[index + 2])
        for index, day in enumerate(days)
    ]
    return inline_table(
        spark, rows, f"{DAY} date, snapshot_no int, previous_date date, next_date date"
    )


def with_calendar(df: DataFrame, days: Sequence[datetime.date]) -> DataFrame:
    """Add the :func:`calendar` columns. The calendar has one row per date, so it is safe to broadcast."""
    return df.join(F.broadcast(calendar(df.sparkSession, days)), DAY)


def latest_entry_per_day(daily_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest entry for each person and day.

    The result has at most one row per person and date, which limits skew in windows partitioned by person.
    """
    entries_df = daily_df.select("person_id", *ENTRY_ORDER, *columns)
    return latest_per_key(entries_df, ["person_id", DAY], ["entry_id"]).drop("entry_id")


def explode_to_transitions(df: DataFrame, days: Sequence[datetime.date]) -> DataFrame:
    """Explode each row into one row per snapshot transition it belongs to.

    A transition is keyed by its later date; ``is_after`` is true for rows from that date.
    """
    transition_dates = F.array(
        F.col("next_date"), F.when(F.col("previous_date").isNotNull(), F.col(DAY))
    )
    return (
        with_calendar(df, days)
        .select(
            F.posexplode(transition_dates).alias("is_after", DAY), *df.drop(DAY).columns
        )
        .filter(F.col(DAY).isNotNull())
        .withColumn("is_after", F.col("is_after") == 1)
    )


def pair_consecutive_snapshots(daily_df: DataFrame, *columns: str) -> DataFrame:
    """Return each person's ``columns`` as ``before`` and ``after`` structs for each snapshot transition.

    A struct is null if the person is absent from that snapshot. A single aggregation both
    deduplicates the entries and pairs the snapshots.
    """
    entries_df = daily_df.select("person_id", *ENTRY_ORDER, *columns)
    values = F.struct(*columns)
    is_after = F.col("is_after")
    entry_id = F.col("entry_id")
    return (
        explode_to_transitions(entries_df, distinct_dates(daily_df, DAY))
        .groupBy("person_id", DAY)
        .agg(
            F.max_by(values, F.when(~is_after, entry_id)).alias("before"),
            F.max_by(values, F.when(is_after, entry_id)).alias("after"),
        )
    )


def trailing_week_window(partition_key: str) -> WindowSpec:
    """Return a window of seven calendar days ending on the row's date. Expects at most one row per key and day."""
    return (
        Window.partitionBy(partition_key)
        .orderBy(F.unix_date(DAY))
        .rangeBetween(-6, Window.currentRow)
    )
