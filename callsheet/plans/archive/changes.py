"""Changes in person records between consecutive daily snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsheet.operators.aggregates import count_by, distinct_dates
from callsheet.operators.ranking import top_per_group
from callsheet.plans.archive.snapshots import (
    DAY,
    pair_consecutive_snapshots,
    latest_entry_per_day,
    trailing_week_window,
    with_calendar,
)
from callsheet.rules import (
    DEPARTMENT,
    LEADERS_PER_DEPARTMENT,
    PERSON_COLUMNS,
    is_complete,
    leader_order,
    popularity_tier,
)
from callsheet.sources.tables import read_table

ABSENT = "Absent"
# Round changes to this precision so floating-point error does not break ties (0.3 - 0.1 vs. 0.2).
CHANGE_DECIMALS = 6


def snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Return the people added, removed or changed between snapshots, with the changed columns."""
    pairs_df = pair_consecutive_snapshots(
        read_table(spark, tables, "people_daily"), *PERSON_COLUMNS
    )
    before, after = F.col("before"), F.col("after")
    change_kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in PERSON_COLUMNS
    )
    return pairs_df.filter(~before.eqNullSafe(after)).select(
        DAY,
        "person_id",
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def tier_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Count people per tier transition between snapshots, including additions and removals."""
    pairs_df = pair_consecutive_snapshots(
        read_table(spark, tables, "people_daily"), "popularity"
    )
    tier_columns = (
        F.when(F.col(side).isNull(), ABSENT)
        .otherwise(popularity_tier(f"{side}.popularity"))
        .alias(name)
        for side, name in (("before", "from_tier"), ("after", "to_tier"))
    )
    return count_by(pairs_df, DAY, *tier_columns, name="person_count")


def top_movers(spark: SparkSession, tables: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest popularity increases and decreases for each day."""
    pairs_df = pair_consecutive_snapshots(
        read_table(spark, tables, "people_daily"), "name", "popularity"
    )
    change = F.round(
        F.col("after.popularity") - F.col("before.popularity"), CHANGE_DECIMALS
    )
    changes_df = pairs_df.filter(change != 0).select(
        DAY,
        F.when(change > 0, "up").otherwise("down").alias("direction"),
        "person_id",
        "after.*",
        change.alias("popularity_change"),
    )
    order_by = [F.abs("popularity_change").desc(), "person_id"]
    return top_per_group(
        changes_df, [DAY, "direction"], order_by, top_n, "position"
    ).select(
        DAY,
        "direction",
        "position",
        "person_id",
        "name",
        "popularity",
        "popularity_change",
    )


def top_three_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each streak of consecutive snapshots in which a person ranks in their department's top three."""
    daily_df = read_table(spark, tables, "people_daily")
    entries_df = latest_entry_per_day(
        daily_df, "name", "original_name", DEPARTMENT, "popularity"
    )
    order_by = [*leader_order(), "person_id"]
    leaders_df = top_per_group(
        entries_df.filter(is_complete()),
        [DAY, DEPARTMENT],
        order_by,
        LEADERS_PER_DEPARTMENT,
    )
    group_keys = [DEPARTMENT, "person_id"]
    # Gaps and islands: snapshot number minus row number is constant within a streak.
    streak_id = F.col("snapshot_no") - F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(DAY)
    )
    return (
        with_calendar(leaders_df, distinct_dates(daily_df, DAY))
        .withColumn("run", streak_id)
        .groupBy(*group_keys, "run")
        .agg(
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            F.count("*").alias("snapshot_count"),
            F.min("row_number").alias("best_rank"),
        )
        .drop("run")
    )


def rolling_popularity(spark: SparkSession, tables: str) -> DataFrame:
    """Return each person's daily popularity with its rolling 7-day mean and maximum."""
    week_window = trailing_week_window("person_id")
    return latest_entry_per_day(
        read_table(spark, tables, "people_daily"), "popularity"
    ).select(
        "*",
        F.count("popularity").over(week_window).alias("scored_days"),
        F.avg("popularity").over(week_window).alias("avg_popularity_7d"),
        F.max("popularity").over(week_window).alias("max_popularity_7d"),
    )
