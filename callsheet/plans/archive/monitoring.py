"""Monitor daily snapshots for missing data and popularity drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsheet.operators.aggregates import count_by, distinct_dates
from callsheet.operators.ordered import with_running_totals
from callsheet.plans.archive.snapshots import DAY, calendar, explode_to_transitions
from callsheet.rules import DEPARTMENT, is_complete
from callsheet.sources.tables import read_cleaned, read_table

MONITORED_PERCENTILES = (50, 90, 99)
# The relative rank error is at most 1 / accuracy, a tenth of the 0.1% monitoring tolerance.
PERCENTILE_ACCURACY = 10_000


def check_volumes(daily_df: DataFrame, departments_df: DataFrame) -> DataFrame:
    """Label each calendar day and accepted department as ``ok``, ``dropped`` or ``missing_day``.

    A department is ``dropped`` if its row count is less than half its count in the previous snapshot.
    """
    snapshot_dates = F.lit(distinct_dates(daily_df, DAY)).cast("array<date>")
    date_range = F.sequence(F.array_min(snapshot_dates), F.array_max(snapshot_dates))
    date_spine_df = departments_df.select(
        F.explode(date_range).alias("check_date"), "department"
    )
    counts_df = count_by(
        daily_df.filter(is_complete()),
        F.col(DAY).alias("check_date"),
        F.col(DEPARTMENT).alias("department"),
    )

    has_snapshot = F.array_contains(snapshot_dates, F.col("check_date"))
    row_count = F.col("row_count")
    department_window = Window.partitionBy("department").orderBy("check_date")
    preceding_window = department_window.rowsBetween(Window.unboundedPreceding, -1)
    status = (
        F.when(~has_snapshot, "missing_day")
        .when(row_count * 2 < F.col("previous_count"), "dropped")
        .otherwise("ok")
    )
    return (
        date_spine_df.join(counts_df, date_spine_df.columns, "left")
        .fillna({"row_count": 0})
        .withColumn(
            "previous_count",
            F.last(F.when(has_snapshot, row_count), ignorenulls=True).over(
                preceding_window
            ),
        )
        .withColumn("status", status)
    )


def measure_drift(daily_df: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the scores of consecutive snapshots."""
    days = distinct_dates(daily_df, DAY)
    scores_df = daily_df.filter(is_complete() & F.col("popularity").isNotNull()).select(
        DAY, "popularity"
    )
    counts_df = (
        explode_to_transitions(scores_df, days)
        .groupBy(DAY, "popularity")
        .agg(
            F.count_if("is_after").alias("after"),
            F.count_if(~F.col("is_after")).alias("before"),
        )
    )
    cdf_diff = F.try_divide("running_after", "total_after") - F.try_divide(
        "running_before", "total_before"
    )
    distances_df = (
        with_running_totals(counts_df, [DAY], ["popularity"], "before", "after")
        .groupBy(DAY)
        .agg(
            F.sum("after").alias("scored_count"),
            F.sum("before").alias("previous_scored_count"),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
    )
    transitions_df = (
        calendar(daily_df.sparkSession, days).select(DAY, "previous_date").dropna()
    )
    return transitions_df.join(distances_df, DAY, "left").fillna(
        0, ["scored_count", "previous_scored_count"]
    )


def daily_volume_check(spark: SparkSession, tables: str) -> DataFrame:
    """Detect missing days and per-department volume drops that an overall row count threshold would miss."""
    return check_volumes(
        read_table(spark, tables, "people_daily"),
        read_table(spark, tables, "departments"),
    )


def popularity_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure popularity drift between daily snapshots to help detect stale tier thresholds."""
    return measure_drift(read_table(spark, tables, "people_daily"))


def approx_popularity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate median and upper popularity percentiles per day and department using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in MONITORED_PERCENTILES]
    quantiles = F.percentile_approx("popularity", probabilities, PERCENTILE_ACCURACY)
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(MONITORED_PERCENTILES)), "scores")
    )
    return (
        read_cleaned(spark, tables, "people_daily")
        .filter(F.col("popularity").isNotNull())
        .groupBy(DAY, DEPARTMENT)
        .agg(F.count("*").alias("popularity_count"), quantiles.alias("scores"))
        .select("*", exploded_quantiles.alias("percentile", "popularity"))
        .select(DAY, DEPARTMENT, "percentile", "popularity_count", "popularity")
    )
