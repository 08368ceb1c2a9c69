"""Rankings of the people in a list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.operators.distribution import value_counts
from callsheet.operators.lookup import broadcast_if_small
from callsheet.operators.ordered import with_running_totals
from callsheet.operators.ranking import top_overall, top_per_group
from callsheet.rules import DEPARTMENT, LEADERS_PER_DEPARTMENT, leader_order
from callsheet.sources.tables import read_cleaned


def rank_all(cleaned: DataFrame) -> DataFrame:
    """Add the overall rank, department rank and department percentile to every scored row.

    Tied scores share a rank, so ranks are computed on the distinct scores and joined back,
    which avoids sorting the full dataset.
    """
    scored = cleaned.filter(F.col("popularity").isNotNull())
    # Cleaned rows always have a department, so null is a safe grouping key for the overall ranking.
    group_keys = F.explode(F.array(DEPARTMENT, F.lit(None)))
    counts = (
        value_counts(scored, [DEPARTMENT], "popularity")
        .withColumn(DEPARTMENT, group_keys)
        .groupBy(DEPARTMENT, "popularity")
        .agg(F.sum("weight").alias("weight"))
    )
    running_count = F.col("running_weight")
    total_count = F.col("total_weight")
    ranks = broadcast_if_small(
        with_running_totals(counts, [DEPARTMENT], ["popularity"], "weight").select(
            DEPARTMENT,
            "popularity",
            (total_count - running_count + 1).alias("department_rank"),
            (running_count / total_count).alias("department_percentile"),
        )
    )
    overall_ranks = ranks.filter(F.col(DEPARTMENT).isNull()).select(
        "popularity", F.col("department_rank").alias("overall_rank")
    )
    return scored.join(overall_ranks, "popularity").join(
        ranks, [DEPARTMENT, "popularity"]
    )


def full_popularity_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Return every scored entry with its overall rank, department rank and department percentile."""
    return rank_all(read_cleaned(spark, tables)).select(
        "name",
        DEPARTMENT,
        "popularity",
        "overall_rank",
        "department_rank",
        "department_percentile",
    )


def top_people_overall(spark: SparkSession, tables: str, limit: int = 100) -> DataFrame:
    """Return the highest-scoring entries across all departments."""
    columns = ("name", "original_name", DEPARTMENT, "popularity", "popularity_tier")
    entries = read_cleaned(spark, tables).select(*columns)
    return top_overall(entries, [*leader_order(), DEPARTMENT], limit).select(
        "position", *columns
    )


def leaders_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Return each department's top three after deduplicating people to their highest score."""
    persons = (
        read_cleaned(spark, tables)
        .groupBy(DEPARTMENT, "name", "original_name")
        .agg(F.max("popularity").alias("popularity"), F.count("*").alias("row_count"))
    )
    return top_per_group(
        persons, [DEPARTMENT], leader_order(), LEADERS_PER_DEPARTMENT
    ).select(
        DEPARTMENT, "row_number", "name", "original_name", "popularity", "row_count"
    )
