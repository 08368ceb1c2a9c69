"""Daily report metrics computed directly from the cleaned data, without writing any output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.operators.aggregates import count_by, merge_score_measures, score_stats
from callsheet.operators.ranking import (
    order_by_count_desc,
    top_overall,
    top_per_group,
    with_position,
)
from callsheet.rules import (
    DEPARTMENT,
    GENDER_LABELS,
    LABEL_COLUMNS,
    NUM_LARGEST_DEPARTMENTS,
    LEADERS_PER_DEPARTMENT,
    UNKNOWN,
    leader_order,
)
from callsheet.sources.tables import read_cleaned


def department_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return person count and mean popularity per department, ranked by size with the top five flagged."""
    stats_df = score_stats(read_cleaned(spark, tables), DEPARTMENT)
    ranked_df = with_position(stats_df, order_by_count_desc(DEPARTMENT))
    return ranked_df.withColumn("in_top5", F.col("position") <= NUM_LARGEST_DEPARTMENTS)


def largest_departments(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five departments by person count, breaking ties by name in ascending order."""
    counts_df = count_by(read_cleaned(spark, tables), DEPARTMENT, name="person_count")
    return top_overall(
        counts_df, order_by_count_desc(DEPARTMENT), NUM_LARGEST_DEPARTMENTS
    )


def gender_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return the person count for each gender label in the data, ranked by descending count."""
    counts_df = count_by(
        read_cleaned(spark, tables), "gender_label", name="person_count"
    )
    return with_position(counts_df, order_by_count_desc("gender_label"))


def top_three_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three rows by popularity in each department; duplicates are ranked separately."""
    cleaned_df = read_cleaned(spark, tables)
    return top_per_group(
        cleaned_df, [DEPARTMENT], [*leader_order(), "gender"], LEADERS_PER_DEPARTMENT
    )


def department_gender_tier_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Return a cube of counts and means by department, gender label and tier (null marks a subtotal).

    Pre-aggregating to the finest grain avoids expanding every input row into eight grouping sets.
    """
    dimensions = (DEPARTMENT, *LABEL_COLUMNS)
    stats_df = score_stats(read_cleaned(spark, tables), *dimensions)
    return stats_df.cube(*dimensions).agg(*merge_score_measures(mean_of_none=None))


def gender_gap_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """Return gender counts, female share, and female and male mean popularity per department."""
    label = F.col("gender_label")
    count_exprs = [
        F.count_if(label == gender).alias(f"{gender.lower()}_count")
        for gender in (*GENDER_LABELS.values(), UNKNOWN)
    ]
    female_share = (F.count_if(label == "Female") / F.count("*")).alias("female_share")
    avg_exprs = [
        F.avg(F.when(label == gender, F.col("popularity"))).alias(
            f"{gender.lower()}_avg_popularity"
        )
        for gender in ("Female", "Male")
    ]
    return (
        read_cleaned(spark, tables)
        .groupBy(DEPARTMENT)
        .agg(*count_exprs, female_share, *avg_exprs)
    )
