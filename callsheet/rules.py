"""Business rules for the people dataset: columns, labels, thresholds and cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.labels import decode, assign_tier

DEPARTMENT = "known_for_department"
PERSON_COLUMNS = ("name", "gender", DEPARTMENT, "original_name", "popularity")
LABEL_COLUMNS = ("gender_label", "popularity_tier")

# Labels for the source's gender codes and each tier's inclusive lower bound; other values map to Unknown.
GENDER_LABELS = {1: "Female", 2: "Male", 3: "Other"}
TIER_BOUNDS = {40.0: "A-list", 20.0: "B-list", 10.0: "C-list"}
UNKNOWN = "Unknown"

# Row counts that an export must exceed to be loaded and a report must exceed to count as a success.
EXPORT_RECORD_THRESHOLD = 9000
REPORT_ROW_THRESHOLD = 100

# Top-N limits for the reports: number of departments and people per department.
NUM_LARGEST_DEPARTMENTS = 5
LEADERS_PER_DEPARTMENT = 3


def is_complete() -> Column:
    """Return a predicate for a non-null name and a non-empty department. Whitespace is not trimmed.

    Uses plain comparisons to allow Parquet predicate pushdown.
    """
    department = F.col(DEPARTMENT)
    return F.col("name").isNotNull() & department.isNotNull() & (department != "")


def gender_label() -> Column:
    """Map the gender code to its label."""
    return decode(F.col("gender"), GENDER_LABELS, UNKNOWN)


def popularity_tier(score_col: str = "popularity") -> Column:
    """Map the score in ``score_col`` to its standard popularity tier."""
    return assign_tier(F.col(score_col), TIER_BOUNDS, UNKNOWN)


def clean(people_df: DataFrame) -> DataFrame:
    """Drop incomplete rows and add both label columns, preserving duplicates and extra columns."""
    labels = {"gender_label": gender_label(), "popularity_tier": popularity_tier()}
    return people_df.filter(is_complete()).withColumns(labels)


def leader_order() -> list[Column]:
    """Return the sort order for all leaderboards: popularity descending, nulls last, ties broken by names."""
    return [
        F.desc_nulls_last("popularity"),
        F.asc("name"),
        F.asc_nulls_first("original_name"),
    ]
