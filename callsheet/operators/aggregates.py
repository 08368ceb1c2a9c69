"""Aggregations. Map-side partial aggregation means that skewed groups add no extra cost."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES_SCHEMA = "person_count bigint, avg_popularity double, popularity_count bigint"


def score_measures() -> list[Column]:
    """Return aggregates for the row count, mean score (null if there are no scores) and score count."""
    return [
        F.count("*").alias("person_count"),
        F.avg("popularity").alias("avg_popularity"),
        F.count("popularity").alias("popularity_count"),
    ]


def merge_score_measures(mean_of_none: float | None = 0.0) -> list[Column]:
    """Return aggregates that roll up partial results of :func:`score_measures`.

    Means are weighted by score count rather than row count. The mean defaults to ``mean_of_none``
    when there are no scores.
    """
    score_count = F.sum("popularity_count")
    mean = F.try_divide(
        F.sum(F.col("avg_popularity") * F.col("popularity_count")), score_count
    )
    return [
        F.coalesce(F.sum("person_count"), F.lit(0)).alias("person_count"),
        F.coalesce(mean, F.lit(mean_of_none)).alias("avg_popularity"),
        F.coalesce(score_count, F.lit(0)).alias("popularity_count"),
    ]


def score_stats(df: DataFrame, *keys: str) -> DataFrame:
    """Compute :func:`score_measures` for each group."""
    return df.groupBy(*keys).agg(*score_measures())


def count_by(df: DataFrame, *keys: Column | str, name: str = "row_count") -> DataFrame:
    """Count rows grouped by ``keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire latest row by ``order_by``, including its nulls."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_row"))
        .select(*keys, "_row.*")
        .select(df.columns)
    )


def distinct_dates(df: DataFrame, date_col: Column | str) -> list[datetime.date]:
    """Return the sorted distinct dates. Dates have low cardinality, so they are safe to collect."""
    return sorted(row[0] for row in df.select(date_col).distinct().collect())
