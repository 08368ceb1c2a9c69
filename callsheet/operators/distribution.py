"""Exact order statistics without collecting a group's values in a single task.

Spark's built-in exact percentile holds all of a group's distinct values in one task. This module
counts each value, computes cumulative counts across range partitions, and aggregates over those.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.operators.ordered import with_running_totals


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each distinct value per group as ``weight``; nulls get a weight of 0."""
    return df.groupBy(*keys, value_col).agg(F.count(value_col).alias("weight"))


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return :func:`value_counts` with the cumulative ``running_weight`` and the group's ``total_weight``."""
    return with_running_totals(
        value_counts(df, keys, value_col), keys, [value_col], "weight"
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate cumulative counts to the value at the 1-based ``rank``, in ascending order."""
    return F.min(F.when(F.col("running_weight") >= rank, F.col(value_col)))


def nearest_rank_percentile(value_col: str, fraction: float) -> Column:
    """Aggregate cumulative counts to the value at rank ``ceil(total_weight * fraction)``."""
    return value_at_rank(value_col, F.ceil(F.col("total_weight") * fraction))


def interpolated_percentile(value_col: str, fraction: float) -> Column:
    """Aggregate cumulative counts to a percentile, interpolating linearly between adjacent ranks."""
    index = (F.col("total_weight") - 1) * fraction
    lower = value_at_rank(value_col, F.floor(index) + 1)
    upper = value_at_rank(value_col, F.ceil(index) + 1)
    return lower + (upper - lower) * F.max(index - F.floor(index))
