"""Exact score distribution statistics for departments of any size."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callsheet.operators.distribution import (
    cumulative_counts,
    interpolated_percentile,
    nearest_rank_percentile,
)
from callsheet.operators.lookup import broadcast_if_small
from callsheet.rules import DEPARTMENT
from callsheet.sources.tables import read_cleaned
from callsheet.workspace import checkpoint

PERCENTILES = (25, 50, 75, 90, 99)

# Outliers lie this many interquartile ranges beyond a quartile; sigma clipping cuts at this many standard
# deviations from the mean. The margins keep floating-point error from deciding borderline cases.
FENCE_RANGES, FENCE_MARGIN = 3, 1e-9
CLIP_DEVIATIONS, CLIP_MARGIN = 3, 1e-6
MAX_CLIP_ITERATIONS = 30


def find_outliers(cleaned: DataFrame) -> DataFrame:
    """Return rows scoring outside their department's Tukey fences, with the quartiles ``q1`` and ``q3``."""
    quartiles = (
        cumulative_counts(cleaned, [DEPARTMENT], "popularity")
        .groupBy(DEPARTMENT)
        .agg(
            nearest_rank_percentile("popularity", 0.25).alias("q1"),
            nearest_rank_percentile("popularity", 0.75).alias("q3"),
        )
    )
    score = F.col("popularity")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = FENCE_RANGES * (q3 - q1)
    is_low = (q1 - fence_offset) - score > FENCE_MARGIN
    is_high = score - (q3 + fence_offset) > FENCE_MARGIN
    return (
        cleaned.join(broadcast_if_small(quartiles), DEPARTMENT)
        .filter(is_low | is_high)
        .withColumn("side", F.when(is_low, "low").otherwise("high"))
    )


def measure_concentration(cleaned: DataFrame) -> DataFrame:
    """Compute the top 1% share and the Gini coefficient of each department's positive scores.

    The sum of pairwise differences needs no self-join: each score is added once for every
    score below it and subtracted once for every score above it.
    """
    counts = cumulative_counts(
        cleaned.filter(F.col("popularity") > 0), [DEPARTMENT], "popularity"
    )
    score = F.col("popularity")
    weight = F.col("weight")
    total_count = F.col("total_weight")
    count_below = F.col("running_weight") - weight
    count_above = total_count - F.col("running_weight")
    top_percent_count = F.greatest(
        F.least(F.ceil(total_count / 100) - count_above, weight), F.lit(0)
    )
    total_score = F.sum(score * weight)
    return counts.groupBy(DEPARTMENT).agg(
        F.sum(weight).alias("scored_count"),
        total_score.alias("total_popularity"),
        (F.sum(score * top_percent_count) / total_score).alias("top_percent_share"),
        (
            F.sum(score * weight * ((count_below - count_above) / total_count))
            / total_score
        ).alias("gini"),
    )


def compute_clipped_means(
    cleaned: DataFrame, max_iterations: int = MAX_CLIP_ITERATIONS
) -> DataFrame:
    """Compute each department's sigma-clipped mean, iterating until convergence or ``max_iterations``.

    The input is scanned once for its distinct scores. A department's retained scores always form an
    interval, so each pass over those scores only has to narrow one interval per department.
    """
    scores = checkpoint(
        cumulative_counts(
            cleaned.dropna(subset="popularity"), [DEPARTMENT], "popularity"
        )
    )
    intervals = broadcast_if_small(
        scores.groupBy(DEPARTMENT).agg(
            nearest_rank_percentile("popularity", 0.5).alias("median"),
            F.min("popularity").alias("low"),
            F.max("popularity").alias("high"),
            F.lit(0).alias("rounds"),
            F.lit(False).alias("narrows"),
        )
    )
    # One extra pass computes the statistics of the scores that remain after the last clipping.
    for _ in range(max_iterations + 1):
        unconverged = Observation()
        narrowed = _clip_once(scores, intervals)
        intervals = broadcast_if_small(
            narrowed.observe(unconverged, F.count_if("narrows").alias("departments"))
        )
        if unconverged.get["departments"] == 0:
            break
    return intervals.select(
        DEPARTMENT, "kept_count", "removed_count", "clipped_mean", "rounds"
    )


def popularity_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact quartiles and tail percentiles per department, since the mean can be misleading."""
    counts = cumulative_counts(read_cleaned(spark, tables), [DEPARTMENT], "popularity")
    return counts.groupBy(DEPARTMENT).agg(
        F.sum("weight").alias("popularity_count"),
        F.min("popularity").alias("min_popularity"),
        *(
            interpolated_percentile("popularity", p / 100).alias(f"p{p}")
            for p in PERCENTILES
        ),
        F.max("popularity").alias("max_popularity"),
    )


def popularity_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count each department's scores in unit-width bins, with cumulative shares for choosing thresholds."""
    scored = read_cleaned(spark, tables).filter(F.col("popularity").isNotNull())
    binned = scored.withColumn("bin_start", F.floor("popularity"))
    return cumulative_counts(binned, [DEPARTMENT], "bin_start").select(
        DEPARTMENT,
        "bin_start",
        F.col("weight").alias("person_count"),
        (F.col("running_weight") / F.col("total_weight")).alias("cumulative_share"),
    )


def popularity_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the entries whose score is an outlier within their department."""
    outliers = find_outliers(read_cleaned(spark, tables))
    return outliers.select("name", DEPARTMENT, "popularity", "q1", "q3", "side")


def popularity_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how concentrated each department's popularity is among its top entries."""
    return measure_concentration(read_cleaned(spark, tables))


def clipped_department_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a sigma-clipped mean score per department that is robust to outliers."""
    return compute_clipped_means(read_cleaned(spark, tables))


def _clip_once(scores: DataFrame, intervals: DataFrame) -> DataFrame:
    """Aggregate the scores within each department's interval and compute its next interval."""
    score = F.col("popularity")
    weight = F.col("weight")
    kept_count = F.sum(weight)
    min_score = F.min(score)
    max_score = F.max(score)
    # Centering on the median keeps the squares small, avoiding catastrophic cancellation in the variance.
    offset = score - F.col("median")
    mean_offset = F.sum(offset * weight) / kept_count
    variance = F.greatest(
        F.sum(offset * offset * weight) / kept_count - mean_offset * mean_offset,
        F.lit(0.0),
    )
    mean = F.col("median") + mean_offset
    max_deviation = CLIP_DEVIATIONS * F.sqrt(variance) + CLIP_MARGIN
    return (
        scores.join(intervals, DEPARTMENT)
        .filter(score.between(F.col("low"), F.col("high")))
        .groupBy(DEPARTMENT, "median")
        .agg(
            kept_count.alias("kept_count"),
            (F.max("total_weight") - kept_count).alias("removed_count"),
            mean.alias("clipped_mean"),
            F.max(F.col("rounds") + F.col("narrows").cast("int")).alias("rounds"),
            F.greatest(min_score, mean - max_deviation).alias("low"),
            F.least(max_score, mean + max_deviation).alias("high"),
            (
                (min_score < mean - max_deviation) | (max_score > mean + max_deviation)
            ).alias("narrows"),
        )
    )
