"""Compare alternative popularity tier schemes and derive tier bounds with k-means."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.labels import assign_tier
from callsheet.operators.aggregates import merge_score_measures, score_stats
from callsheet.operators.distribution import value_counts
from callsheet.rules import UNKNOWN
from callsheet.sources.tables import inline_table, read_cleaned, collect_reference_table
from callsheet.workspace import checkpoint

# The midpoints between these centroids are the standard tier bounds: 10, 20 and 40.
INITIAL_CENTROIDS = (5.0, 15.0, 25.0, 55.0)
KMEANS_ITERATIONS = 20


def compare_schemes(
    cleaned_df: DataFrame, schemes: Mapping[str, Mapping[float, str]]
) -> DataFrame:
    """Return the person count and mean popularity per scheme and tier, including empty tiers.

    The input is pre-aggregated once into buckets split at the bounds of all schemes. Each bucket
    falls within a single tier of each scheme, so the buckets can be rolled up into tiers.
    """
    splits = {bound: bound for bounds in schemes.values() for bound in bounds}
    bucket = assign_tier(F.col("popularity"), splits, None).cast("double")
    bucket_stats_df = score_stats(cleaned_df.withColumn("band", bucket), "band")

    tier_structs = (
        F.struct(F.lit(name), assign_tier(F.col("band"), bounds, UNKNOWN))
        for name, bounds in schemes.items()
    )
    exploded_tiers = F.inline(
        F.array(*tier_structs).cast("array<struct<scheme: string, tier: string>>")
    )
    all_tiers = [
        (name, tier)
        for name, bounds in schemes.items()
        for tier in (*bounds.values(), UNKNOWN)
    ]
    return (
        inline_table(cleaned_df.sparkSession, all_tiers, "scheme string, tier string")
        .unionByName(
            bucket_stats_df.select(exploded_tiers, "*"), allowMissingColumns=True
        )
        .groupBy("scheme", "tier")
        .agg(*merge_score_measures(mean_of_none=None))
        .drop("popularity_count")
    )


def cluster_scores(
    cleaned_df: DataFrame,
    centroids: Sequence[float] = INITIAL_CENTROIDS,
    max_iter: int = KMEANS_ITERATIONS,
) -> DataFrame:
    """Cluster popularity scores with k-means, starting from ``centroids`` in ascending order.

    An empty cluster keeps its centroid. The input is scanned once for its distinct scores, and each
    iteration collects one row per cluster.
    """
    scored_df = cleaned_df.filter(F.col("popularity").isNotNull())
    score_counts_df = checkpoint(value_counts(scored_df, [], "popularity"))
    size = F.sum("weight")
    total = F.sum(F.col("popularity") * F.col("weight"))

    centroids, cluster_sizes = list(centroids), [0] * len(centroids)
    for _ in range(max_iter):
        bounds = {
            bound: cluster_id
            for cluster_id, bound in enumerate(_midpoints(centroids), start=1)
        }
        stats_df = score_counts_df.groupBy(
            assign_tier(F.col("popularity"), bounds, 0)
        ).agg(size, total / size)
        previous_centroids = list(centroids)
        cluster_sizes = [0] * len(centroids)
        for cluster_id, count, mean in stats_df.collect():
            cluster_sizes[cluster_id], centroids[cluster_id] = count, mean
        if centroids == previous_centroids:
            break

    cluster_numbers = range(1, len(centroids) + 1)
    return inline_table(
        cleaned_df.sparkSession,
        zip(
            cluster_numbers,
            centroids,
            [None, *_midpoints(centroids)],
            cluster_sizes,
            strict=True,
        ),
        "cluster_no int, centre double, lower_bound double, person_count bigint",
    )


def tier_scheme_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distribution of people across the tiers of each scheme in ``tier_bounds``."""
    schemes = defaultdict(dict)
    for scheme, tier, lower_bound in collect_reference_table(
        spark, tables, "tier_bounds"
    ):
        schemes[scheme][lower_bound] = tier
    return compare_schemes(read_cleaned(spark, tables), schemes)


def natural_tier_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Derive four popularity tiers with k-means, starting from the standard bounds."""
    return cluster_scores(read_cleaned(spark, tables))


def _midpoints(centroids: Sequence[float]) -> list[float]:
    return [(lower + upper) / 2 for lower, upper in pairwise(centroids)]
