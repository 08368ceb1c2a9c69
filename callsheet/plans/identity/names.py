"""Entity resolution on names: spelling variants, typos, aliases and links to archive ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.text import fold_name
from callsheet.operators.aggregates import count_by
from callsheet.operators.components import connected_components
from callsheet.operators.lookup import broadcast_if_small
from callsheet.operators.typos import pairs_one_edit_apart
from callsheet.rules import DEPARTMENT, is_complete
from callsheet.sources.tables import read_cleaned, read_table
from callsheet.workspace import checkpoint


def group_name_variants(cleaned: DataFrame) -> DataFrame:
    """Map names that differ only in case, accents or spacing to their most frequent spelling."""
    names = count_by(cleaned, "name").withColumn("folded", fold_name(F.col("name")))
    names = checkpoint(names).filter(F.col("folded") != "")
    most_frequent = F.min(F.struct(-F.col("row_count"), "name"))["name"]
    groups = names.groupBy("folded").agg(
        most_frequent.alias("canonical_name"), F.count("*").alias("variant_count")
    )
    return names.join(
        broadcast_if_small(groups.filter(F.col("variant_count") > 1)), "folded"
    ).select("name", "canonical_name", "row_count", "variant_count")


def find_near_duplicates(cleaned: DataFrame) -> DataFrame:
    """Return all name pairs at edit distance 1 within a department, with their row counts."""
    pairs = pairs_one_edit_apart(
        count_by(cleaned, DEPARTMENT, "name"), "name", [DEPARTMENT]
    )
    return pairs.select(
        F.col("a")[DEPARTMENT].alias(DEPARTMENT),
        F.col("a.name").alias("name_a"),
        F.col("b.name").alias("name_b"),
        F.col("a.row_count").alias("rows_a"),
        F.col("b.row_count").alias("rows_b"),
    )


def cluster_aliases(cleaned: DataFrame) -> DataFrame:
    """Cluster names into connected components, with an edge between each name and original name.

    Values made up of spaces and hyphens are placeholders; linking them would merge unrelated people.
    """
    a, b = (
        F.when(F.col(column).rlike("[^ -]"), F.col(column))
        for column in ("name", "original_name")
    )
    edges = cleaned.select(a.alias("a"), b.alias("b"))
    components = checkpoint(connected_components(edges))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    aliases = (
        edges.select(F.explode(F.array("a", "b")).alias("node")).dropna().distinct()
    )
    return aliases.join(
        components.join(broadcast_if_small(clusters), "component"), "node", "left"
    ).select(
        F.col("node").alias("alias_name"),
        F.coalesce("cluster_name", "node").alias("cluster_name"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def link_to_ids(cleaned: DataFrame, daily: DataFrame) -> DataFrame:
    """Link each (name, department) pair to an archive person id if exactly one person matches.

    Both sides are aggregated to one row per join key first, so common names do not skew the join.
    """
    join_keys = ["name", DEPARTMENT]
    archive_ids = (
        daily.filter(is_complete())
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("person_id").alias("candidates"),
            F.min("person_id").alias("person_id"),
        )
    )
    match_count = F.coalesce("candidates", F.lit(0))
    status = (
        F.when(match_count == 0, "unmatched")
        .when(match_count == 1, "matched")
        .otherwise("ambiguous")
    )
    return (
        count_by(cleaned, *join_keys)
        .join(archive_ids, join_keys, "left")
        .select(
            *join_keys,
            "row_count",
            match_count.alias("candidate_count"),
            status.alias("status"),
            F.when(match_count == 1, F.col("person_id")).alias("person_id"),
        )
    )


def name_variant_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group the spelling variants of each name in the list and choose a canonical spelling."""
    return group_name_variants(read_cleaned(spark, tables))


def near_duplicate_names(spark: SparkSession, tables: str) -> DataFrame:
    """Find the list's name pairs at edit distance 1 within a department."""
    return find_near_duplicates(read_cleaned(spark, tables))


def alias_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Assign every name in the list to a cluster of aliases that may refer to the same person."""
    return cluster_aliases(read_cleaned(spark, tables))


def link_people_to_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Link list entries to the source's person id where the archive has an unambiguous match."""
    return link_to_ids(
        read_cleaned(spark, tables), read_table(spark, tables, "people_daily")
    )
