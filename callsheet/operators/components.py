"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration draws a new pseudo-random node order and maps every node to the minimum of itself and
its neighbours. The edges between these representatives form the next, smaller graph. The graph
shrinks by a constant fraction each time, so even a long chain converges in O(log n) iterations.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.operators.lookup import broadcast_if_small
from callsheet.sources.parquet import replace_table
from callsheet.workspace import scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, identified by a member node.

    Nodes with only self-loops are excluded. The edges of a high-degree node are reduced by an
    aggregation and relabelled by a lookup join, so they are never gathered in a single task.
    """
    contractions = []
    with scratch_folder(edges.sparkSession, "components") as folder:
        for iteration in count():
            edge_table = replace_table(_distinct_links(edges), f"{folder}/{iteration}")
            if contractions and edge_table.row_count == 0:
                break
            edges = edge_table.read()
            labels = broadcast_if_small(_assign_min_neighbour(edges, seed=iteration))
            contractions.append(labels)
            edges = _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)

    components = contractions.pop()
    while contractions:
        components = _relabel_nodes(contractions.pop(), "component", components)
    return components


def _distinct_links(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _assign_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"),
            F.col(node_col).alias("node"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(priority("a"), priority("b")).alias("first"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_renamed")
    )
    relabelled_df = df.join(lookup_df, column, "left").withColumn(
        column, F.coalesce("_renamed", column)
    )
    return relabelled_df.select(df.columns)
