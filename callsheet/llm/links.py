"""Count similarity links and assign clusters without materializing the pairs.

A group of near-duplicates has quadratically many links. The task that finds them keeps only a count
and one link per item, which is enough to keep the group connected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.operators.components import connected_components
from callsheet.operators.lookup import broadcast_if_small

LINK_COUNTS_SCHEMA = "item bigint, links bigint, joined_to bigint"


class LinkCounter:
    """Tracks one task's link counts and union-find roots for ``items``, each weighted by its ``copies``."""

    def __init__(self, items: np.ndarray, copies: np.ndarray):
        self._items, self._copies = items, copies
        self._links = np.zeros(len(items), np.int64)
        self._roots = np.arange(len(items))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the items at indices ``left[i]`` and ``right[i]``. Each pair must be passed only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while (self._roots[self._roots] != self._roots).any():
                self._roots = self._roots[self._roots]

    def to_arrow(self, **extra_columns: np.ndarray) -> pa.Table:
        """Return one ``LINK_COUNTS_SCHEMA`` row per linked item, with ``extra_columns`` appended."""
        columns = {
            "item": self._items,
            "links": self._links,
            "joined_to": self._items[self._roots],
        }
        return pa.table(columns | extra_columns).filter(self._links > 0)


def with_representatives(df: DataFrame, key_column: str) -> DataFrame:
    """Add the minimum ``id`` (``item``) and row count (``copies``) of each row's ``key_column`` group.

    Null keys never match, so each such row is its own representative.
    """
    groups = df.groupBy(key_column).agg(
        F.min("id").alias("item"), F.count("*").alias("copies")
    )
    duplicate_groups = broadcast_if_small(
        groups.filter(F.col(key_column).isNotNull() & (F.col("copies") > 1))
    )
    singleton_defaults = {
        "item": F.coalesce("item", "id"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return df.join(duplicate_groups, key_column, "left").withColumns(singleton_defaults)


def assign_clusters(members: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return each member's ``id``, ``n_links`` and ``class_id``, the minimum id in its connected component.

    ``members`` is the output of :func:`with_representatives`. ``link_counts`` should be materialized.
    """
    components = connected_components(
        link_counts.select(F.col("item").alias("a"), F.col("joined_to").alias("b"))
    )
    cluster_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    clusters = components.withColumnRenamed("node", "item").join(
        broadcast_if_small(cluster_ids), "component"
    )
    linked_items = (
        link_counts.groupBy("item")
        .agg(F.sum("links").alias("links"))
        .join(clusters, "item")
    )
    return members.join(
        broadcast_if_small(linked_items.drop("component")), "item", "left"
    ).select(
        "id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("class_id", "item").alias("class_id"),
    )
