"""Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate documents by shingle set and index one representative of each in an LSH forest.
2. Shorten the matching prefix until the target recall is reached: start at the length theoretically
   required for a pair at the threshold, then keep shortening while the recall estimated from the
   detected links is too low. Only documents that share a node at that length become candidates.
3. Group nodes by their minimum document id and split large groups into tiles of bounded size. Each
   tile sorts its MinHash signatures into tries and traverses them bottom-up until all its pairs have
   collided. A pair is assigned to the first tree in which it collides, so it is counted once.
4. Verify every candidate pair against its full shingle sets.

Node sizes are not capped. A group of n distinct near-duplicates has quadratically many links and needs
n * n comparisons, but these are distributed across tasks and never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from callsheet.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    range_ids,
    run_offsets,
)
from callsheet.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    assign_clusters,
    with_representatives,
)
from callsheet.llm.lsh_forest import LshForest
from callsheet.llm.shipping import ship_library
from callsheet.llm.texts import Texts, blocks, valid_text
from callsheet.operators.lookup import broadcast_if_small
from callsheet.workspace import checkpoint

# Approximate limits for one side of a tile; whichever is reached first applies.
TILE_DOCUMENTS = 256
TILE_SHINGLES = 2**20
SHINGLES_PER_PRODUCT = 2**14

_SIGNATURE_SCHEMA = "id bigint, digest binary, size bigint, nodes array<bigint>"
_FEATURE_SCHEMA = "id bigint, digest binary, labels binary, shingles binary"


def jaccard_classes(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return one row per ``doc_id`` with its cluster (``class_id``) and similar-document count (``n_links``).

    A cluster is a connected component of the similarity graph, identified by its minimum id. Exact
    duplicates are linked to each other. The threshold is inclusive.

    Words are not normalized. A text shorter than one shingle only matches texts with the same words;
    a null text or one without words matches nothing. Rows that share an id are treated as one
    document, whose text is chosen deterministically. Rows with a null id are dropped.
    """
    ship_library(documents.sparkSession)
    texts = documents.filter(F.col("doc_id").isNotNull())
    texts = texts.select(
        F.col("doc_id").cast("bigint").alias("id"), valid_text().alias("text")
    )
    for length in forest.prefix_lengths():
        signatures = texts.mapInArrow(
            partial(_compute_signatures, forest, length), _SIGNATURE_SCHEMA
        )
        members = with_representatives(
            checkpoint(_deduplicate_by_id(signatures)), "digest"
        )
        candidate_groups = checkpoint(
            _build_candidate_groups(members.filter(F.col("id") == F.col("item")))
        )
        tiles = _build_tiles(candidate_groups, texts, forest, tile_documents).groupBy(
            "home", "low", "high"
        )
        schema = (
            f"{LINK_COUNTS_SCHEMA}, found bigint, found_once bigint, found_twice bigint"
        )
        link_counts = checkpoint(
            tiles.applyInArrow(_make_tile_comparer(forest, length), schema)
        )
        if _measured_recall(link_counts) >= forest.recall:
            break
    return assign_clusters(members, link_counts).select(
        F.col("id").alias("doc_id"), "class_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each :func:`jaccard_classes` cluster.

    If several rows share that id, one is kept. Rows with a null id are not compared and are all kept.
    """
    rows_per_id = documents.groupBy("doc_id").agg(F.count("*").alias("rows"))
    is_representative = F.col("doc_id") == F.col("class_id")
    duplicate_ids = (
        jaccard_classes(documents, forest)
        .join(rows_per_id, "doc_id")
        .filter(~is_representative | (F.col("rows") > 1))
        .select("doc_id", is_representative.alias("keep_one"))
    )
    packed = documents.select("doc_id", F.struct("*").alias("row"))
    flagged = packed.join(broadcast_if_small(duplicate_ids), "doc_id", "left")
    deduplicated = (
        flagged.filter("keep_one")
        .groupBy("doc_id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return (
        flagged.filter(F.col("keep_one").isNull())
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    min_row = F.min(F.struct(*df.columns[1:])).alias("least")
    return df.groupBy("id").agg(min_row).select("id", "least.*")


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Group members of shared nodes by the node's minimum id (``home``), each with a ``trees`` bitmask."""
    memberships = representatives.select(
        "id", "copies", "size", F.posexplode("nodes").alias("tree", "node")
    )
    nodes = memberships.groupBy("node").agg(
        F.min("id").alias("home"), F.count("*").alias("members")
    )
    shared_nodes = checkpoint(nodes.filter(F.col("members") > 1).drop("members")).hint(
        "merge"
    )
    tree_mask = F.bit_or(F.expr("shiftleft(1L, tree)")).alias("trees")
    return (
        memberships.join(shared_nodes, "node")
        .groupBy("home", "id", "copies", "size")
        .agg(tree_mask)
    )


def _build_tiles(
    candidate_groups: DataFrame,
    texts: DataFrame,
    forest: LshForest,
    tile_documents: int,
) -> DataFrame:
    """Hash-partition each candidate group into blocks and replicate them into one tile per block pair."""
    candidate_texts = texts.join(
        broadcast_if_small(candidate_groups.select("id").distinct()), "id"
    )
    features = candidate_texts.mapInArrow(
        partial(_extract_features, forest), _FEATURE_SCHEMA
    )
    required_blocks = F.greatest(
        F.count("*") / tile_documents, F.sum("size") / TILE_SHINGLES
    )
    block_counts = candidate_groups.groupBy("home").agg(
        F.ceil(required_blocks).alias("blocks")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        candidate_groups.join(
            broadcast_if_small(block_counts.filter(F.col("blocks") > 1)), "home", "left"
        )
        .join(_deduplicate_by_id(features).hint("merge"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("digest", "size", "blocks", "other")
    )


def _measured_recall(tallies: DataFrame) -> float:
    """Estimate recall from the number of links found by exactly one and exactly two trees (Chao, 1987)."""
    totals = tallies.agg(
        F.sum("found"), F.sum("found_once"), F.sum("found_twice")
    ).first()
    found, found_once, found_twice = (total or 0 for total in totals)
    missed = found_once * (found_once - 1) / (2 * (found_twice + 1))
    return found / (found + missed) if missed else 1.0


def _compute_signatures(
    forest: LshForest, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = forest.shingle_sets(Texts.of(block["text"]))
        keys = forest.node_keys(
            forest.labels([shingles for shingles in sets if len(shingles)]), length
        )
        sizes = np.array([len(shingles) for shingles in sets])
        nodes = to_list_array(
            keys.ravel(), forest.trees * lengths_to_offsets(sizes > 0)
        )
        yield pa.record_batch(
            {
                "id": block["id"],
                "digest": _hash_shingle_sets(sets),
                "size": sizes,
                "nodes": nodes,
            }
        )


def _extract_features(
    forest: LshForest, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = forest.shingle_sets(Texts.of(block["text"]))
        ids = block["id"].filter([len(shingles) > 0 for shingles in sets])
        sets = [shingles for shingles in sets if len(shingles)]
        labels, shingles = _as_binary(forest.labels(sets)), _as_binary(sets)
        yield pa.record_batch(
            {
                "id": ids,
                "digest": _hash_shingle_sets(sets),
                "labels": labels,
                "shingles": shingles,
            }
        )


def _hash_shingle_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets],
        pa.binary(),
    )


def _as_binary(arrays: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def _make_tile_comparer(
    forest: LshForest, length: int
) -> Callable[[pa.Table], pa.Table]:
    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        block_ids = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("low", "high")
        )
        collisions = _count_tile_collisions(forest, length, tile, left, right)
        if collisions.any():
            collisions *= (
                _jaccard_similarities(Texts.of(tile["shingles"]), left, right)
                >= forest.threshold
            )
        counter = LinkCounter(tile["id"].to_numpy(), tile["copies"].to_numpy())
        left_indices, right_indices = np.nonzero(collisions)
        counter.add(left[left_indices], right[right_indices])
        recall_counts = np.zeros((3, len(tile)), np.int64)
        recall_counts[:, left] = np.sum(
            [collisions > 0, collisions == 1, collisions == 2], axis=2
        )
        return counter.to_arrow(
            found=recall_counts[0],
            found_once=recall_counts[1],
            found_twice=recall_counts[2],
        )

    return compare_tile


def _count_tile_collisions(
    forest: LshForest, length: int, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the trees in which each pair collides; pairs not assigned to this tile get 0."""
    labels = (
        Texts.of(tile["labels"])
        .data.view(np.uint16)
        .reshape(len(tile), forest.trees, forest.depth)
    )
    tree_masks = tile["trees"].to_numpy()[left, None]
    pending = (
        left[:, None] < right
        if np.array_equal(left, right)
        else np.ones((len(left), len(right)), bool)
    )
    assigned = np.zeros_like(pending)
    for nodes in forest.ascend(labels, length):
        same_node = nodes[left, None] == nodes[right]
        collided = pending & same_node.any(axis=2)
        assigned |= collided & (tree_masks >> same_node.argmax(axis=2) & 1 == 1)
        pending &= ~collided
        if not pending.any():
            break
    keys = forest.node_keys(labels, length)
    collisions = np.zeros(assigned.shape, np.int64)
    left_indices, right_indices = np.nonzero(assigned)
    collisions[assigned] = (keys[left[left_indices]] == keys[right[right_indices]]).sum(
        axis=1
    )
    return collisions


def _jaccard_similarities(
    sets: Texts, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities by multiplying incidence matrices of the shared shingles."""
    shingles = sets.data.view(np.uint64)
    sizes = sets.lengths // 8
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    rows = range_ids(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns = range_ids(doc_freqs[doc_freqs > 1])
    intersection = np.zeros((len(left), len(right)))
    for start, end in pairwise(run_offsets(columns // SHINGLES_PER_PRODUCT)):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)
