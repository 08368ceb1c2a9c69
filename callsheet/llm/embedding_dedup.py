"""Find near-duplicate vectors with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

For unit vectors, a cosine similarity threshold is equivalent to a maximum distance epsilon, and
projection never increases distance. Vectors are sorted by their cell in an epsilon-wide grid over the
top principal axes, so each contiguous interval has a small bounding box. Intervals are joined
recursively, pruning pairs whose boxes are more than epsilon apart: first in Spark down to block
level, then within each task.

The result is exact, but pruning depends on the data. When vectors are spread evenly over many
dimensions, few pairs are pruned and the cost approaches one matrix product per block pair. Blocks are
assigned by rank, so a skewed cell is split across tasks like any other. Block size affects only how
the work is partitioned, never which links are found.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.llm.arrays import to_list_array
from callsheet.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    assign_clusters,
    with_representatives,
)
from callsheet.llm.shipping import ship_library
from callsheet.operators.lookup import broadcast_if_small
from callsheet.operators.ordered import with_running_totals
from callsheet.workspace import checkpoint

MIN_COSINE = 0.9
GRID_AXES = 8
# Fit the axes on at most this many leading dimensions to bound the size of the eigendecomposition.
MAX_FITTED_COMPONENTS = 1024
MIN_BLOCK_VECTORS = 4096
MAX_BLOCK_BYTES = 32 * 2**20
TILES_PER_CORE = 4
LEAF_VECTORS = 512
FAN_OUT = 16
# Added to the squared epsilon so that rounding error never prunes a valid pair.
FLOAT_TOLERANCE = 1e-9


def cluster_embeddings(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, block_size: int | None = None
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    Vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. The
    smallest id in each connected component is kept. If ``block_size`` is omitted, it is computed by
    :func:`choose_block_size`.

    An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, has no
    links. Vectors of different dimensions are never linked. Rows are deduplicated by id, keeping the
    lexicographically smallest valid vector. Rows with a null id are dropped.
    """
    ship_library(embeddings.sparkSession)
    # Upcasting float to double is lossless, so defer it to the tasks and halve the shuffle size.
    [(_, input_dtype)] = embeddings.select("embedding").dtypes
    vector = F.col("embedding").cast(
        input_dtype if input_dtype == "array<float>" else "array<double>"
    )
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    vectors = (
        embeddings.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(F.min(F.when(is_valid, vector)).alias("vector"))
    )
    members = with_representatives(checkpoint(vectors), "vector")
    distinct_df = members.filter(
        F.col("vector").isNotNull() & (F.col("id") == F.col("item"))
    )

    eps_sq = 2 - 2 * min_cosine + FLOAT_TOLERANCE
    sorted_df = _sort_by_grid(
        distinct_df.select("id", "copies", "vector"), math.sqrt(eps_sq), block_size
    )
    block_id = F.explode(F.array_distinct(F.array("one", "other"))).alias("block")
    tiles = sorted_df.join(
        broadcast_if_small(
            find_candidate_block_pairs(sorted_df, eps_sq).select("*", block_id)
        ),
        "block",
    )
    link_counts = checkpoint(
        tiles.groupBy("one", "other").applyInArrow(
            _make_tile_joiner(min_cosine, eps_sq), LINK_COUNTS_SCHEMA
        )
    )
    return assign_clusters(members, link_counts).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def choose_block_size(num_vectors: int, width: int, cores: int) -> int:
    """Choose the number of vectors per block, given ``num_vectors`` vectors of up to ``width`` dimensions.

    A block is shuffled once per candidate pair it belongs to, so blocks are made as large as possible
    while each core still gets several pairs and each pair fits in task memory.
    """
    target_size = math.ceil(num_vectors / math.isqrt(2 * TILES_PER_CORE * cores))
    max_size = MAX_BLOCK_BYTES // (8 * (width + 1 + GRID_AXES))
    return min(max(target_size, MIN_BLOCK_VECTORS), max(max_size, 1))


def find_candidate_block_pairs(sorted_df: DataFrame, reach: float) -> DataFrame:
    """Find block pairs ``one <= other`` whose ``point`` bounding boxes are within squared distance ``reach``."""
    axes = range(1 + GRID_AXES)
    lows = F.array(*(F.min(F.col("low")[axis]) for axis in axes)).alias("low")
    highs = F.array(*(F.max(F.col("high")[axis]) for axis in axes)).alias("high")
    points = sorted_df.select(
        "block", F.col("point").alias("low"), F.col("point").alias("high")
    )
    bboxes = checkpoint(points.groupBy("block").agg(lows, highs))
    left_low, left_high, right_low, right_high = map(
        F.col, ("one_low", "one_high", "other_low", "other_high")
    )
    gaps = [
        F.greatest(left_low[i] - right_high[i], right_low[i] - left_high[i], F.lit(0.0))
        for i in axes
    ]

    spans, num_blocks = [1], bboxes.count()
    while spans[0] * FAN_OUT < num_blocks:
        spans.insert(0, spans[0] * FAN_OUT)
    pairs = sorted_df.sparkSession.range(1).select(
        F.col("id").alias("one"), F.col("id").alias("other")
    )
    for span in spans:
        intervals = broadcast_if_small(
            bboxes.groupBy(F.floor(F.col("block") / span).alias("part")).agg(
                lows, highs
            )
        )
        pairs = pairs.repartition("one", "other")
        for side in ("one", "other"):
            child_ids = F.explode(
                F.sequence(F.col(side) * FAN_OUT, (F.col(side) + 1) * FAN_OUT - 1)
            )
            child_bboxes = intervals.toDF(side, f"{side}_low", f"{side}_high")
            pairs = pairs.withColumn(side, child_ids).join(child_bboxes, side)
        is_candidate = (F.col("one") <= F.col("other")) & (
            sum(gap * gap for gap in gaps) <= reach
        )
        pairs = pairs.filter(is_candidate).select("one", "other")
    return pairs


def _sort_by_grid(
    vectors: DataFrame, epsilon: float, block_size: int | None
) -> DataFrame:
    """Add each vector's projection (``point``), rank in grid order (``place``) and ``block`` id."""
    num_vectors, width = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    block_size = block_size or choose_block_size(num_vectors, width, cores)
    project = partial(
        _project, _principal_axes(vectors, min(width, MAX_FITTED_COMPONENTS))
    )
    points = vectors.mapInArrow(
        project, f"{vectors.schema.toDDL()}, point array<double>"
    )
    cell = F.transform("point", lambda x: F.floor(x / epsilon))
    cells = points.withColumns({"cell": cell, "row": F.lit(1)})
    rank = F.col("running_row") - 1
    ranked_df = with_running_totals(cells, [], ["cell", "id"], "row")
    return checkpoint(
        ranked_df.select(
            *points.columns,
            rank.alias("place"),
            F.floor(rank / block_size).alias("block"),
        )
    )


def _principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the top principal axes of the unit vectors as columns, zero-padded to ``GRID_AXES``."""
    moment_sums = (
        vectors.select("vector")
        .mapInArrow(partial(_compute_moments, width), "entry bigint, moment double")
        .groupBy("entry")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moments = np.zeros((width + 1, width + 1))
    moments.flat[moment_sums["entry"].to_numpy()] = moment_sums["moment"].to_numpy()
    vector_sum = moments[-1, :-1]
    _, eigenvectors = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(vector_sum, vector_sum) / max(moments[-1, -1], 1)
    )
    return np.pad(eigenvectors[:, ::-1], [(0, 0), (0, GRID_AXES)])[:, :GRID_AXES]


def _compute_moments(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the partition's Gram matrix. An appended column of ones adds the column sums and row count."""
    moments = np.zeros((width + 1, width + 1))
    for batch in batches:
        augmented = np.column_stack(
            [_normalize_vectors(batch["vector"], width)[:, :width], np.ones(len(batch))]
        )
        moments += augmented.T @ augmented
    nonzero_idx = np.flatnonzero(moments)
    yield pa.record_batch({"entry": nonzero_idx, "moment": moments.flat[nonzero_idx]})


def _project(
    axes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Project the unit vectors onto ``axes`` and add the result as ``point``.

    An extra leading coordinate keeps vectors of different dimensions more than any epsilon apart.
    """
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        projected = (
            _normalize_vectors(batch["vector"], len(axes))[:, : len(axes)] @ axes
        )
        points = np.column_stack([4.0 * dims, projected])
        offsets = np.arange(len(batch) + 1) * points.shape[1]
        yield batch.append_column("point", to_list_array(points.ravel(), offsets))


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """L2-normalize vectors into a zero-padded matrix. Scaling by a power of two first avoids overflow."""
    dims = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(dims), dims.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )
    return np.divide(matrix, np.linalg.norm(matrix, axis=1, keepdims=True), out=matrix)


def _make_tile_joiner(
    min_cosine: float, reach: float
) -> Callable[[pa.Table], pa.Table]:
    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("place")
        unit_vectors = _normalize_vectors(tile["vector"])
        points = pc.list_flatten(tile["point"]).to_numpy().reshape(len(tile), -1)
        blocks = tile["block"].to_numpy()
        left_block, right_block = (
            slice(*np.searchsorted(blocks, [block, block + 1]))
            for block in blocks[[0, -1]]
        )
        link_counter = LinkCounter(tile["id"].to_numpy(), tile["copies"].to_numpy())
        for left, right in _find_candidate_leaf_pairs(
            np.ascontiguousarray(points.T), left_block, right_block, reach
        ):
            matches = np.flatnonzero(
                unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            )
            left_idx, right_idx = np.divmod(
                matches, right.stop - right.start
            ) + np.array([[left.start], [right.start]])
            is_link = (left_idx < right_idx) & (
                points[left_idx, 0] == points[right_idx, 0]
            )
            link_counter.add(left_idx[is_link], right_idx[is_link])
        return link_counter.to_arrow()

    return join_tile


def _find_candidate_leaf_pairs(
    coordinates: np.ndarray, left: slice, right: slice, reach: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals, pruning distant pairs and yielding those small enough to multiply."""
    left_pts = coordinates[:, left]
    right_pts = coordinates[:, right]
    gaps = np.maximum(
        left_pts.min(axis=1) - right_pts.max(axis=1),
        right_pts.min(axis=1) - left_pts.max(axis=1),
    ).clip(0)
    if left.start >= right.stop or gaps @ gaps > reach:
        return
    if max(left_pts.shape[1], right_pts.shape[1]) <= LEAF_VECTORS:
        yield left, right
    elif left_pts.shape[1] >= right_pts.shape[1]:
        for half in _split_interval(left):
            yield from _find_candidate_leaf_pairs(coordinates, half, right, reach)
    else:
        for half in _split_interval(right):
            yield from _find_candidate_leaf_pairs(coordinates, left, half, reach)


def _split_interval(interval: slice) -> tuple[slice, slice]:
    midpoint = (interval.start + interval.stop) // 2
    return slice(interval.start, midpoint), slice(midpoint, interval.stop)
