"""Tests for the grid order join, verified against a full cosine similarity matrix."""

import math

import numpy as np
import pandas as pd
import pytest

from callsheet.llm.embedding_dedup import (
    GRID_AXES,
    MAX_BLOCK_BYTES,
    choose_block_size,
    cluster_embeddings,
    find_candidate_block_pairs,
)
from callsheet.llm.queries import embedding_near_dedup
from callsheet.sources.tables import inline_table
from tests.comparing import assert_same_rows
from tests.llm.brute_force import classes

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def expected(vectors, min_cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(
        np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
    ).tolist()
    return [
        (vec_id, count, min_id, vec_id == min_id)
        for vec_id, (min_id, count) in classes(range(len(unit_vectors)), edges).items()
    ]


@pytest.mark.parametrize(
    ("width", "min_cosine", "block_vectors"), [(24, 0.9, 4096), (3, 0.995, 60)]
)
def test_clusters_duplicates_and_transitive_matches(
    spark, width, min_cosine, block_vectors
):
    rng = np.random.default_rng(width)
    base_vectors = rng.normal(size=(800, width))
    near_duplicates = base_vectors[rng.integers(0, 12, 400)] + rng.normal(
        scale=0.3, size=(400, width)
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                base_vectors[[0] * 200],
                7 * base_vectors[:20],
            ]
        )
    )
    embeddings_df = inline_table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    assert_same_rows(
        cluster_embeddings(embeddings_df, min_cosine, block_vectors),
        expected(vectors, min_cosine),
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    angles = math.acos(0.9) + np.linspace(-2e-7, 2e-7, 41)
    vectors = np.vstack(
        [[1, 0], np.column_stack([np.cos(angles), np.sin(angles)])]
    ).astype(np.float32)
    rows = [
        *enumerate(vectors.tolist()),
        (100, [1.0, math.inf]),
        (101, [1.0, math.nan]),
        (102, [1.0, None]),
    ]
    actual_df = cluster_embeddings(
        inline_table(spark, rows, "vec_id bigint, embedding array<float>")
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (100, 101, 102)]
    assert_same_rows(actual_df, expected(vectors.astype(float), 0.9) + singletons)


def test_block_size_scales_with_input_up_to_memory_limit():
    assert choose_block_size(200_000, width=64, cores=8) == 2 * choose_block_size(
        100_000, width=64, cores=8
    )
    for width in (64, 4096, 100_000):
        assert (
            MAX_BLOCK_BYTES / 2
            < 8 * width * choose_block_size(10**10, width, cores=8)
            <= MAX_BLOCK_BYTES
        )
    assert choose_block_size(10, width=MAX_BLOCK_BYTES, cores=8) == 1


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        *[
            (1, [1.0, 0.0]),
            (1, [1.0, 0.0]),
            (2, [1e300, 1e299]),
            (3, [1e-320, 0.0]),
            (None, [1.0, 0.0]),
        ],
        *[(4, [1.0, 0.0, 0.0, 0.0]), (5, [9.0, 3.0, 3.0, 1.0]), (6, [-1.0, 0.0])],
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (6, *range(100, 114))]
    clustered = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    assert_same_rows(
        cluster_embeddings(inline_table(spark, rows, EMBEDDING_SCHEMA)),
        singletons + clustered,
    )


@pytest.mark.parametrize("rows", [[], [(7, None, "x", "y")]])
def test_handles_no_valid_vectors_and_column_name_collisions(spark, rows):
    actual_df = cluster_embeddings(
        inline_table(spark, rows, f"{EMBEDDING_SCHEMA}, id string, vector string")
    )
    assert_same_rows(actual_df, [(7, 0, 7, True)] * len(rows))


def test_prunes_distant_block_pairs(spark):
    collinear_points = [
        (block, [block + offset] + [0.0] * GRID_AXES)
        for block in range(300)
        for offset in (0.0, 0.8)
    ]
    actual_df = find_candidate_block_pairs(
        inline_table(spark, collinear_points, "block bigint, point array<double>"),
        reach=0.25,
    )
    assert_same_rows(
        actual_df,
        [
            (left, right)
            for left in range(300)
            for right in (left, left + 1)
            if right < 300
        ],
    )


def test_query_matches_brute_force_on_sample(spark, sample):
    vectors = (
        pd.read_parquet(f"{sample}/embeddings.parquet").sort_values("vec_id").embedding
    )
    assert_same_rows(
        embedding_near_dedup(spark, sample),
        expected(np.stack(vectors).astype(float), 0.9),
    )
