"""Test the generic operators against brute-force Python implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from callsheet.operators.aggregates import (
    latest_per_key,
    merge_score_measures,
    score_stats,
)
from callsheet.operators.checks import (
    CheckFailed,
    check_counts_match,
    check_columns,
    check_count_exceeds,
    enforce,
)
from callsheet.operators.components import connected_components
from callsheet.operators.distribution import cumulative_counts, interpolated_percentile
from callsheet.operators.ordered import with_previous, with_running_totals
from callsheet.operators.sampling import sample_per_group
from callsheet.operators.sieve import apply_bloom_filter
from callsheet.operators.typos import CHUNK_CHARS, pairs_one_edit_apart
from callsheet.sources.tables import inline_table
from tests.comparing import assert_same_rows, to_sorted_rows


@pytest.fixture
def skewed_rows():
    """Return (key, position, amount) rows with one hot key and long runs of null amounts."""
    rng = random.Random(0)
    keys = rng.choices(["hot", "a", "z", None], weights=[20, 1, 1, 6], k=400)
    return [
        (key, pos, None if 40 <= pos <= 350 else rng.randrange(9))
        for pos, key in enumerate(keys)
    ]


def test_running_totals_carry_across_partitions(spark, skewed_rows):
    rows = [(key, pos, amount or 0) for key, pos, amount in skewed_rows]
    expected = [
        (
            *row,
            sum(amount for key, pos, amount in rows if key == row[0] and pos <= row[1]),
            sum(amount for key, _, amount in rows if key == row[0]),
        )
        for row in rows
    ]
    df = inline_table(spark, rows, "key string, place int, amount int")
    assert_same_rows(with_running_totals(df, ["key"], ["place"], "amount"), expected)


def test_previous_values_carry_across_all_null_partitions(spark, skewed_rows):
    last_non_null, expected = {}, []
    for key, pos, amount in skewed_rows:
        expected.append((key, pos, amount, last_non_null.get(key)))
        if amount is not None:
            last_non_null[key] = amount
    df = inline_table(spark, skewed_rows, "key string, place int, amount int")
    assert_same_rows(
        with_previous(df, ["key"], ["place"], F.col("amount"), "previous"), expected
    )


def test_latest_per_key_preserves_nulls(spark):
    df = inline_table(
        spark,
        [(1, 1, "old"), (1, 2, None), (None, 1, "x")],
        "key int, at int, value string",
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["at"]), [(1, 2, None), (None, 1, "x")]
    )


def test_merged_means_are_weighted_by_non_null_score_count(spark):
    scores = [("a", 1.0), *[("a", None)] * 8, ("b", 3.0), ("b", 5.0), ("c", None)]
    stats_df = score_stats(
        inline_table(spark, scores, "key string, popularity double"), "key"
    )
    assert_same_rows(stats_df.agg(*merge_score_measures()), [(12, 3.0, 3)])
    assert_same_rows(
        stats_df.filter("key = 'c'").agg(*merge_score_measures()), [(1, 0.0, 0)]
    )


def test_percentiles_match_numpy(spark):
    values = np.random.default_rng(0).lognormal(size=500).round(1).tolist()
    fractions = [0.0, 0.25, 0.333, 0.99, 1.0]
    df = inline_table(
        spark, [(1, value) for value in [*values, None]], "key int, value double"
    )
    counts_df = cumulative_counts(df, ["key"], "value")
    actual = counts_df.agg(
        *(interpolated_percentile("value", fraction) for fraction in fractions)
    ).first()
    assert list(actual) == pytest.approx(np.quantile(values, fractions))


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = list(range(300))
    random.Random(0).shuffle(chain)
    star = list(range(1000, 1200))
    cycle = [2000, 2001, 2002]
    edges = [
        *itertools.pairwise(chain),
        *((node, 1100) for node in star),
        *itertools.permutations(cycle, 2),
    ]
    edges += [(3000, 3000), (3001, None), (None, None)]

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        inline_table(spark, edges, "a int, b int")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        star,
        cycle,
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def test_all_pairs_one_edit_apart_are_found_once(spark):
    texts = {
        "".join(letters)
        for size in range(5)
        for letters in itertools.product("ab😀", repeat=size)
    }
    for size in (
        CHUNK_CHARS - 1,
        CHUNK_CHARS,
        CHUNK_CHARS + 1,
        2 * CHUNK_CHARS,
        2 * CHUNK_CHARS + 1,
    ):
        texts |= {
            "x" * size,
            *(
                "x" * pos + "y" + "x" * (size - pos - 1)
                for pos in (0, CHUNK_CHARS - 2, size - 1)
            ),
        }
    rows = [("all", text) for text in texts] + [
        (None, "a"),
        (None, "b"),
        ("alone", "a"),
    ]
    expected = [
        (left_group, left, right)
        for (left_group, left), (right_group, right) in itertools.permutations(rows, 2)
        if left_group == right_group and left < right and is_one_edit_apart(left, right)
    ]
    pairs_df = pairs_one_edit_apart(
        inline_table(spark, rows, "kind string, text string"), "text", ["kind"]
    )
    assert_same_rows(
        pairs_df.select("a.kind", "a.text", F.col("b.text").alias("other")), expected
    )


def test_duplicate_values_are_sampled_in_proportion_to_frequency(spark):
    num_groups = 1500
    rows = [
        (group, value) for group in range(num_groups) for value in [*"aaaaaabbb", None]
    ]
    indexed_df = inline_table(
        spark, [(n, *row) for n, row in enumerate(rows)], "n int, key int, value string"
    )
    sample = to_sorted_rows(
        sample_per_group(indexed_df, ["key"], 4, seed=7, place=F.col("n")).select(
            "key", "value"
        )
    )

    assert Counter(group for group, _ in sample) == dict.fromkeys(range(num_groups), 4)
    assert Counter(sample) <= Counter(rows)
    proportions = {
        value: count / len(sample)
        for value, count in Counter(value for _, value in sample).items()
    }
    assert proportions == pytest.approx({"a": 0.6, "b": 0.3, None: 0.1}, abs=0.02)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000).withColumn("key", F.lit(0))
    sample = to_sorted_rows(
        sample_per_group(df, ["key"], 10, seed=1, place=F.col("id"))
    )
    assert sample == to_sorted_rows(
        sample_per_group(df.repartition(7), ["key"], 10, seed=1, place=F.col("id"))
    )
    assert sample != to_sorted_rows(
        sample_per_group(df, ["key"], 10, seed=2, place=F.col("id"))
    )


@pytest.mark.parametrize(
    ("count", "max_bytes", "most_kept"),
    [(0, 2**20, 0), (2000, 2**20, 2400), (2000, 1, 20_000)],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, count, max_bytes, most_kept
):
    df = spark.range(20_000)
    keys_df = spark.range(0, 7 * count, 7)
    retained_ids = [
        row.id
        for row in apply_bloom_filter(df, keys_df, "id", count, max_bytes).collect()
    ]
    assert set(retained_ids) >= set(range(0, 7 * count, 7))
    assert len(set(retained_ids)) == len(retained_ids) <= most_kept


def test_null_counts_fail_count_checks(spark):
    counts_df = inline_table(
        spark, [(5, 5), (6, 5), (None, None)], "one int, other int"
    )
    assert [
        row.passed for row in check_count_exceeds(counts_df, "one", 5).collect()
    ] == [False, True, False]
    assert [
        row.passed for row in check_counts_match(counts_df, "one", "other").collect()
    ] == [True, False, False]


def test_enforce_raises_with_observed_values_if_any_row_fails(spark):
    headers_df = inline_table(
        spark, [(["c", "b", "a", "extra"],), (["A", "b"],)], "names array<string>"
    )
    with pytest.raises(CheckFailed, match="missing_columns='a, c'") as exc_info:
        enforce(check_columns(headers_df, ["c", "a", "b"]), "bad_header", day="Monday")
    assert exc_info.value.status == "bad_header"
    assert exc_info.value.observed["day"] == "Monday"
