"""Tests for source mixing, verified against a reference that iteratively redistributes excess budget."""

import random
from collections import Counter
from itertools import cycle

import pytest

from callsheet.llm.mixing import MixConfig, mix_documents, plan_mix
from callsheet.llm.queries import MIX_CONFIG, source_mix
from callsheet.sources.tables import inline_table
from tests.comparing import to_sorted_rows
from tests.llm.corpora import DOCUMENT_SCHEMA

MEASURED_SCHEMA = "doc_id bigint, source string, size bigint, quality double"


def compute_expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((3, 1, 2)),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * source_sizes[source]
                for source in uncapped_weights
                if targets[source] > 2 * source_sizes[source]
            }
        ):
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_near_targets(rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        size = row.size or 0
        source_sizes[row.source] += size
        sampled_sizes[row.source] += size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], size)
    targets = compute_expected_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )
        epochs = row.target // row.source_size if row.size else 0
        assert epochs <= row.copies <= min(epochs + 1, 2)


def test_handles_skew_capped_sources_and_edge_case_rows(spark):
    rng = random.Random(0)
    source_names = ["hot", "B", "a", "é", "￿", "😀", "", None]
    sources = rng.choices(source_names, [60, 12, 9, 1, 6, 14, 2, 5], k=1500)
    quality_scores = [1.0, 0.5, 0.0, -1.0, None, float("nan")]
    rows = [
        (doc_id, source, rng.randrange(200), rng.choice(quality_scores))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, "hot", 5, 1.0), (2000, "void", 0, 1.0), (2001, "void", None, 1.0)]
    rows += [(2002, "a", 7, float("inf"))]
    measured_df = inline_table(spark, rows, MEASURED_SCHEMA)
    plan_rows = plan_mix(measured_df, MIX_CONFIG).collect()
    assert_near_targets(plan_rows)
    repartitioned_plan_rows = plan_mix(measured_df.repartition(5), MIX_CONFIG).collect()
    assert {row.doc_id: row.copies for row in repartitioned_plan_rows} == {
        row.doc_id: row.copies for row in plan_rows
    }


def test_samples_documents_in_proportion_to_quality(spark):
    rows = [
        (doc_id, f"source {doc_id // 2}", 10, 3.0 if doc_id % 2 else 1.0)
        for doc_id in range(4000)
    ]
    plan_df = plan_mix(
        inline_table(spark, rows, MEASURED_SCHEMA), MixConfig(budget=0.5)
    )
    counts_by_quality = Counter(
        row.quality for row in plan_df.filter("copies = 1").collect()
    )
    assert counts_by_quality.total() == 2000
    assert counts_by_quality[3.0] / 2000 == pytest.approx(0.75, abs=0.03)


def test_upsampling_duplicates_entire_rows(spark):
    small_source = [(0, "a b", "en", "a")]
    large_source = [(doc_id, "c\td", None, "b") for doc_id in range(1, 6)]
    documents_df = inline_table(
        spark, [*small_source, *large_source, (9, None, "en", "a")], DOCUMENT_SCHEMA
    )
    row_counts = Counter(to_sorted_rows(mix_documents(documents_df, MIX_CONFIG)))
    assert set(row_counts) == {*small_source, *large_source}
    assert [
        row_counts[small_source[0]],
        *sorted(row_counts[row] for row in large_source),
    ] == [2, 1, 1, 1, 2, 2]


def test_query_meets_source_targets_on_sample(spark, sample):
    rows = source_mix(spark, sample).collect()
    assert_near_targets(rows)
    assert all(row.taken == row.size * row.copies for row in rows)
