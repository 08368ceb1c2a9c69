"""Tests for the Jaccard similarity join, verified against a brute-force all-pairs comparison."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from callsheet.llm import jaccard_join as join_module
from callsheet.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from callsheet.llm.lsh_forest import LshForest
from callsheet.llm.queries import jaccard_join
from callsheet.llm.texts import Texts
from callsheet.sources.tables import inline_table
from tests.comparing import assert_same_rows
from tests.llm.brute_force import classes, find_similar_pairs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_random_text,
)


def assert_matches_brute_force(actual_df, texts_by_id, threshold=0.8):
    expected = classes(texts_by_id, find_similar_pairs(texts_by_id, threshold))
    assert_same_rows(
        actual_df, [(doc_id, *values) for doc_id, values in expected.items()]
    )


def make_pairs_at_threshold(num_pairs):
    """Generate text pairs with Jaccard similarity 0.8: a 50-shingle text followed by its 40-shingle prefix."""
    return [
        " ".join(make_random_text(seed, 54).split()[:num_words])
        for seed in range(num_pairs)
        for num_words in (54, 44)
    ]


@pytest.mark.parametrize("tile_documents", [256, 8])
def test_clusters_duplicates_transitive_matches_and_edge_cases(spark, tile_documents):
    original = make_random_text(1001, 150)
    chain_words = make_random_text(1002, 400).split()
    texts = [
        *[original] * 5,
        original.replace(" ", "\n"),
        *(replace_random_words(original, seed, 1 + seed % 4) for seed in range(40)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)),
        *make_pairs_at_threshold(20),
        *(
            replace_random_words(make_random_text(1003, 30_000), seed, 50)
            for seed in range(2)
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    actual_df = jaccard_classes(
        make_documents_df(spark, texts), tile_documents=tile_documents
    )
    assert_matches_brute_force(actual_df, dict(enumerate(texts)))


def test_minhash_collision_rate_matches_jaccard_similarity():
    forest = LshForest()
    signatures = forest.labels(
        forest.shingle_sets(Texts.of(pa.array(make_pairs_at_threshold(500))))
    )
    prefix_match_rates = np.logical_and.accumulate(
        signatures[::2] == signatures[1::2], axis=2
    ).mean(axis=(0, 1))
    assert prefix_match_rates == pytest.approx(0.8 ** np.arange(1, 9), abs=0.015)


def test_shortens_prefixes_until_measured_recall_meets_target(spark, monkeypatch):
    measure_recall = join_module._measured_recall
    recalls = []

    def record_recall(counts):
        recalls.append(measure_recall(counts))
        return recalls[-1]

    monkeypatch.setattr(join_module, "_measured_recall", record_recall)
    monkeypatch.setattr(LshForest, "prefix_lengths", lambda _: [8, 2, 1])
    texts = make_pairs_at_threshold(150)
    actual_df = jaccard_classes(
        make_documents_df(spark, texts), LshForest(trees=10, recall=0.99)
    )
    assert len(recalls) == 2
    assert recalls[0] == pytest.approx(1 - (1 - 0.8**8) ** 10, abs=0.1)
    assert_matches_brute_force(actual_df, dict(enumerate(texts)))


def test_lower_threshold_or_higher_recall_starts_with_shorter_prefixes():
    forests = LshForest(recall=0.99), LshForest(), LshForest(threshold=0.6)
    assert [forest.prefix_lengths()[0] for forest in forests] == [8, 6, 2]
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(trees=2)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = make_random_text(1, 200)
    other_text = make_random_text(2, 200)
    expected = [
        (1, text),
        (4, other_text),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
    ]
    rows = [*expected, (1, text), (2, text), (3, replace_random_words(text, 1, 1))]
    assert_same_rows(
        drop_near_duplicates(inline_table(spark, rows, "doc_id bigint, text string")),
        expected,
    )


def test_query_matches_brute_force_on_sample(spark, sample):
    documents_pdf = pd.read_parquet(f"{sample}/documents.parquet")
    assert_matches_brute_force(
        jaccard_join(spark, sample), documents_pdf.set_index("doc_id").text.to_dict()
    )
