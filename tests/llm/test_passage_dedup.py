"""Tests for passage deduplication, verified against a brute-force count of all sliding windows."""

import hashlib
import random
from itertools import compress

import pandas as pd
import pytest

from callsheet.llm.passage_dedup import remove_repeated_passages
from callsheet.llm.queries import substring_dedup
from tests.llm.brute_force import find_repeated_positions, words
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    make_random_text,
    make_repetitive_texts,
)


def expected(texts, window):
    sequences = [words(text) for text in texts]
    duplicate_masks = find_repeated_positions(sequences, window)
    return [
        (len(doc_words), is_duplicate.sum(), tuple(compress(doc_words, ~is_duplicate)))
        for doc_words, is_duplicate in zip(sequences, duplicate_masks, strict=True)
    ]


def assert_matches_brute_force(spark, texts, window, **kwargs):
    actual = collect_sorted_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), window, **kwargs)
    )
    assert [
        (row.n_words, row.n_removed, words(row.text)) for row in actual
    ] == expected(texts, window)


@pytest.mark.parametrize("shard_bytes", [2**22, 2**13])
def test_deduplicates_repetitive_and_edge_case_texts(spark, shard_bytes):
    assert_matches_brute_force(
        spark, make_repetitive_texts(), 35, shard_bytes=shard_bytes
    )


@pytest.mark.parametrize("window", [1, 9, 14])
def test_removes_random_repeats_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    sequences = (
        rng.choices(["a", "aa", f"w{n}"], [9, 9, 1], k=rng.randrange(40))
        for n in range(150)
    )
    texts = [" ".join(doc_words) for doc_words in sequences]
    assert_matches_brute_force(spark, texts, window, shard_bytes=1500)


def test_removes_passages_exceeding_single_automaton_capacity(spark):
    long_passage = make_random_text(1, 130_000)
    assert_matches_brute_force(
        spark, [f"first {long_passage}", f"{long_passage} last"], 35
    )


def test_applies_exact_window_size_and_preserves_remaining_whitespace(spark):
    at_threshold = make_random_text(1, 35)
    below_threshold = make_random_text(2, 34)
    texts = [
        f" A\t{at_threshold}\n\nB  C\n",
        at_threshold.replace(" ", "\n"),
        f"D {below_threshold} E",
        f"F {below_threshold} G",
    ]
    actual = collect_sorted_by_id(
        remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert [row.text for row in actual] == [" A\tB  C\n", "", *texts[2:]]


def test_query_hashes_retained_words(spark, sample):
    texts = pd.read_parquet(f"{sample}/documents.parquet").sort_values("doc_id").text
    assert [
        row[1:] for row in collect_sorted_by_id(substring_dedup(spark, sample))
    ] == [
        (
            n_words,
            n_removed,
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for n_words, n_removed, retained_words in expected(texts, 35)
    ]
