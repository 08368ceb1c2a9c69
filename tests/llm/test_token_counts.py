"""Tests for prefix token counts, verified by encoding each prefix independently."""

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from callsheet.llm.inputs import resolve_vocabulary_path
from callsheet.llm.queries import TOKENIZER_FILE, token_counts
from callsheet.llm.texts import Texts
from callsheet.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    truncate_to_budget,
    with_prefix_counts,
)
from tests.llm.brute_force import reference_token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_random_text,
    edge_case_text_strategy,
)


def count_prefix_tokens(text):
    return [
        len(reference_token_ids(text[:end])) for end in range(1, len(text or "") + 1)
    ]


def max_prefix_length_within_budget(text, budget):
    return max(
        (
            end
            for end, count in enumerate(count_prefix_tokens(text), 1)
            if count <= budget
        ),
        default=0,
    )


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(resolve_vocabulary_path(TOKENIZER_FILE).read_bytes())


@settings(deadline=None, max_examples=300)
@given(
    texts=strategies.lists(
        edge_case_text_strategy | strategies.text("ae=-. ", max_size=40),
        min_size=1,
        max_size=4,
    )
)
def test_prefix_counts_match_reference_tokenizer(counter, texts):
    counts, offsets = counter.count(Texts.of(pa.array(texts)))
    assert [
        counts[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ] == [count_prefix_tokens(text) for text in texts]


def test_truncates_to_token_budget_using_prefix_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Internationalization is uncharacteristically long",
        make_random_text(1, 30),
    ]
    documents_df = make_documents_df(spark, texts)
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE)
    expected_lengths = [max_prefix_length_within_budget(text, 3) for text in texts]

    assert [
        row.fitting_chars
        for row in collect_sorted_by_id(count_tokens(documents_df, tokenizer_path, 3))
    ] == expected_lengths
    actual = collect_sorted_by_id(
        with_prefix_counts(documents_df, tokenizer_path).withColumn(
            "cut", truncate_to_budget(3)
        )
    )
    assert [row.prefix_tokens for row in actual] == [
        count_prefix_tokens(text) for text in texts
    ]
    assert [row.cut for row in actual] == [
        text and text[:length]
        for text, length in zip(texts, expected_lengths, strict=True)
    ]


def test_handles_long_texts_long_words_and_token_limit_boundary(spark):
    long_words = "a" * 50_001, make_random_text(2, 8000).replace(" ", "")
    texts = [
        " a" * 512,
        " a" * 513,
        make_random_text(1, 30_000),
        *long_words,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_sorted_by_id(
        count_tokens(
            make_documents_df(spark, texts),
            resolve_vocabulary_path(TOKENIZER_FILE),
            512,
        )
    )
    assert [(row.n_bytes, row.n_tokens, row.over_limit) for row in actual] == [
        (
            len((text or "").encode()),
            count := len(reference_token_ids(text)),
            count > 512,
        )
        for text in texts
    ]


def test_query_matches_reference_tokenizer_on_sample(spark, small_sample):
    texts = (
        pd.read_parquet(f"{small_sample}/documents.parquet").sort_values("doc_id").text
    )
    actual = collect_sorted_by_id(token_counts(spark, small_sample))
    assert [row.n_tokens for row in actual] == [
        len(reference_token_ids(text)) for text in texts
    ]
