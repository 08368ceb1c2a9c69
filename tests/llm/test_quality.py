"""Tests for quality rules, verified against reference SQL, a directly computed distance and held-out labels."""

import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest

from callsheet.llm.inputs import read_documents
from callsheet.llm.quality import evaluate_quality, build_language_profiles
from callsheet.llm.queries import quality_rules
from callsheet.llm.sql import BASE_QUALITY_COUNTS
from callsheet.sources.tables import inline_table
from tests.comparing import assert_same_rows
from tests.llm.brute_force import words
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_random_text,
)


@pytest.fixture(scope="module")
def references(spark, sample):
    return build_language_profiles(read_documents(spark, sample)).checkpoint()


@pytest.fixture(scope="module")
def labelled(sample):
    return pd.read_parquet(f"{sample}/documents.parquet").merge(
        pd.read_parquet(f"{sample}/labels.parquet")
    )


@pytest.fixture(scope="module")
def clean_text(labelled):
    return labelled.query("quality == 1 and lang == 'en' and n_chars > 3000").text.iloc[
        0
    ]


def test_base_counts_match_reference_sql(spark, small_sample, tmp_path):
    at_threshold = "a b c d e " * 2 + make_random_text(1, 40)
    duplicate_lines = "a\na\n \n \n\n\na \na\r\nb\na"
    edge_cases = [
        *EDGE_CASE_TEXTS,
        at_threshold,
        at_threshold.rsplit(" ", 1)[0],
        duplicate_lines,
        "a " * 5,
        "a " * 6,
        "#*$%&|<>!" * 3,
    ]
    edge_cases += [
        make_random_text(2, 9),
        make_random_text(2, 10),
        f"{make_random_text(3, 200_000)} {make_random_text(3, 7)}",
    ]
    documents_pdf = pd.read_parquet(f"{small_sample}/documents.parquet")
    documents_pdf = pd.concat(
        [
            documents_pdf,
            pd.DataFrame(
                {"doc_id": -1 - np.arange(len(edge_cases)), "text": edge_cases}
            ),
        ]
    )
    documents_pdf.to_parquet(tmp_path / "documents.parquet", index=False)
    with duckdb.connect() as connection:
        connection.read_parquet(str(tmp_path / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(BASE_QUALITY_COUNTS)
        assert_same_rows(
            quality_rules(spark, str(tmp_path)).select(expected.columns),
            expected.fetchall(),
        )


def test_word_distance_is_jensen_shannon_corrected_for_sampling_noise(
    spark, references, clean_text
):
    text = clean_text.replace(" the ", " ").replace(" of ", " ")
    profile = references.where("lang = 'en'").first()
    word_counts = Counter(words(text))
    common_word_counts = [word_counts[word] for word in profile.common_words]
    histograms = [
        *common_word_counts,
        word_counts.total() - sum(common_word_counts),
    ], profile.word_counts
    p, q = (np.array(counts) / sum(counts) for counts in histograms)
    divergence = sum(
        (probs[probs > 0] @ np.log2((2 * probs / (p + q))[probs > 0])) / 2
        for probs in (p, q)
    )
    sampling_noise = (
        len(common_word_counts) + 3 * math.sqrt(2 * len(common_word_counts))
    ) / (8 * math.log(2) * word_counts.total())
    actual = evaluate_quality(
        inline_table(spark, [(1, text, "en", None)], DOCUMENT_SCHEMA), references
    ).first()
    assert actual.word_distance == pytest.approx(math.sqrt(divergence - sampling_noise))


def test_rejects_low_quality_text_unless_too_short_to_classify(
    spark, references, clean_text
):
    keywords = " ".join(word for word in words(clean_text) if len(word) > 4)
    cases = [
        (clean_text, "en", True),
        (clean_text, None, True),
        (clean_text, "unseen", True),
        (clean_text.upper(), "en", False),
        (clean_text.replace(" ", " | "), "en", False),
        (keywords, "en", False),
        (" ".join(keywords.split()[:20]), "en", True),
        ("A B C D E F G H I J", "en", True),
        (None, "en", False),
    ]
    rows = [(doc_id, text, lang, None) for doc_id, (text, lang, _) in enumerate(cases)]
    actual = collect_sorted_by_id(
        evaluate_quality(inline_table(spark, rows, DOCUMENT_SCHEMA), references)
    )
    assert [row.kept for row in actual] == [should_keep for *_, should_keep in cases]


def test_quality_filter_agrees_with_labels(spark, sample, references, labelled):
    quality_df = evaluate_quality(read_documents(spark, sample), references).select(
        "doc_id", "base_failed", "kept"
    )
    joined_pdf = quality_df.toPandas().merge(labelled)
    assert not joined_pdf.kept[joined_pdf.base_failed].any()
    pass_rate_by_label = (
        joined_pdf[~joined_pdf.base_failed].groupby("quality").kept.mean()
    )
    assert pass_rate_by_label[1] > 0.99
    assert pass_rate_by_label[0] < 0.1
