"""Tests for language identification on held-out documents and synthetic languages."""

import math
import zlib
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest

from callsheet.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from callsheet.llm.queries import language_id
from callsheet.sources.tables import inline_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    make_random_text,
)

ALPHABETS = {"north": "abcdefgh", "south": "efghijkl", "east": "αβγδεζηθ"}


def train_model_on_texts(spark, labelled):
    rows = [(doc_id, text, lang, None) for doc_id, (text, lang) in enumerate(labelled)]
    return train_language_model(inline_table(spark, rows, DOCUMENT_SCHEMA))


@pytest.fixture(scope="module")
def labelled():
    examples = [
        (make_random_text(seed, 100, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(5)
    ]
    return [
        *examples,
        examples[0],
        (None, "west"),
        (make_random_text(9, 100, "xyz"), None),
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return train_model_on_texts(spark, labelled)


def test_scores_match_reference_naive_bayes(labelled, model):
    def hash_to_buckets(text):
        return model.hasher.sparse_rows(pa.array([text]))[0].tolist()

    joint_scores = {}
    for lang in ALPHABETS:
        texts = [text for text, label in labelled if label == lang]
        counts = Counter(bucket for text in texts for bucket in hash_to_buckets(text))
        likelihoods = [
            (counts[bucket] + 0.1) / (counts.total() + 0.1 * 2**16)
            for bucket in hash_to_buckets("fe eh")
        ]
        joint_scores[lang] = (len(texts) * math.prod(likelihoods)) ** (1 / 6)
    best_lang = max(joint_scores, key=joint_scores.get)
    languages, scores = model.predict(pa.array(["αβ", "FE EH", "abc"]))
    assert (languages[1], scores[1]) == (
        best_lang,
        pytest.approx(joint_scores[best_lang] / sum(joint_scores.values())),
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mostly_south = f"{make_random_text(1, 20_000, ALPHABETS['north'])} {make_random_text(2, 60_000, ALPHABETS['south'])}"
    documents_df = make_documents_df(
        spark, [None, "", " \n", "12 + ½ 😀", mostly_south, "ΑΒΓ δεζ"]
    )
    actual = collect_sorted_by_id(identify_languages(documents_df, model))
    assert [row.lang_pred for row in actual] == [*["und"] * 4, "south", "east"]
    assert [round(row.score) for row in actual] == [0, 0, 0, 0, 1, 1]
    assert (
        collect_sorted_by_id(filter_by_language_score(documents_df, model))
        == collect_sorted_by_id(documents_df)[4:]
    )


def test_ties_break_alphabetically_and_fail_score_filter(spark):
    tied_model = train_model_on_texts(spark, [("same", lang) for lang in "cab"])
    documents_df = make_documents_df(spark, ["same"])
    assert identify_languages(documents_df, tied_model).first()[-2:] == (
        "a",
        pytest.approx(1 / 3),
    )
    assert filter_by_language_score(documents_df, tied_model).isEmpty()


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = train_model_on_texts(spark, [("text", None)])
    documents_df = make_documents_df(spark, ["text", "123"])
    assert [
        row.lang_pred for row in identify_languages(documents_df, empty_model).collect()
    ] == ["und", "und"]
    assert [
        row.text
        for row in filter_by_language_score(documents_df, empty_model).collect()
    ] == ["text"]


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    documents_pdf = pd.read_parquet(f"{sample}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )
    is_held_out = documents_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    documents_pdf.assign(
        lang=documents_pdf.lang.mask(is_held_out, "leaked")
    ).to_parquet(tmp_path / "documents.parquet")
    predictions_pdf = (
        language_id(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert predictions_pdf.held_out.equals(is_held_out)
    assert "leaked" not in set(predictions_pdf.lang_pred)
    assert (predictions_pdf.lang_pred == documents_pdf.lang)[is_held_out].mean() > 0.99
    assert predictions_pdf.score.between(0, 1).all()
