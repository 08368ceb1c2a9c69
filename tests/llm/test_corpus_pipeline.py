"""End-to-end pipeline test on a synthetic corpus that exercises every stage."""

from collections import Counter

import pandas as pd

import corpus_pipeline
from tests.llm.brute_force import library_encoding
from tests.llm.corpora import replace_random_words, make_random_text


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = make_random_text(1, 200)
    passage = make_random_text(2, 60)
    expected_texts = {
        0: original,
        1: f"{make_random_text(3, 200)} ",
        2: make_random_text(4, 200),
        3: f" {make_random_text(5, 200)}\n",
    }
    texts = [
        original,
        f"{expected_texts[1]}{passage}",
        f"{passage}\n{expected_texts[2]}",
        expected_texts[3],
    ]
    texts += [
        original,
        replace_random_words(original, 1, 2),
        passage,
        "12345 678",
        None,
    ]
    sources = ["books", *["web"] * 8]
    documents_pdf = pd.DataFrame(
        {"doc_id": range(9), "text": texts, "lang": "en", "source": sources}
    )
    documents_pdf.to_parquet(tmp_path / "documents.parquet")

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {
        row.doc_id: library_encoding().decode(row.ids) for row in rows
    } == expected_texts
    copy_counts = Counter(row.doc_id for row in rows)
    assert (copy_counts[0], sorted(copy_counts[doc_id] for doc_id in (1, 2, 3))) == (
        2,
        [1, 1, 2],
    )
