"""Tests for recursive-query BPE encoding: parity with tiktoken and lossless round trips."""

import hashlib

import pandas as pd
import pytest

from callsheet.llm.bpe import decode_documents, encode_documents
from callsheet.llm.inputs import resolve_vocabulary_path
from callsheet.llm.queries import RANKS_FILE, bpe_round_trip
from callsheet.sources.tables import inline_table
from tests.llm.brute_force import library_encoding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_fragment_text,
    make_random_text,
)

LONG_WORDS = [
    *(
        prefix + unit * n
        for prefix in ("", " ")
        for unit in ("a", "ab", "-", "漢")
        for n in (97, 5001)
    ),
    *("=" * 300, " " * 1000, "\n" * 1001, make_random_text(2, 3000).replace(" ", "")),
    "。".join(
        make_random_text(seed, 9, "漢字文語中国人大").replace(" ", "")
        for seed in range(500)
    ),
]


@pytest.mark.parametrize("ranks", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_WORDS,
        make_random_text(1, 20_000),
        *(make_fragment_text(seed, 40) for seed in range(300)),
    ]
    documents_df = make_documents_df(spark, texts).coalesce(2)
    reference_encoding = library_encoding(ranks)
    actual = collect_sorted_by_id(
        encode_documents(documents_df, resolve_vocabulary_path(ranks), verify=True)
    )
    assert [row.ids for row in actual] == [
        reference_encoding.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in actual] == [(text or "").encode() for text in texts]


def test_decode_handles_valid_truncated_and_invalid_ids(spark):
    hello_ids = library_encoding().encode_ordinary("Hello, 世界")
    id_lists = [hello_ids, hello_ids[:-1], [], None, [*hello_ids, 999_999], [None]]
    encoded_df = inline_table(
        spark, enumerate(id_lists), "doc_id bigint, ids array<int>"
    ).coalesce(1)
    assert [
        row.decoded
        for row in collect_sorted_by_id(
            decode_documents(encoded_df, resolve_vocabulary_path(RANKS_FILE))
        )
    ] == [
        *("Hello, 世界".encode(), library_encoding().decode_bytes(hello_ids[:-1])),
        *(b"", b"", None, None),
    ]


def test_query_hashes_token_ids_and_decoded_bytes(spark, small_sample):
    texts = (
        pd.read_parquet(f"{small_sample}/documents.parquet").sort_values("doc_id").text
    )
    for row, text in zip(
        collect_sorted_by_id(bpe_round_trip(spark, small_sample)), texts, strict=True
    ):
        ids = library_encoding().encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        assert row[1:] == (len(ids), *digests)
