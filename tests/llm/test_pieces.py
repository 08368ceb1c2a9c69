"""Tests for the vectorized pre-tokenizer, verified against the tokenizer libraries' regular expressions."""

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from callsheet.llm.byte_level import ByteLevelVocabulary
from callsheet.llm.inputs import resolve_vocabulary_path
from callsheet.llm.pieces import PieceCache
from callsheet.llm.queries import TOKENIZER_FILE
from callsheet.llm.texts import Texts
from tests.llm.brute_force import reference_token_ids
from tests.llm.corpora import edge_case_text_strategy


@pytest.fixture(scope="module")
def vocabulary():
    return ByteLevelVocabulary(resolve_vocabulary_path(TOKENIZER_FILE).read_bytes())


@settings(deadline=None, max_examples=300)
@given(
    texts=strategies.lists(
        edge_case_text_strategy | strategies.text(max_size=8), min_size=1, max_size=6
    )
)
def test_piecewise_encoding_matches_full_text_encoding(vocabulary, texts):
    pieces = vocabulary.splitter.split(Texts.of(pa.array(texts)))
    ids, piece_offsets = PieceCache(vocabulary.encode_pieces).look_up(pieces.content)
    text_offsets = piece_offsets[pieces.first]
    assert [
        ids[start:end].tolist()
        for start, end in zip(text_offsets, text_offsets[1:], strict=False)
    ] == [reference_token_ids(text) for text in texts]


def test_full_cache_evicts_newer_half_and_returns_correct_ids(monkeypatch):
    monkeypatch.setattr("callsheet.llm.pieces.MAX_REMEMBERED_PIECES", 2)
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces)
        or [piece + bytes(3) for piece in pieces]
    )
    for _ in range(2):
        ids, _ = cache.look_up(Texts.of(pa.array([b"a", b"b", b"a", b"c"])))
        assert ids.tolist() == list(b"abac")
    assert cache_misses == [b"a", b"b", b"c", b"b", b"c"]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelVocabulary(resolve_vocabulary_path("word_bpe_49k.json").read_bytes())
