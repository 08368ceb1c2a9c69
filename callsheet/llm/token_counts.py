"""Exact token counts of every prefix of a text, by dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is unchanged when
re-encoded (Berglund and van der Merwe, 2023). So among the tokens that end a prefix, exactly one can
follow the last token of the prefix before it, and the count is one more than that prefix's. These
counts support truncation and token budget queries without re-encoding the text.
"""

from array import array
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.llm.arrays import to_list_array, lengths_to_offsets
from callsheet.llm.byte_level import ByteLevelVocabulary
from callsheet.llm.inputs import broadcast_vocabulary
from callsheet.llm.pieces import PieceCache, Pieces
from callsheet.llm.texts import Texts, with_text_results

MAX_CACHED_PAIRS = 2**18


def count_tokens(
    documents: DataFrame, tokenizer: Path | str, max_tokens: int
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars`` to every row, without a shuffle.

    ``fitting_chars`` is the length of the longest prefix that encodes to at most ``max_tokens`` tokens.
    Special tokens in the text count as one token each, and none are added. Null text is treated as
    empty. Duplicate rows get identical results, and runtime is linear in the text length.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer)

    def make_worker():
        counter = PrefixCounter(vocabulary.value)
        return lambda texts: _summarise_token_counts(
            counter, Texts.of(texts), max_tokens
        )

    result_schema = (
        "n_bytes bigint, n_tokens bigint, over_limit boolean, fitting_chars bigint"
    )
    return with_text_results(documents, result_schema, make_worker)


def with_prefix_counts(documents: DataFrame, tokenizer: Path | str) -> DataFrame:
    """Add ``prefix_tokens``, where element ``i`` is the token count of the first ``i + 1`` characters.

    Persist it to compare budgets with :func:`truncate_to_budget`. It is empty for null or empty text.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer)

    def make_worker():
        counter = PrefixCounter(vocabulary.value)
        return lambda texts: [to_list_array(*counter.count(Texts.of(texts)))]

    return with_text_results(documents, "prefix_tokens array<int>", make_worker)


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` within ``budget`` tokens, using ``prefix_tokens``.

    A longer prefix can have fewer tokens, so the search cannot stop at the first prefix over budget.
    """
    valid_lengths = F.transform(
        "prefix_tokens", lambda count, i: F.when(count <= budget, i + 1)
    )
    return F.left(F.col("text"), F.coalesce(F.array_max(valid_lengths), F.lit(0)))


class MergeRules:
    """BPE merge rules, with tokens ranked in merge order after the 256 single-byte tokens."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        tokens = [bytes([byte]) for byte in range(256)] + [
            left + right for left, right in merges
        ]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._parts = [None] * 256 + [
            (ranks[left], ranks[right]) for left, right in merges
        ]
        self._merged = {parts: rank for rank, parts in enumerate(self._parts)}
        self._numbers = ranks
        self._stay_apart = lru_cache(MAX_CACHED_PAIRS)(self._undo_merges)

    def count_prefixes(self, pieces: list[bytes]) -> list[bytes]:
        """Return the token count of every byte prefix of each piece, as packed integers.

        Pieces are processed in sorted order to reuse the counts of the prefix shared with the previous one.
        """
        get_rank = self._numbers.get
        is_valid_pair = self._stay_apart
        packed_counts, previous = {}, b""
        last_tokens, counts = [None], array("i", [0])
        for piece in sorted(pieces):
            common_prefix_len = 0
            for byte, previous_byte in zip(piece, previous, strict=False):
                if byte != previous_byte:
                    break
                common_prefix_len += 1
            del last_tokens[common_prefix_len + 1 :], counts[common_prefix_len + 1 :]
            for end in range(common_prefix_len + 1, len(piece) + 1):
                for start in range(end - 1, -1, -1):
                    token = get_rank(piece[start:end])
                    if token is not None and (
                        start == 0 or is_valid_pair(last_tokens[start], token)
                    ):
                        break
                last_tokens.append(token)
                counts.append(counts[start] + 1)
            packed_counts[piece], previous = counts[1:].tobytes(), piece
        return [packed_counts[piece] for piece in pieces]

    def _undo_merges(self, left: int, right: int) -> bool:
        """Undo two tokens' merges, latest first; return False if a cross-boundary merge takes priority."""
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Rank ties go to the leftmost merge, and a cross-boundary merge is left of this one.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class PrefixCounter:
    """Counts the tokens of all prefixes of the texts in a block."""

    def __init__(self, tokenizer_file: bytes):
        vocabulary, rules = _load(tokenizer_file)
        self._splitter = vocabulary.splitter
        self._memo = PieceCache(partial(_count_pieces, vocabulary, rules))

    def count(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix token count at each character and the offset of each text's first character."""
        pieces = self._splitter.split(texts)
        counts, token_offsets = self._running_counts(pieces)

        piece_indices = pieces.content.owner(pieces.fragile - 1)
        resplit_from = np.maximum(
            piece_indices - 1, pieces.first[texts.owner(pieces.fragile - 1)]
        )
        tails = self._splitter.split(
            texts.excerpts(pieces.content.offsets[resplit_from], pieces.fragile)
        )
        _, tail_token_offsets = self._running_counts(tails)
        counts[pieces.fragile - 1] = token_offsets[resplit_from] + np.diff(
            tail_token_offsets[tails.first]
        )

        counts -= np.repeat(token_offsets[pieces.first[:-1]], texts.lengths)
        character_ends = np.flatnonzero(np.roll(texts.data & 0xC0 != 0x80, -1))
        return counts[character_ends], np.searchsorted(character_ends, texts.offsets)

    def _running_counts(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's cumulative token counts up to each byte and before each piece."""
        local_counts, offsets = self._memo.look_up(pieces.content)
        token_offsets = lengths_to_offsets(local_counts[offsets[1:] - 1]).astype(
            np.int32
        )
        return (
            local_counts + np.repeat(token_offsets[:-1], np.diff(offsets)),
            token_offsets,
        )


def _count_pieces(
    vocabulary: ByteLevelVocabulary, rules: MergeRules, pieces: list[bytes]
) -> list[bytes]:
    special_counts = {
        piece: np.ones(len(piece), np.int32).tobytes() for piece in vocabulary.specials
    }
    return list(map(special_counts.get, pieces, rules.count_prefixes(pieces)))


@lru_cache(maxsize=1)
def _load(tokenizer_file: bytes) -> tuple[ByteLevelVocabulary, MergeRules]:
    vocabulary = ByteLevelVocabulary(tokenizer_file)
    return vocabulary, MergeRules(vocabulary.merges())


def _summarise_token_counts(
    counter: PrefixCounter, texts: Texts, max_tokens: int
) -> list[np.ndarray]:
    counts, offsets = counter.count(texts)
    n_tokens = np.where(texts.lengths > 0, np.append(counts, 0)[offsets[1:] - 1], 0)
    valid_ends = np.append(0, np.flatnonzero(counts <= max_tokens) + 1)
    last_valid_ends = valid_ends[np.searchsorted(valid_ends, offsets[1:], "right") - 1]
    return [
        texts.lengths,
        n_tokens,
        n_tokens > max_tokens,
        np.maximum(last_valid_ends - offsets[:-1], 0),
    ]
