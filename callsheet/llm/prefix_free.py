"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

Rolling hashes select *trigger* strings, and a *phrase* runs from one trigger through the next. The
distinct phrases form the *dictionary*, and the sequence of their ranks is the *parse*. No phrase
suffix that contains a complete trigger is a prefix of another. Text suffixes can therefore be sorted
by their phrase suffix, with ties broken by the parse suffix that follows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from callsheet.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    range_ids,
    expand_ranges,
    sliding_minimum,
)
from callsheet.llm.texts import Texts


@dataclass(frozen=True)
class Triggers:
    """Selects trigger strings densely enough that every ``min_length``-byte window contains a full phrase.

    A string of ``width`` bytes is a trigger if its minimum rolling hash is at the first or last
    position (a closed syncmer; Edgar, 2021). Unlike selecting hashes equal to zero, this guarantees
    that no gap exceeds ``max_gap``, even in periodic text.
    """

    min_length: int

    @property
    def hashed_bytes(self) -> int:
        """The rolling hash window size in bytes."""
        return min(8, max(1, self.min_length // 8))

    @property
    def max_gap(self) -> int:
        """The maximum distance between the starts of consecutive triggers."""
        return (self.min_length + 1 - self.hashed_bytes) // 3

    @property
    def width(self) -> int:
        """The trigger length, which is also the overlap between consecutive phrases."""
        return self.max_gap + self.hashed_bytes

    def find(self, texts: Texts) -> np.ndarray:
        """Return the start positions of triggers that do not cross a text boundary."""
        ngrams = sliding_uint64(texts.data) & np.uint64(256**self.hashed_bytes - 1)
        hashes = ((ngrams * GOLDEN_GAMMA) >> 32).astype(np.uint32)
        min_hashes = sliding_minimum(hashes, self.max_gap + 1)
        starts = np.flatnonzero(
            (min_hashes == hashes[: len(min_hashes)])
            | (min_hashes == hashes[self.max_gap :])
        )
        return starts[starts + self.width <= texts.offsets[texts.owner(starts) + 1]]


@dataclass(frozen=True)
class SortedSuffixes:
    """Suffixes in lexicographic order, each identified by a ``text`` index and an ``offset`` in that text.

    For each suffix except the last, ``same_as_next`` is true if the next shares its first ``min_length`` bytes.
    """

    text: np.ndarray
    offset: np.ndarray
    same_as_next: np.ndarray


def sort_suffixes(
    texts: Texts, counts: np.ndarray, triggers: Triggers
) -> SortedSuffixes:
    """Sort the first ``counts`` suffixes of each text.

    Each suffix must be at least ``min_length`` bytes long and start at or before its text's first trigger.
    """
    trigger_starts = triggers.find(texts)
    first_trigger = np.searchsorted(trigger_starts, texts.offsets)
    starts = np.insert(trigger_starts, first_trigger[:-1], texts.offsets[:-1])
    ends = np.insert(
        trigger_starts + triggers.width, first_trigger[1:], texts.offsets[1:]
    )
    parse = pc.rank(
        texts.excerpts(starts, ends).to_arrow(), tiebreaker="dense"
    ).to_numpy()
    parse_offsets = first_trigger + np.arange(len(first_trigger))
    parse_ranks = suffix_ranks(parse, parse_offsets)

    first_phrase = parse_offsets[:-1]
    _, unique_indices, entry_ids = np.unique(
        parse[first_phrase], return_index=True, return_inverse=True
    )
    dictionary = texts.excerpts(
        starts[first_phrase[unique_indices]], ends[first_phrase[unique_indices]]
    )
    dictionary_ranks = suffix_ranks(dictionary.data, dictionary.offsets)

    text_ids = range_ids(counts)
    offsets = expand_ranges(0, counts)
    phrase_suffix_ranks = dictionary_ranks[
        dictionary.offsets[entry_ids[text_ids]] + offsets
    ]
    order = np.lexsort((parse_ranks[first_phrase + 1][text_ids], phrase_suffix_ranks))
    text_ids = text_ids[order]
    offsets = offsets[order]
    phrase_suffix_ranks = phrase_suffix_ranks[order]

    anchors = trigger_starts[first_trigger[:-1]]
    required_lengths = triggers.min_length - (
        anchors[text_ids] - texts.offsets[text_ids] - offsets
    )
    same_as_next = phrase_suffix_ranks[:-1] == phrase_suffix_ranks[1:]
    left = anchors[text_ids[:-1][same_as_next]]
    right = anchors[text_ids[1:][same_as_next]]
    prefix_lengths = _common_prefix_lengths(
        texts.data, left, right, triggers.min_length
    )
    same_as_next[same_as_next] = prefix_lengths >= required_lengths[:-1][same_as_next]
    return SortedSuffixes(text_ids, offsets, same_as_next)


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of the sequences by prefix doubling. Equal suffixes share a rank."""
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(symbols))
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < suffix_lengths.max(initial=0):
        ranks = ranks * (ranks.max() + 1) + np.where(
            suffix_lengths > prefix_length, np.roll(ranks, -prefix_length), 0
        )
        if ranks.max() >= 2**31:
            ranks = np.unique(ranks, return_inverse=True)[1] + 1
        prefix_length *= 2
    return ranks


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return each position pair's common prefix length, up to ``limit``. Duplicate pairs are compared once."""
    pairs, inverse = np.unique(left * len(data) + right, return_inverse=True)
    windows = sliding_window_view(np.pad(data, (0, limit)), limit)
    mismatches = windows[pairs // len(data)] != windows[pairs % len(data)]
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), limit)[inverse]
