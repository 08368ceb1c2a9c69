"""Split text into words on ASCII whitespace, without normalisation."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from callsheet.llm.arrays import GOLDEN_GAMMA, sliding_uint64, mix, slice_fingerprints
from callsheet.llm.texts import Texts

# JVM regexes define whitespace as U+0020 and U+0009 to U+000D.
WORD_PATTERN = r"\S+"
# Characters that are common in markup, tables and spam but rare in prose.
SYMBOL_PATTERN = "[#*$%&|<>]"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def split_words(text: Column) -> Column:
    """Split ``text`` into an array of words; null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of ``pattern`` in ``text``; null yields 0."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("bigint")


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch of texts. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Self:
        """Find the word boundaries in ``texts``."""
        in_word = (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
        mid_word = np.zeros(len(in_word) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        return cls(texts.data, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashing is vectorised for words of up to 16 bytes."""
        lengths = self.ends - self.starts
        windows = sliding_uint64(self.data)
        hashes = mix(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA
        medium_idx = np.flatnonzero((lengths > 8) & (lengths <= 16))
        suffixes = (
            windows[self.starts[medium_idx] + 8]
            & _LOW_BYTE_MASKS[lengths[medium_idx] - 8]
        )
        hashes[medium_idx] = mix(hashes[medium_idx] ^ suffixes)
        long_idx = np.flatnonzero(lengths > 16)
        hashes[long_idx] = slice_fingerprints(
            self.data, self.starts[long_idx], self.ends[long_idx]
        )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words; two words share an index if and only if they are equal."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = Texts(self.data, bounds).to_arrow()
        words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        return words.dictionary_encode().indices.to_numpy()
