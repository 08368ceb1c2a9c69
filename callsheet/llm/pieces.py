"""Pre-tokenize texts into the pieces that a byte-level BPE encodes independently.

Pieces repeat heavily in a corpus, so the token operators split a block of texts with vectorized
operations and process each distinct piece only once.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntEnum
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from callsheet.llm.arrays import expand_ranges
from callsheet.llm.texts import Texts

# The split pattern of byte-level BPE vocabularies, and the contraction suffixes it keeps with an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

MAX_REMEMBERED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 64


class CharClass(IntEnum):
    """The character classes distinguished by the split pattern."""

    LETTER = 1
    NUMBER = 2
    SPACE = 3
    OTHER = 4


@dataclass(frozen=True)
class Pieces:
    """A block of pre-tokenized texts. Text ``i`` has the pieces ``first[i]:first[i + 1]`` of ``content``.

    Truncating a text at one of the byte offsets in ``fragile`` would change how its last two pieces
    are split. Truncating anywhere else would only shorten its last piece.
    """

    content: Texts
    first: np.ndarray
    fragile: np.ndarray


class PreTokenizer:
    """Splits texts into matches of ``SPLIT_PATTERN``, keeping each of the ``special_tokens`` as one piece.

    Libraries differ in their Unicode version, so ``classify_char`` should use the library being matched.
    """

    def __init__(
        self,
        classify_char: Callable[[str], CharClass],
        special_tokens: Sequence[bytes] = (),
    ):
        self._kind_of = classify_char
        self._specials = sorted(special_tokens, key=len, reverse=True)
        self._known_kinds = np.zeros(0x110000, np.uint8)
        self._known_kinds[:128] = [classify_char(chr(code)) for code in range(128)]

    def split(self, texts: Texts) -> Pieces:
        """Split texts into pieces. The input must be valid UTF-8."""
        data = texts.data
        char_classes = self._kinds(texts.data)
        special_starts, special_ends = self._find_specials(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[np.concatenate([texts.offsets, special_starts, special_ends])] = True
        splits = boundaries.copy()
        splits[1:-1] |= char_classes[1:] != char_classes[:-1]
        whitespace_ends = _split_whitespace(data, char_classes, boundaries, splits)
        in_contractions = _split_contractions(data, boundaries, splits)
        in_special_tokens = expand_ranges(
            special_starts + 1, special_ends - special_starts - 1
        )
        splits[in_special_tokens] = False
        offsets = np.flatnonzero(splits)
        unstable_offsets = np.concatenate(
            [whitespace_ends, in_contractions, in_special_tokens]
        )
        return Pieces(
            Texts(data, offsets),
            np.searchsorted(offsets, texts.offsets),
            unstable_offsets,
        )

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._known_kinds[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        for code in np.unique(codes[self._known_kinds[codes] == 0]).tolist():
            self._known_kinds[code] = self._kind_of(chr(code))
        char_classes[non_ascii] = np.repeat(
            self._known_kinds[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
        return char_classes

    def _find_specials(self, texts: Texts) -> np.ndarray:
        content, spans = texts.data.tobytes(), []
        if any(token in content for token in self._specials):
            pattern = re.compile(b"|".join(map(re.escape, self._specials)))
            for start, end in pairwise(texts.offsets.tolist()):
                spans += [
                    match.span() for match in pattern.finditer(content, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T


class PieceCache:
    """Caches the int32 values that ``compute`` returns for each piece in a list.

    When full, it evicts the newer half of its entries, since frequent pieces tend to appear early.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[bytes]]):
        self._compute = compute
        self._known: dict[bytes, bytes] = {}

    def look_up(self, pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all pieces and each piece's offset into them."""
        if len(self._known) > MAX_REMEMBERED_PIECES:
            self._known = dict(islice(self._known.items(), MAX_REMEMBERED_PIECES // 2))
        encoded = pieces.to_arrow().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        misses = np.flatnonzero(np.equal(results, None))
        if len(misses):
            results[misses] = np.array(self._compute(distinct[misses].tolist()), object)
            cacheable = misses[
                Texts.of(encoded.dictionary).lengths[misses] <= MAX_CACHED_PIECE_LENGTH
            ]
            self._known.update(
                zip(distinct[cacheable], results[cacheable], strict=True)
            )
        packed = Texts.of(pa.array(results, pa.large_binary()).take(encoded.indices))
        return packed.data.view(np.int32), packed.offsets // 4


def pack_numbers(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Pack the values between consecutive offsets as int32 bytes, the format :class:`PieceCache` stores."""
    packed = Texts(values.astype(np.int32).view(np.uint8), 4 * offsets.astype(np.int64))
    return packed.to_arrow().to_numpy(zero_copy_only=False).tolist()


def _split_whitespace(
    data: np.ndarray, classes: np.ndarray, boundaries: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Split off the last whitespace character before a word, attaching it to the word if it is a space.

    Updates ``splits`` in place and returns the end offsets of the runs that were split in two.
    """
    is_whitespace = classes == np.uint8(CharClass.SPACE)
    ends = (
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:] & ~boundaries[1:-1]) + 1
    )
    last_char_starts = ends - 1
    while (is_continuation_byte := data[last_char_starts] & 0xC0 == 0x80).any():
        last_char_starts -= is_continuation_byte
    is_new_split = ~splits[last_char_starts]
    splits[last_char_starts] = True
    splits[ends] = data[last_char_starts] != ord(" ")
    return ends[is_new_split]


def _split_contractions(
    data: np.ndarray, boundaries: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Attach each contraction suffix to the preceding apostrophe if that apostrophe starts a piece.

    Updates ``splits`` in place and returns the byte offsets inside the suffixes.
    """
    apostrophes = np.flatnonzero((data == ord("'")) & splits[:-1])
    interior_offsets = []
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~boundaries[matches + step]]
            matches = matches[data[matches + step] == letter]
        splits[matches + 1] = False
        splits[matches + 1 + len(suffix)] = True
        interior_offsets += [matches + step for step in range(2, len(suffix) + 1)]
    return np.concatenate(interior_offsets)
