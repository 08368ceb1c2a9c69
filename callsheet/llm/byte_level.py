"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
from functools import cached_property
from itertools import batched, chain

import numpy as np
from tokenizers import Tokenizer

from callsheet.llm.arrays import lengths_to_offsets
from callsheet.llm.pieces import CharClass, PreTokenizer, pack_numbers

# The format maps bytes to characters: printable bytes to themselves, the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_BYTE_TO_CHAR = [
    chr(byte if byte in _PRINTABLE else 0x100 + _UNPRINTABLE.index(byte))
    for byte in range(256)
]
_CODE_POINT_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(_BYTE_TO_CHAR)
}

_PIECES_PER_CALL = 256


class ByteLevelVocabulary:
    """A parsed tokenizer file. Raises ``ValueError`` if it normalizes text or uses non-standard splitting."""

    def __init__(self, content: bytes):
        self._content = content
        self._tokenizer = Tokenizer.from_buffer(content)
        _require_plain_byte_level(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.specials = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        self.splitter = PreTokenizer(self._kind_of, list(self.specials))

    def merges(self) -> list[tuple[bytes, bytes]]:
        """Return the BPE merge pairs in rank order."""
        merges = json.loads(self._content)["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        return [
            tuple(
                part.translate(_CODE_POINT_TO_BYTE).encode("latin-1") for part in pair
            )
            for pair in pairs
        ]

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode each piece with ``tokenizers`` and return its packed token ids.

        Pieces are already pre-tokenized, so they are mapped to characters and batched directly to the model.
        """
        tokenizer = Tokenizer(self._tokenizer.model)
        mapped_pieces = (
            piece.decode("latin-1").translate(_BYTE_TO_CHAR) for piece in pieces
        )
        encodings = (
            tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0]
            for batch in batched(mapped_pieces, _PIECES_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_lengths[ids]),
            lengths_to_offsets(list(map(len, pieces))),
        )
        packed_specials = {
            piece: np.int32(token_id).tobytes()
            for piece, token_id in self.specials.items()
        }
        return list(map(packed_specials.get, pieces, pack_numbers(ids, offsets)))

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        token_to_id = self._tokenizer.get_vocab(with_added_tokens=False)
        lengths = np.zeros(max(token_to_id.values()) + 1, np.int64)
        lengths[list(token_to_id.values())] = list(map(len, token_to_id))
        return lengths

    def _kind_of(self, character: str) -> CharClass:
        for kind, example in (
            (CharClass.LETTER, "a"),
            (CharClass.NUMBER, "1"),
            (CharClass.OTHER, "!"),
        ):
            if (
                len(self._tokenizer.pre_tokenizer.pre_tokenize_str(example + character))
                == 1
            ):
                return kind
        return CharClass.SPACE


def _require_plain_byte_level(tokenizer: Tokenizer) -> None:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        (type(pre_tokenizer).__name__, type(model).__name__) != ("ByteLevel", "BPE")
        or tokenizer.normalizer is not None
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or any((model.dropout, model.ignore_merges))
        or any((model.end_of_word_suffix, model.continuing_subword_prefix))
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        or None in map(model.token_to_id, _BYTE_TO_CHAR)
    ):
        raise ValueError(
            "Only a plain byte-level BPE with the standard split pattern is supported"
        )
