"""Byte-level BPE encoding and decoding as DuckDB queries inside each task.

A word is a row per token and position. A recursive query joins those rows to the merge table and
contracts each word's leftmost pair of least rank, until no word has a pair left. Decoding joins ids
to their bytes and aggregates them in order. The database lives in the task's memory and is rebuilt
from the vocabulary, so a task can be repeated anywhere, and nothing is shuffled.
"""

import base64
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.llm.arrays import to_list_array, range_ids, expand_ranges, run_offsets
from callsheet.llm.inputs import broadcast_vocabulary
from callsheet.llm.pieces import CharClass, PieceCache, PreTokenizer, pack_numbers
from callsheet.llm.texts import AddedColumns, Texts, block_bounds, with_text_results

BLOCK_BYTES = 2**20
ENCODE_BATCH_ROWS = 2**18
DECODE_BATCH_ROWS = 2**17
# A longer word is encoded in overlapping windows of this size.
WINDOW_BYTES = 96
WINDOW_OVERLAP = 32

# A task has one core and no disk of its own, and shares its executor's memory.
DATABASE_SETTINGS = {
    "threads": 1,
    "temp_directory": "",
    "allocator_flush_threshold": "1MB",
    "allocator_bulk_deallocation_flush_threshold": "1MB",
}

CREATE_MERGES_SQL = """
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS following, whole.id AS rank
FROM (SELECT id, digits, unnest(range(2, length(digits), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.digits = whole.digits[:cut]
JOIN vocabulary AS tail ON tail.digits = whole.digits[cut + 1:]
"""

# Each row knows the token that follows it. Of a contracted pair the right row stays, because it
# already knows what follows the new token.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, place, token, following, finished) AS (
    SELECT word, place, token, following, false FROM symbols
    UNION ALL
    SELECT word,
           CASE WHEN place > pair THEN place - 1 ELSE place END,
           CASE WHEN place = pair + 1 THEN rank ELSE token END,
           CASE WHEN place = pair - 1 THEN rank ELSE following END,
           pair IS NULL
    FROM state
    LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS rank, (best & 4294967295)::INTEGER AS pair
        FROM (
            SELECT word, min((rank::BIGINT << 32) + place) AS best
            FROM state JOIN merges USING (token, following)
            WHERE NOT finished
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT finished AND place IS DISTINCT FROM pair
)
SELECT word, token FROM state WHERE finished ORDER BY word, place
"""

DECODE_SQL = """
SELECT document, unhex(string_agg(digits, '' ORDER BY place)) AS decoded, count(*) AS known
FROM tokens JOIN vocabulary USING (id)
GROUP BY document
"""


def encode_documents(
    documents: DataFrame, ranks: Path | str, verify: bool = False
) -> DataFrame:
    """Add ``ids``, the encoding of ``text`` by a ``.tiktoken`` file of ranks, to every row.

    Special strings are ordinary text. A null text is empty and has no ids, repeated rows get equal
    results, and time is linear in a text's length. With ``verify``, the same task decodes the ids
    again and adds the bytes as ``decoded``.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, ranks)

    def make_worker():
        codec = Codec(vocabulary.value)
        return partial(
            _encode_block,
            codec,
            PreTokenizer(_kind_of),
            PieceCache(codec.encode),
            verify,
        )

    added = "ids array<int>, decoded binary" if verify else "ids array<int>"
    return with_text_results(documents, added, make_worker, BLOCK_BYTES)


def decode_documents(encoded: DataFrame, ranks: Path | str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to every row.

    A null list is empty. A list with a null or unknown id decodes to null.
    """
    vocabulary = broadcast_vocabulary(encoded.sparkSession, ranks)
    columns = AddedColumns(encoded, "decoded binary")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for batch in batches:
            yield columns.attach(batch, [codec.decode(batch["ids"])])

    sent = encoded.select(*columns.carried(), F.col("ids").alias("ids"))
    return columns.restore(sent.mapInArrow(decode, columns.schema))


class Codec:
    """An in-memory database that holds one vocabulary and its merge table."""

    def __init__(self, ranks_file: bytes):
        entries = (line.rpartition(b" ") for line in ranks_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        self._lengths = {rank: len(token) for token, rank in self._ranks.items()}
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config=DATABASE_SETTINGS)
        ids = pa.array(self._ranks.values(), pa.int32())
        digits = [token.hex() for token in self._ranks]
        self._database.from_arrow(pa.table({"id": ids, "digits": digits})).create(
            "vocabulary"
        )
        self._database.execute(CREATE_MERGES_SQL)
        # The size of a recursive table cannot be estimated; the joins are written in their best order.
        self._database.execute(
            "SET disabled_optimizers = 'join_order, build_side_probe_side'"
        )

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each word. A word that is a token needs no merging."""
        whole = {
            word: np.int32(self._ranks[word]).tobytes()
            for word in words
            if word in self._ranks
        }
        others = (word for word in words if word not in whole)
        windows = list(
            {
                word[at : at + WINDOW_BYTES]
                for word in others
                for at in _window_starts(word)
            }
        )
        encoded = dict(zip(windows, self._contract(windows), strict=True))
        return [
            whole.get(word) or encoded.get(word) or self._encode_long(word, encoded)
            for word in words
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        decoded = np.full(len(ids), None, object)
        decoded[sizes == 0] = b""
        for start, end in block_bounds(sizes, DECODE_BATCH_ROWS):
            flat = ids[start:end].flatten()
            documents = (range_ids(sizes[start:end]) + start).astype(np.int32)
            places = np.arange(len(flat), dtype=np.int32)
            self._database.register(
                "tokens", pa.table({"document": documents, "place": places, "id": flat})
            )
            for document, content, known in self._database.execute(
                DECODE_SQL
            ).fetchall():
                decoded[document] = content if known == sizes[document] else None
        return pa.array(decoded, pa.binary())

    def _contract(self, words: list[bytes]) -> list[bytes]:
        packed = []
        for start, end in block_bounds(list(map(len, words)), ENCODE_BATCH_ROWS):
            some = Texts.of(pa.array(words[start:end], pa.large_binary()))
            tokens = self._byte_ids[some.data]
            following = np.roll(tokens, -1)
            following[some.offsets[1:] - 1] = -1
            word = range_ids(some.lengths).astype(np.int32)
            place = expand_ranges(0, some.lengths).astype(np.int32)
            symbols = pa.table(
                {"word": word, "place": place, "token": tokens, "following": following}
            )
            found = (
                self._database.register("symbols", symbols)
                .execute(MERGE_PAIRS_SQL)
                .fetchnumpy()
            )
            packed += pack_numbers(found["token"], run_offsets(found["word"]))
        return packed

    def _encode_long(self, word: bytes, encoded: dict[bytes, bytes]) -> bytes:
        """Splice the word's ``encoded`` windows, as one merge per pass would take quadratic time.

        Tokens are an encoding exactly if every two neighbours are one, so two encodings that have a
        token in the same place can be joined there. A window that has none in common with the
        tokens before it is encoded again from ever earlier ones of those.
        """

        def encode(window: bytes) -> bytes:
            if window not in encoded:
                [encoded[window]] = self._contract([window])
            return encoded[window]

        tokens: list[tuple[int, int]] = []
        for start in _window_starts(word):
            end, retreat = start + WINDOW_BYTES, 1
            while not _splice(
                tokens, self._with_places(encode(word[start:end]), start)
            ):
                start = tokens[max(0, bisect_left(tokens, (start, 0)) - retreat)][0]
                retreat *= 2
        return np.array([token for _, token in tokens], np.int32).tobytes()

    def _with_places(self, packed: bytes, place: int) -> list[tuple[int, int]]:
        placed = []
        for token in np.frombuffer(packed, np.int32).tolist():
            placed.append((place, token))
            place += self._lengths[token]
        return placed


def _window_starts(word: bytes) -> range:
    return range(0, max(1, len(word) - WINDOW_OVERLAP), WINDOW_BYTES - WINDOW_OVERLAP)


def _splice(tokens: list[tuple[int, int]], window: list[tuple[int, int]]) -> bool:
    """Continue the (place, id) ``tokens`` with ``window`` from the first entry that both have."""
    for number, entry in enumerate(window):
        found = bisect_left(tokens, entry) if entry[0] else 0
        if entry[0] == 0 or tokens[found : found + 1] == [entry]:
            tokens[found:] = window[number:]
            return True
    return False


def _encode_block(
    codec: Codec,
    splitter: PreTokenizer,
    memo: PieceCache,
    verify: bool,
    texts: pa.Array,
) -> list:
    pieces = splitter.split(Texts.of(texts))
    numbers, offsets = memo.look_up(pieces.content)
    ids = to_list_array(numbers, offsets[pieces.first])
    return [ids, codec.decode(ids)] if verify else [ids]


def _kind_of(character: str) -> CharClass:
    classes = {
        CharClass.LETTER: r"\p{L}",
        CharClass.NUMBER: r"\p{N}",
        CharClass.SPACE: r"\s",
    }
    matching = (
        kind
        for kind, pattern in classes.items()
        if _build_pattern_encoding(pattern).encode_ordinary(character)
    )
    return next(matching, CharClass.OTHER)


@lru_cache
def _build_pattern_encoding(pattern: str) -> tiktoken.Encoding:
    """An encoding without merges, which gives ids only for what tiktoken's Unicode tables match."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    return tiktoken.Encoding(
        pattern, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
