"""Remove exact duplicate passages, located with Aho-Corasick automata.

1. Each shard fingerprints its distinct spans, each anchored by the n-gram with the minimum hash in its
   windows (winnowing; Schleimer, Wilkerson and Aiken, 2003). It reports the position of only one
   occurrence of each span.
2. Duplicate passages are confirmed: spans that repeat in full, and windows that repeat across
   different spans with the same anchor.
3. Each shard compiles the confirmed passages it contains into automata, and streams all its
   documents through them to locate every occurrence.

No automaton is broadcast, and none grows with the corpus. Even a passage that appears in a third of
all documents is only one pattern per shard.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callsheet.llm.arrays import (
    merge_ranges,
    lengths_to_offsets,
    range_ids,
    expand_ranges,
    run_offsets,
    slice_fingerprints,
    sliding_fingerprints,
    sliding_minimum,
)
from callsheet.llm.shards import SHARD_BYTES, Shards
from callsheet.llm.stretches import (
    SPAN_SCHEMA,
    SPAN_REPORT_SCHEMA,
    Spans,
    find_candidate_spans,
    filter_duplicate_spans,
)
from callsheet.llm.texts import Texts, block_bounds, valid_text
from callsheet.llm.words import Words

WINDOW_WORDS = 35
WORDS_PER_AUTOMATON = 400_000
# The automaton scans a state's transitions linearly, so each word is encoded using a few small alphabets.
LETTERS_PER_WORD = 3


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs at another position.

    Adds ``n_words`` (the original word count) and ``n_removed`` to every row. The removed words and
    their trailing whitespace are deleted from ``text``, which is otherwise unchanged.

    All occurrences are removed, including overlapping ones and those within one document. Windows never
    span documents, and whitespace differences are ignored. A null text is treated as empty. Each row is
    a separate document regardless of ``doc_id``, so duplicate rows count as repeats of each other.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    shards = Shards(
        documents,
        valid_text(),
        "text string, n_words bigint, n_removed bigint",
        shard_bytes,
    )
    candidates = find_candidate_spans(
        shards.scan(partial(_fingerprint_spans, window), SPAN_REPORT_SCHEMA)
    )
    passages = filter_duplicate_spans(
        shards.revisit(
            candidates, partial(_extract_candidate_passages, window), SPAN_SCHEMA
        )
    )
    return shards.finish(
        passages.select("shard", "start", "windows"), partial(_remove_passages, window)
    )


def _fingerprint_spans(window: int, texts: Texts) -> pa.Table:
    words = Words.of(texts)
    hashes = words.hashes()
    ngram_size = max(1, window // 3)
    ngram_hashes = sliding_fingerprints(hashes, ngram_size)
    windows_per_doc = np.maximum(np.diff(words.offsets) - window + 1, 0)
    starts = expand_ranges(words.offsets[:-1], windows_per_doc)
    anchors = sliding_minimum(ngram_hashes, window - ngram_size + 1)[starts]

    # A span ends when its anchor leaves the window, even if an identical n-gram becomes the next anchor.
    expired_anchors = lengths_to_offsets(ngram_hashes[starts] == anchors)[:-1]
    span_offsets = run_offsets(anchors, expired_anchors, range_ids(windows_per_doc))[
        :-1
    ]
    span_windows = np.diff(span_offsets, append=len(starts))
    fingerprints = slice_fingerprints(
        hashes, starts[span_offsets], starts[span_offsets] + span_windows + window - 1
    )
    return Spans.found(
        anchors[span_offsets], fingerprints, starts[span_offsets], span_windows
    ).report()


def _extract_candidate_passages(
    window: int, texts: Texts, candidates: pa.Table
) -> pa.Table:
    spans = Spans.of(candidates)
    spans_to_check = spans[candidates["examine"].to_numpy()]
    fingerprints = sliding_fingerprints(Words.of(texts).hashes(), window)[
        spans_to_check.window_starts()
    ]
    parts = (
        spans[spans.repeated],
        spans_to_check.single_windows(fingerprints).distinct(),
    )
    return pa.concat_tables(part.to_arrow() for part in parts)


def _remove_passages(window: int, texts: Texts, passages: pa.Table) -> list:
    words = Words.of(texts)
    passage_starts = passages["start"].to_numpy()
    occurrences = _find_occurrences(
        words, passage_starts, passages["windows"].to_numpy() + window - 1
    )
    starts, ends = merge_ranges(*np.hstack([np.empty((2, 0), np.int64), *occurrences]))

    next_word_starts = np.append(words.starts, len(texts.data))[ends]
    text_ends = texts.offsets[texts.owner(words.starts[starts]) + 1]
    deduplicated = texts.without(
        words.starts[starts], np.minimum(next_word_starts, text_ends)
    )
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, words.offsets)
    ]
    return [
        deduplicated.to_arrow(),
        np.diff(words.offsets),
        np.diff(cumulative_removed),
    ]


def _find_occurrences(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per automaton, the word ranges covered by occurrences of the passages at ``starts``."""
    # Id 0 is the document separator, so it never appears in a passage.
    word_ids = np.insert(words.numbers() + 1, words.offsets[1:], 0)
    word_positions = np.flatnonzero(word_ids)
    words_before = lengths_to_offsets(word_ids > 0)
    stream = _encode_word_ids(word_ids)
    bounds = LETTERS_PER_WORD * np.column_stack(
        [word_positions[starts], word_positions[starts] + lengths]
    )
    for block_start, block_end in block_bounds(lengths, WORDS_PER_AUTOMATON):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start, end in bounds[block_start:block_end].tolist():
            automaton.add_word(stream[start:end])
        automaton.make_automaton()
        matches = np.fromiter(chain.from_iterable(automaton.iter(stream)), np.int64)
        last_char_indices, match_lengths = matches.reshape(-1, 2).T
        ends = words_before[(last_char_indices + 1) // LETTERS_PER_WORD]
        yield np.array(merge_ranges(ends - match_lengths // LETTERS_PER_WORD, ends))


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode word ids with a separate alphabet per digit position, so matches align to word boundaries."""
    base = math.floor(int(word_ids.max()) ** (1 / LETTERS_PER_WORD)) + 2
    digits = [
        word_ids // base**position % base + base * position
        for position in range(LETTERS_PER_WORD)
    ]
    return (np.column_stack(digits) + 1).astype("<u4").tobytes().decode("utf-32-le")
