"""Remove long repeated byte strings, found as neighbours in suffix order.

The order comes from prefix-free parsing (:mod:`callsheet.llm.prefix_free`), spread over a cluster.
Suffixes with the same first ``min_length`` bytes have the same first whole phrase, so that phrase
decides which task sorts them:

1. Every shard is parsed, and sends a small row per phrase for the suffixes that lead up to it.
2. Spark sorts this parse. Suffixes before a phrase that occurs once cannot repeat, and those whose
   whole surroundings recur all do. Repetitive text is settled here, without moving its bytes.
3. The bytes around the other phrases are fetched, once per distinct surrounding. The suffix arrays
   of their dictionary and their parse combine into corpus order, where repeats are neighbours.
4. The repeats go back to their shards and are cut out.

A phrase in more surroundings than one task should sort, such as the edge of a common passage, has
its suffixes dealt out one by one and matched by fingerprint instead. No case is dropped.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.llm.arrays import (
    to_list_array,
    merge_ranges,
    run_offsets,
    slice_fingerprints,
)
from callsheet.llm.prefix_free import Triggers, sort_suffixes
from callsheet.llm.shards import SHARD_BYTES, Shards
from callsheet.llm.stretches import (
    SPAN_SCHEMA,
    SPAN_REPORT_SCHEMA,
    Spans,
    find_candidate_spans,
    filter_duplicate_spans,
)
from callsheet.llm.texts import Texts, block_bounds

MIN_LENGTH = 400
EXCERPTS_PER_SORT = 256

_REPEATS_SCHEMA = "shard int, start bigint, windows bigint"
_ADDED_SCHEMA = "text string, kept binary, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Adds the original size ``n_bytes``, the maximal removed ``spans`` (end exclusive) and the ``kept``
    bytes to each row. ``text`` is replaced by the decoded ``kept`` bytes, dropping partial characters.

    All occurrences are removed, including those that overlap or are in the same document. Matches never
    cross document boundaries, and null text is treated as empty. Each row is a separate document
    regardless of ``doc_id``, so duplicate rows count as repeats of each other.
    """
    if min_length < 3:
        raise ValueError("min_length must be at least 3")
    triggers = Triggers(min_length)
    shards = Shards(
        documents,
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")),
        _ADDED_SCHEMA,
        shard_bytes,
    )
    parse = find_candidate_spans(
        shards.scan(partial(_parse_spans, triggers), SPAN_REPORT_SCHEMA)
    )
    excerpts = shards.revisit(
        parse, partial(_fetch_excerpts, min_length), f"{SPAN_SCHEMA}, excerpt binary"
    )
    by_phrase = filter_duplicate_spans(excerpts).sortWithinPartitions("anchor")
    repeats = by_phrase.mapInArrow(partial(_find_repeats, triggers), _REPEATS_SCHEMA)
    return shards.finish(repeats, partial(_remove_repeats, min_length))


def _parse_spans(triggers: Triggers, texts: Texts) -> pa.Table:
    """Build one span per trigger, anchored on its phrase and covering the suffixes since the previous trigger."""
    trigger_starts = triggers.find(texts)
    text_ids = texts.owner(trigger_starts)
    first_starts = np.maximum(
        np.append(0, trigger_starts + 1)[:-1], texts.offsets[text_ids]
    )
    last_starts = np.minimum(
        trigger_starts, texts.offsets[text_ids + 1] - triggers.min_length
    )
    valid = np.flatnonzero(first_starts <= last_starts)
    phrase_hashes = slice_fingerprints(
        texts.data, trigger_starts[valid], trigger_starts[valid + 1] + triggers.width
    )
    context_hashes = slice_fingerprints(
        texts.data, first_starts[valid], last_starts[valid] + triggers.min_length
    )
    spans = Spans.found(
        phrase_hashes,
        context_hashes,
        first_starts[valid],
        (last_starts - first_starts + 1)[valid],
    )

    known_repeats = _merge_repeated_spans(spans[spans.repeated], triggers.min_length)
    flags = {"crowded": ~known_repeats.repeated, "aside": known_repeats.repeated}
    return pa.concat_tables([spans.report(), pa.table(vars(known_repeats) | flags)])


def _merge_repeated_spans(repeated: Spans, min_length: int) -> Spans:
    """Merge overlapping repeated spans. They need no further comparison, so positions serve as fingerprints."""
    starts, ends = merge_ranges(
        repeated.start, repeated.start + repeated.windows + min_length - 1
    )
    return Spans(
        starts, ends, starts, ends - starts - min_length + 1, np.ones(len(starts), bool)
    )


def _fetch_excerpts(min_length: int, texts: Texts, parse: pa.Table) -> pa.Table:
    spans = Spans.of(parse)
    needs_check = parse["examine"].to_numpy()
    is_hot = parse["crowded"].to_numpy()

    hot_spans = spans[needs_check & is_hot]
    starts = hot_spans.window_starts()
    exploded = hot_spans.single_windows(
        slice_fingerprints(texts.data, starts, starts + min_length)
    )

    to_sort = spans[needs_check & ~is_hot]
    excerpts = texts.excerpts(
        to_sort.start, to_sort.start + to_sort.windows + min_length - 1
    )
    excerpt_columns = {
        "content": np.zeros_like(to_sort.content),
        "excerpt": excerpts.to_arrow().cast(pa.binary()),
    }

    known_repeats = (
        _merge_repeated_spans(group[group.repeated], min_length).to_arrow()
        for group in (spans, exploded)
    )
    tables = [
        pa.table(vars(to_sort) | excerpt_columns),
        exploded.distinct().to_arrow(),
        *known_repeats,
    ]
    return pa.concat_tables(tables, promote_options="default")


def _find_repeats(
    triggers: Triggers, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeats by suffix-sorting excerpts in chunks, keeping each phrase's rows together.

    Rows without an excerpt are known repeats and are passed through.
    """
    pending = []
    for batch in batches:
        yield batch.select(["shard", "start", "windows"]).filter(
            batch["excerpt"].is_null()
        )
        rows = pa.concat_batches([*pending, batch.filter(batch["excerpt"].is_valid())])
        phrase_offsets = run_offsets(rows["anchor"].to_numpy())
        chunk_bounds = block_bounds(np.diff(phrase_offsets), EXCERPTS_PER_SORT)
        pending = [
            rows[phrase_offsets[start] : phrase_offsets[end]]
            for start, end in chunk_bounds
        ]
        while len(pending) > 1:
            yield _find_excerpt_repeats(pending.pop(0), triggers)
    yield from (_find_excerpt_repeats(rows, triggers) for rows in pending)


def _find_excerpt_repeats(batch: pa.RecordBatch, triggers: Triggers) -> pa.RecordBatch:
    """Return the span to remove from each excerpt that contains a repeat.

    An excerpt's windows all overlap, so its first and last repeats bound one contiguous range.
    """
    suffixes = sort_suffixes(
        Texts.of(batch["excerpt"]), batch["windows"].to_numpy(), triggers
    )
    is_repeat = np.append(suffixes.same_as_next, False) | np.append(
        False, suffixes.same_as_next
    )
    first = np.full(len(batch), triggers.min_length)
    last = np.full(len(batch), -1)
    np.minimum.at(first, suffixes.text[is_repeat], suffixes.offset[is_repeat])
    np.maximum.at(last, suffixes.text[is_repeat], suffixes.offset[is_repeat])
    spans = {
        "shard": batch["shard"],
        "start": batch["start"].to_numpy() + first,
        "windows": last - first + 1,
    }
    return pa.record_batch(spans).filter(last >= 0)


def _remove_repeats(min_length: int, texts: Texts, repeats: pa.Table) -> list:
    starts = repeats["start"].to_numpy()
    starts, ends = texts.maximal_ranges(
        starts, starts + repeats["windows"].to_numpy() + min_length - 1
    )
    text_starts = texts.offsets[texts.owner(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    kept_bytes = texts.without(starts, ends).to_arrow()
    decoded = [content.decode(errors="ignore") for content in kept_bytes.to_pylist()]
    return [
        decoded,
        kept_bytes,
        texts.lengths,
        to_list_array(spans, np.searchsorted(starts, texts.offsets)),
    ]
