"""Prune the search for repeated windows to the few candidates that need a detailed comparison.

Each window is assigned an *anchor*: a content-defined part of it, so that equal windows have equal
anchors. Consecutive windows with the same anchor form a *span*, represented by one small row. A span
with a unique anchor contains no repeated windows, while a span with an exact duplicate contains only
repeated windows. Only spans that share an anchor but differ in content need further comparison.

Two spans are considered equal if the 64-bit fingerprints of both their anchors and their contents
match. A collision is unlikely even among a trillion spans.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsheet.llm.arrays import expand_ranges, run_offsets

# An anchor with more distinct spans than these limits (per shard or overall) is a hot key, flagged ``crowded``.
MAX_VARIANTS_IN_SHARD = 8
MAX_VARIANTS = 256

SPAN_SCHEMA = (
    "anchor bigint, content bigint, start bigint, windows bigint, repeated boolean"
)
SPAN_REPORT_SCHEMA = f"{SPAN_SCHEMA}, crowded boolean, aside boolean"


@dataclass(frozen=True)
class Spans:
    """The spans of one shard, each with its first window's ``start``, number of ``windows`` and fingerprints."""

    anchor: np.ndarray
    content: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    repeated: np.ndarray

    @classmethod
    def found(
        cls,
        anchor: np.ndarray,
        content: np.ndarray,
        start: np.ndarray,
        windows: np.ndarray,
    ) -> Self:
        """Build spans sorted by fingerprint, flagging those duplicated within the shard."""
        anchor = anchor.view(np.int64)
        content = content.view(np.int64)
        order = np.lexsort((content, anchor))
        counts = np.diff(run_offsets(anchor[order], content[order]))
        return cls(
            anchor[order],
            content[order],
            start[order],
            windows[order],
            np.repeat(counts > 1, counts),
        )

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build spans from an Arrow table with the ``SPAN_SCHEMA`` columns."""
        return cls(
            **{name: table[name].to_numpy() for name in cls.__dataclass_fields__}
        )

    def __getitem__(self, index: np.ndarray) -> Self:
        return Spans(**{name: column[index] for name, column in vars(self).items()})

    def distinct(self) -> Self:
        """Deduplicate consecutive equal spans, keeping the first of each run."""
        return self[run_offsets(self.anchor, self.content)[:-1]]

    def window_starts(self) -> np.ndarray:
        """Return the start position of every window in these spans."""
        return expand_ranges(self.start, self.windows)

    def single_windows(self, fingerprints: np.ndarray) -> Self:
        """Explode into one span per window, given a fingerprint for each of :meth:`window_starts`."""
        anchors = np.repeat(self.anchor, self.windows)
        starts = self.window_starts()
        return Spans.found(anchors, fingerprints, starts, np.ones_like(starts))

    def to_arrow(self) -> pa.Table:
        """Convert to an Arrow table with the ``SPAN_SCHEMA`` columns."""
        return pa.table(vars(self))

    def report(self) -> pa.Table:
        """Return the shard's distinct spans as input for :func:`find_candidate_spans`.

        For a hot anchor, one span propagates the ``crowded`` flag to the other shards, and the rest are
        flagged ``aside`` and excluded from the comparison. This limits skew: however hot an anchor is,
        its task receives only a few rows per shard.
        """
        distinct = self.distinct()
        n_variants = np.diff(run_offsets(distinct.anchor))
        is_hot = np.repeat(n_variants > MAX_VARIANTS_IN_SHARD, n_variants)
        return pa.table(
            vars(distinct)
            | {"crowded": is_hot, "aside": is_hot & (expand_ranges(0, n_variants) > 0)}
        )


def find_candidate_spans(spans: DataFrame) -> DataFrame:
    """Sort the spans from all shards by anchor and content, and keep those that may contain a repeat.

    ``repeated`` flags spans with an exact duplicate. ``examine`` flags one copy of each span that shares
    its anchor with a different span. ``crowded`` flags all spans of a hot anchor.
    """
    anchor_window = Window.partitionBy("anchor", "salt")
    ordered_window = anchor_window.orderBy("content", "shard")
    content = F.col("content")
    is_copy = F.col("is_copy")
    has_copy = content.eqNullSafe(F.lead(content).over(ordered_window))
    n_variants = F.count_if(~is_copy).over(anchor_window)
    return (
        spans.withColumn("salt", F.when(F.col("aside"), F.col("shard")))
        .withColumn("members", F.count("*").over(anchor_window))
        .filter((F.col("members") > 1) | F.col("repeated") | F.col("crowded"))
        .withColumn("is_copy", content.eqNullSafe(F.lag(content).over(ordered_window)))
        .withColumn("repeated", F.col("repeated") | is_copy | has_copy)
        .withColumn(
            "crowded",
            F.max("crowded").over(anchor_window) | (n_variants > MAX_VARIANTS),
        )
        .withColumn("examine", ~is_copy & (F.col("crowded") | (n_variants > 1)))
        .drop("aside", "salt", "members", "is_copy")
    )


def filter_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Keep rows that are flagged ``repeated`` or share both fingerprints with another row."""
    match_count = F.count("*").over(Window.partitionBy("anchor", "content"))
    return (
        spans.withColumn("matches", match_count)
        .filter("repeated OR matches > 1")
        .drop("matches")
    )
