"""Process texts with NumPy in blocks of a few megabytes and append the results as columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from callsheet.llm.arrays import (
    merge_ranges,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
)
from callsheet.llm.shipping import ship_library

BLOCK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a view of an Arrow string or binary column, treating nulls as empty."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The size of each text in bytes."""
        return np.diff(self.offsets)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Extract each byte range as a separate text."""
        return Texts(
            self.data[expand_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def maximal_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent byte ranges within each text and return them in sorted order."""
        starts, ends = merge_ranges(starts, ends)
        runs = run_offsets(
            self.owner(starts), starts - lengths_to_offsets(ends - starts)[:-1]
        )
        return starts[runs[:-1]], ends[runs[1:] - 1]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Return the texts with the ranges removed. Ranges must be sorted, disjoint and each within one text."""
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(
            np.delete(self.data, expand_ranges(starts, ends - starts)),
            self.offsets - removed_before,
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def valid_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def block_bounds(sizes: np.ndarray, block_size: int) -> Iterator[tuple[int, int]]:
    """Group rows into ranges with a total size of about ``block_size``. Oversized rows are never split."""
    return pairwise(run_offsets(np.cumsum(sizes) // block_size).tolist())


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``block_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        for start, end in block_bounds(Texts.of(batch["text"]).lengths, block_bytes):
            yield batch.slice(start, end - start)
            # Arrow's memory pool would otherwise retain the block's memory, so NumPy and later tasks could not use it.
            pa.default_memory_pool().release_unused()


class AddedColumns:
    """Passes a DataFrame's columns through a Python task that adds the columns in ``added_schema`` (DDL).

    Passthrough columns other than ``text`` get positional aliases to avoid collisions with the task's columns.
    """

    def __init__(self, df: DataFrame, added_schema: str):
        ship_library(df.sparkSession)
        self._added = StructType.fromDDL(added_schema)
        passthrough = df.drop(*self._added.names).schema
        aliases = (
            "text" if name.lower() == "text" else f"_{index}"
            for index, name in enumerate(passthrough.names)
        )
        self._names = dict(zip(aliases, passthrough.names, strict=True))
        self.schema = StructType()
        for alias, field in zip(
            [*self._names, *self._added.names],
            [*passthrough, *self._added],
            strict=True,
        ):
            self.schema.add(alias, field.dataType)

    def carried(self) -> list[Column]:
        """Return the aliased passthrough columns to select alongside the task's input."""
        return [
            F.col(f"`{name.replace('`', '``')}`").alias(alias)
            for alias, name in self._names.items()
        ]

    def attach(self, block: pa.RecordBatch, results: Sequence) -> pa.RecordBatch:
        """Append ``results`` to the passthrough columns of ``block``. Runs inside the task."""
        arrow_types = (to_arrow_type(field.dataType) for field in self._added)
        added = (
            pa.array(result).cast(arrow_type)
            for result, arrow_type in zip(results, arrow_types, strict=True)
        )
        return pa.record_batch(
            [*(block[alias] for alias in self._names), *added], names=self.schema.names
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the original column names on the task's output."""
        return df.toDF(*self._names.values(), *self._added.names)


def with_text_results(
    documents: DataFrame,
    added_schema: str,
    worker_factory: Callable[[], Callable[[pa.Array], Sequence]],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``added_schema`` (DDL) without a shuffle.

    Each task creates one worker and calls it on each block of texts, with nulls passed as empty
    strings. Invalid UTF-8 is replaced with U+FFFD, including in the output ``text`` column.
    """
    documents = documents.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )
    columns = AddedColumns(documents, added_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker = None
        for block in blocks(batches, block_bytes):
            worker = worker or worker_factory()
            yield columns.attach(block, worker(block["text"].fill_null("")))

    return columns.restore(
        documents.select(*columns.carried()).mapInArrow(
            process_partition, columns.schema
        )
    )
