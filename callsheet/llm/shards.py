"""Partition documents once into small shards that a job can process in multiple passes.

A job that compares all texts shuffles only (shard, position) references, and rereads the shard when
it needs the bytes. All passes belong to one plan that reuses the same shuffle files. A row's shard
and position depend only on the data, so recomputing a lost partition yields the same positions.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.llm.texts import AddedColumns, Texts

SHARD_BYTES = 4 * 2**20
ROW_OVERHEAD_BYTES = 64
# Shards are hash-partitioned across tasks, so each task needs several to balance the load.
MIN_SHARDS_PER_TASK = 4


class Shards:
    """Sharded ``documents``, to which :meth:`finish` adds the columns in ``added_schema`` (DDL).

    Rows are hash-partitioned on both id and text, so duplicate texts are spread across shards. Only
    rows with the same id and text are always colocated.
    """

    def __init__(
        self,
        documents: DataFrame,
        text: Column,
        added_schema: str,
        shard_bytes: int = SHARD_BYTES,
    ):
        self._columns = AddedColumns(documents, added_schema)
        total_bytes = (
            documents.agg(F.sum(F.octet_length(text) + ROW_OVERHEAD_BYTES)).first()[0]
            or 0
        )
        n_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_shards = max(total_bytes // shard_bytes, MIN_SHARDS_PER_TASK * n_partitions)
        shard_id = (
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards))
            .cast("int")
            .alias("shard")
        )
        sharded = documents.select(
            *self._columns.carried(), text.alias("text"), shard_id
        )
        self._shards = sharded.repartition(n_partitions, "shard").groupBy("shard")

    def scan(self, func: Callable[[Texts], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each shard's texts and add a ``shard`` column to the output."""

        def process_shard(key: tuple, table: pa.Table) -> pa.Table:
            return _with_shard_id(func(Texts.of(_sort_by_text(table)["text"])), key)

        return self._shards.applyInArrow(process_shard, f"{schema}, shard int")

    def revisit(
        self,
        side_input: DataFrame,
        func: Callable[[Texts, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`scan`, but ``func`` also receives the ``side_input`` rows for its shard."""

        def process_shard(
            key: tuple, table: pa.Table, side_table: pa.Table
        ) -> pa.Table:
            return _with_shard_id(
                func(Texts.of(_sort_by_text(table)["text"]), side_table), key
            )

        return self._shards.cogroup(side_input.groupBy("shard")).applyInArrow(
            process_shard, f"{schema}, shard int"
        )

    def finish(
        self, side_input: DataFrame, func: Callable[[Texts, pa.Table], Sequence]
    ) -> DataFrame:
        """Return the documents with the columns that ``func`` computes from each shard's texts and side input."""
        columns = self._columns

        def process_shard(table: pa.Table, side_table: pa.Table) -> pa.Table:
            [batch] = _sort_by_text(table).combine_chunks().to_batches()
            return pa.table(
                columns.attach(batch, func(Texts.of(batch["text"]), side_table))
            )

        result = self._shards.cogroup(side_input.groupBy("shard")).applyInArrow(
            process_shard, columns.schema
        )
        return columns.restore(result)


def _sort_by_text(table: pa.Table) -> pa.Table:
    return table.sort_by("text")


def _with_shard_id(table: pa.Table, key: tuple) -> pa.Table:
    return table.append_column(
        "shard", pa.array(np.full(len(table), key[0].as_py(), np.int32))
    )
