"""A log that stores each feed message exactly once and serves as a stream's deduplication state.

Messages can arrive arbitrarily late, so a streaming ``dropDuplicates`` would have to keep every ID
in its state store forever. However, a duplicate matches its original in every column and so falls
in the same date partition. Each micro-batch scans only the stored IDs in its affected partitions
and shuffles only the IDs present in the batch.
"""

import datetime
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.operators.aggregates import distinct_dates
from callsheet.operators.lookup import MAX_BROADCAST_BYTES, broadcast_if_small
from callsheet.operators.ranking import top_per_group
from callsheet.sources.daily import DailyTable
from callsheet.workspace import checkpoint

CHANGED_ON = "changed_on"


def changed_on() -> Column:
    """Return a message's event date, derived from ``changed_at``."""
    return F.col("changed_at").cast("date")


def get_affected_days(batch_df: DataFrame) -> list[datetime.date]:
    """Return the sorted, distinct event dates in a batch."""
    return distinct_dates(batch_df, changed_on())


def build_id_lookup(messages_df: DataFrame) -> DataFrame:
    """Materialize ``messages_df`` for :func:`find_previously_stored_messages` and other consumers.

    Only the ID column is ever broadcast, so the size limit is scaled by the column count.
    """
    return broadcast_if_small(
        messages_df, len(messages_df.columns) * MAX_BROADCAST_BYTES
    )


def find_previously_stored_messages(
    stored_df: DataFrame, lookup_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return messages stored by earlier batches whose IDs are in ``lookup_df`` (see :func:`build_id_lookup`)."""
    # Avoid a semi join: Spark would run it once per union branch and sort all the IDs each time.
    return lookup_df.select("update_id").join(
        stored_df.filter(F.col("batch_id") < batch_id), "update_id"
    )


class MessageLog(DailyTable):
    """A table of messages with the given ``schema``, partitioned by event date and batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(
            spark, path, CHANGED_ON, f"{schema}, {CHANGED_ON} date, batch_id bigint"
        )

    def has_any(self, days: Collection[datetime.date]) -> bool:
        """Return whether the log has a partition for any of ``days``."""
        return not set(days).isdisjoint(self.days())

    def add(
        self,
        batch_df: DataFrame,
        batch_id: int,
        days: Collection[datetime.date],
        previously_stored_df: DataFrame | None = None,
        reuse: bool = False,
    ) -> DataFrame:
        """Deduplicate the batch against the log, then store and return the new messages.

        ``days`` is the batch's :func:`get_affected_days` result. If already computed, pass the
        :func:`find_previously_stored_messages` result as ``previously_stored_df`` to save a pass over
        the batch. Set ``reuse`` to checkpoint the returned messages so later use does not recompute them.
        A batch retried after a restart overwrites the output of its first attempt.
        """
        occurrences_df = batch_df.withColumns(
            {CHANGED_ON: changed_on(), "batch_id": F.lit(batch_id)}
        )
        if self.has_any(days):
            if previously_stored_df is None:
                previously_stored_df = find_previously_stored_messages(
                    self.read(days),
                    build_id_lookup(batch_df.select("update_id")),
                    batch_id,
                )
            occurrences_df = occurrences_df.unionByName(
                previously_stored_df.select("update_id", "batch_id"),
                allowMissingColumns=True,
            )
        first_seen_df = top_per_group(occurrences_df, ["update_id"], ["batch_id"], 1)
        new_messages_df = first_seen_df.filter(F.col("batch_id") == batch_id).select(
            self.schema.names
        )
        if reuse:
            new_messages_df = checkpoint(new_messages_df)
        self.replace_parts(new_messages_df, "batch_id")
        return new_messages_df
