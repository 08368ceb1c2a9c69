"""A merge-on-read table with one row per key, designed for frequent small upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callsheet.operators.aggregates import latest_per_key
from callsheet.sources.versioned import VersionedTable

MERGES_BETWEEN_COMPACTIONS = 16


class MergedTable:
    """Keeps the latest row per key by ``order``, so stale and duplicate rows have no effect.

    Rewriting the table for every small upsert would be too expensive. Changes are instead
    appended as deltas and deduplicated on read, and the table is compacted after
    ``rewrite_after`` merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        rewrite_after: int = MERGES_BETWEEN_COMPACTIONS,
    ):
        self._table = VersionedTable(spark, root, schema)
        self._keys = keys
        self._order = order
        self._rewrite_after = rewrite_after

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._table.replace(df)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, inserting new keys and updating existing ones."""
        if len(self._table.folders()) < self._rewrite_after:
            self._table.append(self._latest(updates_df))
        else:
            self.replace(self._latest(self._table.read().unionByName(updates_df)))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._table.read())

    def revisions(self) -> DataFrame:
        """Read without deduplicating to avoid a shuffle. The result may include superseded rows."""
        return self._table.read()

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, self._order)
