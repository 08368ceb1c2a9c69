"""Streaming jobs that track per-person state and tolerate late and duplicate messages.

A single person can be a hot key, so no job collects all of a person's messages in one task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from callsheet.operators.ranking import top_per_group
from callsheet.plans.feed.messages import (
    UPDATE_ORDER,
    is_valid_upsert,
    is_delete,
    last_updates,
)
from callsheet.rules import (
    DEPARTMENT,
    LEADERS_PER_DEPARTMENT,
    PERSON_COLUMNS,
    leader_order,
)
from callsheet.sources.merged import MERGES_BETWEEN_COMPACTIONS, MergedTable
from callsheet.sources.tables import SCHEMAS
from callsheet.sources.versioned import VersionedTable
from callsheet.streaming.job import StreamJob, unbounded_state_settings
from callsheet.streaming.replay import replay_feed
from callsheet.workspace import checkpoint

SHORTLIST_LENGTH = 200


def last_update_table(
    spark: SparkSession, root: str, rewrite_after: int = MERGES_BETWEEN_COMPACTIONS
) -> MergedTable:
    """Return a table that stores the latest message for each person, including deletes."""
    return MergedTable(
        spark,
        root,
        SCHEMAS["person_updates"],
        ["person_id"],
        UPDATE_ORDER,
        rewrite_after,
    )


class CurrentPeople(StreamJob):
    """Maintains every person's current state. An older update cannot undo a delete."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rewrite_after: int = MERGES_BETWEEN_COMPACTIONS,
    ):
        super().__init__(spark, root)
        self._persons = last_update_table(spark, f"{root}/persons", rewrite_after)

    def read(self) -> DataFrame:
        active_df = self._persons.read().filter(~is_delete())
        return active_df.select("person_id", "update_id", "changed_at", *PERSON_COLUMNS)

    def _writer(self, landing_dir: str) -> DataStreamWriter:
        return self._watch_table(
            landing_dir, "person_updates"
        ).writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of messages into the stored table."""
        self._persons.merge(batch_df)


class LiveLeaders(StreamJob):
    """Maintains each department's top three through score drops, department changes and deletes.

    The leaderboard is stored as a longer shortlist that ends in a cutoff row unless it covers
    the whole department. It includes everyone ranked above the cutoff, so a batch only needs to
    rank the shortlist and the people it changed. The full table is scanned only when enough
    people drop out that a cutoff row reaches the top three.
    """

    _ENTRY = (DEPARTMENT, "person_id", "name", "original_name", "popularity")

    def __init__(
        self, spark: SparkSession, root: str, shortlist_length: int = SHORTLIST_LENGTH
    ):
        super().__init__(spark, root)
        self._length = max(shortlist_length, LEADERS_PER_DEPARTMENT)
        self._persons = last_update_table(spark, f"{root}/persons")
        self._board = VersionedTable(
            spark,
            f"{root}/board",
            f"{DEPARTMENT} string, person_id bigint, name string, original_name string, "
            "popularity double, is_cutoff boolean, row_number int",
        )

    def read(self) -> DataFrame:
        leaders_df = self._board.read().filter(
            F.col("row_number") <= LEADERS_PER_DEPARTMENT
        )
        return leaders_df.select(
            DEPARTMENT, "row_number", "person_id", "name", "popularity"
        )

    def _settings(self) -> dict[str, str]:
        return unbounded_state_settings(self.spark)

    def _writer(self, landing_dir: str) -> DataStreamWriter:
        changed_df = last_updates(self._watch_table(landing_dir, "person_updates"))
        return changed_df.writeStream.outputMode("update").foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Replace the leaderboard, given the latest message for each person affected by a micro-batch."""
        changed_df = checkpoint(batch_df)
        self._persons.merge(changed_df)
        leaderboard_df = checkpoint(
            self._shortlist(
                self._still_listed(changed_df).unionByName(self._entries(changed_df))
            )
        )
        if not leaderboard_df.filter(
            F.col("is_cutoff") & (F.col("row_number") <= LEADERS_PER_DEPARTMENT)
        ).isEmpty():
            leaderboard_df = self._shortlist(self._entries(self._persons.read()))
        self._board.replace(leaderboard_df)

    def _entries(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.filter(is_valid_upsert()).select(
            *self._ENTRY, F.lit(False).alias("is_cutoff")
        )

    def _still_listed(self, changed_df: DataFrame) -> DataFrame:
        """Return the stored shortlist without changed people. Cutoff rows are kept as rank boundaries."""
        is_outdated = (F.col("person_id") == F.col("changed_id")) & ~F.col("is_cutoff")
        changed_ids_df = changed_df.select(F.col("person_id").alias("changed_id"))
        return (
            self._board.read()
            .drop("row_number")
            .join(changed_ids_df, is_outdated, "left_anti")
        )

    def _shortlist(self, entries_df: DataFrame) -> DataFrame:
        order_by = [*leader_order(), "person_id", "is_cutoff"]
        rank = F.col("row_number")
        ranked_df = top_per_group(entries_df, [DEPARTMENT], order_by, self._length + 1)
        ranked_df = ranked_df.withColumn(
            "is_cutoff", F.col("is_cutoff") | (rank > self._length)
        )
        cutoff_rank = F.min(F.when(F.col("is_cutoff"), rank)).over(
            Window.partitionBy(DEPARTMENT)
        )
        return (
            ranked_df.withColumn("end", cutoff_rank)
            .filter(rank <= F.coalesce("end", rank))
            .drop("end")
        )


def stream_current_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into an empty table and return each person's current state."""
    return replay_feed(spark, tables_dir, CurrentPeople)


def stream_top_three_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed and return each department's top three by current score."""
    return replay_feed(spark, tables_dir, LiveLeaders)
