"""Streaming job that records each person's popularity tier changes."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from callsheet.operators.lookup import broadcast_if_small
from callsheet.operators.ordered import with_previous
from callsheet.plans.feed.messages import UPDATE_ORDER, is_delete
from callsheet.rules import popularity_tier
from callsheet.sources.merged import MergedTable
from callsheet.streaming.job import StreamJob
from callsheet.streaming.log import (
    MessageLog,
    changed_on,
    build_id_lookup,
    find_previously_stored_messages,
    get_affected_days,
)
from callsheet.streaming.replay import replay_feed

SCORE_COLUMNS = ("update_id", "person_id", "changed_at", "popularity")
SCORE_SCHEMA = (
    "update_id bigint, person_id bigint, changed_at timestamp_ntz, popularity double"
)
SLOT_MINUTES = 10


class TierChanges(StreamJob):
    """Records each update that changes a person's tier.

    A new score, however late, affects only its own row and the person's next score. All scores
    are logged by event date, and a batch recomputes just those two rows for each message. It
    scans the log from the batch's earliest date onward; a person's tier before that date comes
    from their last recorded change.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._scores = MessageLog(spark, f"{root}/scores", SCORE_SCHEMA)
        # Also stores each person's first score, and tier changes invalidated by a late-arriving score.
        changes_schema = (
            f"{SCORE_SCHEMA}, from_tier string, to_tier string, batch_id bigint"
        )
        self._changes = MergedTable(
            spark,
            f"{root}/changes",
            changes_schema,
            keys=["update_id"],
            order=["batch_id"],
        )

    def read(self) -> DataFrame:
        changes_df = self._changes.read().filter(F.col("from_tier") != F.col("to_tier"))
        return changes_df.select(
            "update_id", "person_id", "changed_at", "from_tier", "to_tier", "popularity"
        )

    def _writer(self, landing_dir: str) -> DataStreamWriter:
        return (
            self._watch_table(landing_dir, "person_updates")
            .filter(~is_delete() & F.col("popularity").isNotNull())
            .select(*SCORE_COLUMNS)
            .writeStream.foreachBatch(self.process)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log one micro-batch of scores and recompute the tier changes it can affect.

        The batch's files are read once. All new scores are needed, so only historical ones are pruned.
        """
        batch_df = build_id_lookup(batch_df.select(*SCORE_COLUMNS))
        if not (affected_days := get_affected_days(batch_df)):
            return
        has_history = bool(self._scores.days())
        existing_df = find_previously_stored_messages(
            self._scores.read(affected_days), batch_df, batch_id
        )
        added_df = self._scores.add(
            batch_df, batch_id, affected_days, existing_df, reuse=True
        ).select(*SCORE_COLUMNS)
        scores_df = added_df.filter(F.col("person_id").isNotNull()).withColumn(
            "is_new", F.lit(True)
        )
        if has_history:
            adjacent_df = _around(
                batch_df, self._older_scores(batch_id, affected_days[0])
            )
            scores_df = scores_df.unionByName(
                adjacent_df.withColumn("is_new", F.lit(False))
            )
        self._changes.merge(
            _find_tier_revisions(scores_df).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
        )

    def _older_scores(self, batch_id: int, first_day: datetime.date) -> DataFrame:
        """Return earlier batches' scores from ``first_day`` onward, plus recorded changes before that day."""
        logged_df = self._scores.read(
            [day for day in self._scores.days() if day >= first_day]
        )
        prior_changes_df = (
            self._changes.revisions()
            .filter(changed_on() < first_day)
            .select(*SCORE_COLUMNS)
        )
        return (
            logged_df.filter(F.col("batch_id") != batch_id)
            .select(*SCORE_COLUMNS)
            .union(prior_changes_df)
        )


def stream_tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed and return every tier change."""
    return replay_feed(spark, tables_dir, TierChanges)


def _time_slot() -> Column:
    epoch_hour = F.unix_date(changed_on()).cast("bigint") * 24 + F.hour("changed_at")
    return F.floor((epoch_hour * 60 + F.minute("changed_at")) / SLOT_MINUTES)


def _around(batch_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """For each person in the batch, return scores in affected time slots and the first and last of each gap.

    Gaps are aggregated before the shuffle, so even a long history costs two rows per gap. Grouping by a
    struct key keeps the aggregation out of the join's tasks, so Spark can still split a skewed join key.
    """
    slots_df = broadcast_if_small(
        batch_df.groupBy("person_id").agg(F.collect_set(_time_slot()).alias("slots"))
    )
    gap_index = F.size(F.filter("slots", lambda batch_slot: batch_slot < F.col("slot")))
    is_affected = F.array_contains("slots", F.col("slot"))
    group_key = F.struct(
        "person_id",
        F.when(is_affected, F.col("update_id")),
        F.when(~is_affected, gap_index),
    )
    score = F.struct(*UPDATE_ORDER, "popularity")
    return (
        scores_df.withColumn("slot", _time_slot())
        .join(slots_df, "person_id")
        .groupBy(group_key.alias("stretch"))
        .agg(F.array_distinct(F.array(F.min(score), F.max(score))).alias("ends"))
        .select("stretch.person_id", F.inline("ends"))
    )


def _find_tier_revisions(scores_df: DataFrame) -> DataFrame:
    """Return new scores that change the tier, and existing scores that now directly follow a new one."""
    state = F.struct(popularity_tier().alias("tier"), "is_new")
    is_change = ~F.col("to_tier").eqNullSafe(F.col("from_tier"))
    return (
        with_previous(scores_df, ["person_id"], UPDATE_ORDER, state, "previous")
        .withColumns(
            {"from_tier": F.col("previous.tier"), "to_tier": popularity_tier()}
        )
        .filter(F.when(F.col("is_new"), is_change).otherwise(F.col("previous.is_new")))
        .select(*SCORE_COLUMNS, "from_tier", "to_tier")
    )
