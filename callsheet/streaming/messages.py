"""Streaming jobs that process each feed message exactly once, including late and duplicate arrivals."""

import datetime
from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from callsheet.operators.aggregates import latest_per_key
from callsheet.operators.lookup import broadcast_if_small
from callsheet.plans.feed.messages import is_valid_upsert, is_delete, is_late
from callsheet.rules import DEPARTMENT, LABEL_COLUMNS, clean, is_complete
from callsheet.session import run_concurrently
from callsheet.sources.merged import MergedTable
from callsheet.sources.tables import SCHEMAS
from callsheet.streaming.job import StreamJob
from callsheet.streaming.log import (
    MessageLog,
    build_id_lookup,
    find_previously_stored_messages,
    get_affected_days,
)
from callsheet.streaming.replay import replay_feed
from callsheet.workspace import checkpoint

HOURLY_GROUP_KEYS = ["hour_start", DEPARTMENT]
HOURLY_SUM_COLUMNS = ("on_time_count", "late_count", "score_count", "score_sum")


class MessageRouter(StreamJob):
    """Deduplicates messages and appends each full record to ``cleaned``, ``deleted`` or ``rejected``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        message_schema = SCHEMAS["person_updates"]
        labelled_schema = (
            f"{message_schema}, gender_label string, popularity_tier string"
        )
        self.outputs = {
            "cleaned": MessageLog(spark, f"{root}/cleaned", labelled_schema),
            "deleted": MessageLog(spark, f"{root}/deleted", message_schema),
            "rejected": MessageLog(spark, f"{root}/rejected", message_schema),
        }

    def read(self) -> DataFrame:
        return self._stored()

    def _writer(self, landing_dir: str) -> DataStreamWriter:
        return self._watch_table(
            landing_dir, "person_updates"
        ).writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Route one micro-batch. Duplicates share a route, so each output is deduplicated independently.

        Predicate pushdown and column pruning do not reach a micro-batch's scan: every use decodes its
        files in full. Only the cleaned route rescans them; everything else uses a masked copy.
        """
        masked_df = build_id_lookup(_mask_valid_upserts(batch_df))
        dfs_by_route = {
            "cleaned": clean(batch_df.filter(~is_delete())),
            "deleted": masked_df.filter(is_delete()),
            "rejected": masked_df.filter(~is_delete() & ~is_complete()),
        }
        days = get_affected_days(masked_df)
        existing_by_route = self._known_by_route(masked_df, batch_id, days)
        writes = (
            partial(
                self.outputs[route].add,
                df,
                batch_id,
                days,
                existing_by_route.get(route),
            )
            for route, df in dfs_by_route.items()
        )
        run_concurrently(self.spark, writes)

    def _stored(self, days: Collection[datetime.date] | None = None) -> DataFrame:
        route_dfs = (
            log.read(days).withColumn("route", F.lit(route))
            for route, log in self.outputs.items()
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), route_dfs
        )

    def _known_by_route(
        self, masked_df: DataFrame, batch_id: int, days: Collection[datetime.date]
    ) -> dict[str, DataFrame]:
        """Return the batch's update IDs already stored in each output, using one join for all outputs."""
        if not any(log.has_any(days) for log in self.outputs.values()):
            return {}
        stored_df = self._stored(days).select("update_id", "batch_id", "route")
        # Regardless of output size, the duplicates need no more partitions than the batch has.
        existing_df = checkpoint(
            find_previously_stored_messages(stored_df, masked_df, batch_id)
        ).coalesce(masked_df.rdd.getNumPartitions())
        return {
            route: existing_df.filter(F.col("route") == route) for route in self.outputs
        }


class HourlyActivity(StreamJob):
    """Counts updates per department and event-time hour; late updates are counted separately.

    There is no watermark, so windows never close: each batch increments the totals of its affected hours.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        key_schema = f"hour_start timestamp_ntz, {DEPARTMENT} string"
        sums_schema = "on_time_count bigint, late_count bigint, score_count bigint, score_sum double"
        update_schema = f"update_id bigint, changed_at timestamp_ntz, {DEPARTMENT} string, popularity double"
        self._updates = MessageLog(
            spark, f"{root}/updates", f"{update_schema}, is_late boolean"
        )
        totals_schema = f"{key_schema}, {sums_schema}, batch_id bigint"
        self._hours = MergedTable(
            spark,
            f"{root}/hours",
            totals_schema,
            keys=HOURLY_GROUP_KEYS,
            order=["batch_id"],
        )

    def read(self) -> DataFrame:
        avg_popularity = F.try_divide("score_sum", "score_count").alias(
            "avg_popularity"
        )
        return self._hours.read().select(
            *HOURLY_GROUP_KEYS, "on_time_count", "late_count", avg_popularity
        )

    def _writer(self, landing_dir: str) -> DataStreamWriter:
        return (
            self._watch_table(landing_dir, "person_updates")
            .filter(is_valid_upsert())
            .select(
                "update_id",
                "changed_at",
                DEPARTMENT,
                "popularity",
                is_late().alias("is_late"),
            )
            .writeStream.foreachBatch(self.process)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log one micro-batch and add its new messages to the hourly totals. Retries are idempotent."""
        days = get_affected_days(batch_df)
        self._updates.add(batch_df, batch_id, days)
        late = F.col("is_late")
        on_time_score = F.when(~F.col("is_late"), F.col("popularity"))
        increments_df = checkpoint(
            self._updates.read(days)
            .filter(F.col("batch_id") == batch_id)
            .groupBy(
                F.window("changed_at", "1 hour")["start"].alias("hour_start"),
                DEPARTMENT,
            )
            .agg(
                F.count_if(~late),
                F.count_if(late),
                F.count(on_time_score),
                F.sum(on_time_score),
            )
            .toDF(*HOURLY_GROUP_KEYS, *HOURLY_SUM_COLUMNS)
        )
        affected_df = self._hours.revisions().join(
            broadcast_if_small(increments_df.select(*HOURLY_GROUP_KEYS)),
            HOURLY_GROUP_KEYS,
            "left_semi",
        )
        totals_df = (
            latest_per_key(affected_df, HOURLY_GROUP_KEYS, ["batch_id"])
            .unionByName(increments_df, allowMissingColumns=True)
            .groupBy(*HOURLY_GROUP_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in HOURLY_SUM_COLUMNS),
                F.max("batch_id").alias("batch_id"),
            )
            .filter(~F.col("batch_id").eqNullSafe(batch_id))
        )
        self._hours.merge(
            totals_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )


def stream_update_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed and return the deduplicated messages with their routes and labels."""
    messages_df = replay_feed(spark, tables_dir, MessageRouter)
    return messages_df.select(
        "update_id", "person_id", "changed_at", "route", *LABEL_COLUMNS
    )


def stream_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed and return update counts and mean scores per hour and department."""
    return replay_feed(spark, tables_dir, HourlyActivity)


def _mask_valid_upserts(batch_df: DataFrame) -> DataFrame:
    """Null all but the ID and event time of valid upserts so they match no route; keep other rows intact."""
    keys = "update_id", "changed_at"
    masked_cols = (
        F.when(~is_valid_upsert(), F.col(name)).alias(name)
        for name in batch_df.columns
        if name not in keys
    )
    return batch_df.select(*keys, *masked_cols)
