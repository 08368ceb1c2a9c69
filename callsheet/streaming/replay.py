"""Replay historical data through a streaming job to backfill its tables or test it before going live."""

import math
from collections.abc import Callable
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.sources.files import Folder
from callsheet.sources.tables import read_table
from callsheet.streaming.job import StreamJob
from callsheet.workspace import scratch_folder, work_folder

NUM_DELIVERIES = 3


def replay_folders(
    job: StreamJob, write_partitions: Callable[[str], None]
) -> DataFrame:
    """Replay the ``key=value`` partition directories from ``write_partitions`` in several deliveries.

    The job is started for each delivery and stops after it, so every batch but the first
    resumes from the checkpoint. Returns the job's result.
    """
    with scratch_folder(job.spark, "replay") as root:
        staging_dir = Folder(job.spark, f"{root}/waiting")
        landing_dir = Folder(job.spark, f"{root}/landing")
        write_partitions(staging_dir.path)
        landing_dir.make()
        partitions = [name for name in staging_dir.names() if "=" in name]
        for delivery in batched(
            partitions, max(math.ceil(len(partitions) / NUM_DELIVERIES), 1)
        ):
            for name in delivery:
                staging_dir.move(name, landing_dir.child(name))
            job.catch_up(landing_dir.path)
    return job.read()


def replay_rows(job: StreamJob, df: DataFrame, progress: Column) -> DataFrame:
    """Replay ``df`` as Parquet files, bucketed into deliveries by ``progress``, which ranges from 0 to 1."""
    delivery = F.least(F.floor(progress * NUM_DELIVERIES), F.lit(NUM_DELIVERIES - 1))
    return replay_folders(
        job, df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet
    )


def replay_feed(
    spark: SparkSession, tables_dir: str, job_type: type[StreamJob]
) -> DataFrame:
    """Run a new job over the stored change feed in arrival order."""
    updates_df = read_table(spark, tables_dir, "person_updates")
    received_ts = F.unix_seconds(F.col("received_at").cast("timestamp"))
    min_ts, max_ts = (
        updates_df.agg(F.min(received_ts), F.max(received_ts)).fillna(0).first()
    )
    job = job_type(spark, work_folder(spark, "stream"))
    return replay_rows(
        job, updates_df, (received_ts - min_ts) / max(max_ts - min_ts, 1)
    )
