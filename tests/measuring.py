"""Helpers for collecting task metrics from Spark's status store."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def track_shuffle_reads(spark: SparkSession) -> AbstractContextManager[list[list[int]]]:
    """Yield a list that is populated on exit with each task's shuffle read record count, grouped by stage."""
    return _track_task_metric(
        spark, lambda metrics: metrics.shuffleReadMetrics().recordsRead()
    )


def track_file_reads(spark: SparkSession) -> AbstractContextManager[list[list[int]]]:
    """Like :func:`track_shuffle_reads`, but count the records scanned from files."""
    return _track_task_metric(
        spark, lambda metrics: metrics.inputMetrics().recordsRead()
    )


@contextmanager
def _track_task_metric(
    spark: SparkSession, figure: Callable[[JavaObject], int]
) -> Iterator[list[list[int]]]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        task_metrics = (
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        )
        stage_metrics.append([figure(metrics) for metrics in task_metrics] or [0])
