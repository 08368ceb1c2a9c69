"""Base class and settings for streaming jobs that watch a landing directory and resume from a checkpoint."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from callsheet.sources.tables import SCHEMAS

MAX_FILES_PER_BATCH = 10_000
# By default Spark ignores a file that is over a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"

# A stream has one state store per shuffle partition, fixed for the lifetime of its checkpoint.
# Every store commits in every micro-batch, regardless of its size.
STATE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# RocksDB keeps state on disk rather than on the heap, and uploads only each batch's changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs under ``root``.

    A job restarted with the same root resumes from its checkpoint. Spark then replays the
    in-progress micro-batch, so every job's writes must be idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, landing_dir: str) -> DataStreamWriter:
        """Build the stream from ``landing_dir`` to the job's sink."""

    def start(
        self, landing_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available files and stop, or keep running at a ``trigger_interval`` like "1 minute"."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(landing_dir).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        with _temporary_settings(self.spark, self._settings()):
            return writer.trigger(**trigger).start()

    def catch_up(self, landing_dir: str) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start(landing_dir).awaitTermination()

    def _settings(self) -> dict[str, str]:
        """Return the session config overrides for this stream."""
        return {}

    def _watcher(self) -> DataStreamReader:
        return self.spark.readStream.options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=MAX_FILES_PER_BATCH,
            maxFileAge=MAX_FILE_AGE,
        )

    def _watch_table(self, landing_dir: str, table_name: str) -> DataFrame:
        return self._watcher().schema(SCHEMAS[table_name]).parquet(landing_dir)


def unbounded_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for state that never expires, using RocksDB unless the session overrides it.

    Local mode caps state partitions at the core count. A cluster keeps its count, as it may scale out.
    """
    settings = {
        key: spark.conf.get(key, value) for key, value in ROCKSDB_STATE_SETTINGS.items()
    }
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        settings[STATE_PARTITIONS_SETTING] = str(
            min(int(spark.conf.get(STATE_PARTITIONS_SETTING)), sc.defaultParallelism)
        )
    return settings


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config while a stream starts and takes its own copy."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
