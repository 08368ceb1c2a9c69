"""Compact the small files that daily appends create in each department partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsheet.operators.aggregates import distinct_dates
from callsheet.operators.checks import check_counts_match, enforce
from callsheet.operators.lookup import broadcast_if_small
from callsheet.plans.archive.snapshots import DAY
from callsheet.rules import DEPARTMENT, is_complete
from callsheet.sources.departments import (
    encoded_schema,
    encode_partition_values,
    decode_partition_values,
)
from callsheet.sources.files import LISTING_SCHEMA, Folder
from callsheet.sources.tables import read_table
from callsheet.sources.versioned import ADDED, VersionedTable
from callsheet.workspace import checkpoint, work_folder

TARGET_FILE_BYTES = 128 * 2**20
ROWS_PER_LOADING_TASK = 2_000_000
# Manifest in a compaction's output folder that lists the files it replaces, one per line.
REPLACES_MARKER = "_REPLACES"


class DepartmentArchive:
    """A table with ``schema`` stored under ``root``. Each commit is partitioned by department."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self._writes = VersionedTable(spark, root, encoded_schema(schema))

    def read(self) -> DataFrame:
        """Read the rows as stored, without opening replaced files. See :func:`decode_partition_values`."""
        return self._scan(self._writes.folders()).filter(self._is_current())

    def files(self) -> DataFrame:
        """List each active ``file``, its partition ``folder`` and its size in ``bytes``, using only metadata."""
        reader = self._reader().format("binaryFile").option("recursiveFileLookup", True)
        active_files_df = (
            reader.schema(LISTING_SCHEMA)
            .load(self._writes.folders())
            .filter(self._is_current())
        )
        return active_files_df.select(
            _file().alias("file"), _folder(), F.col("length").alias("bytes")
        )

    def append_days(self, df: DataFrame) -> None:
        """Atomically append the days that are not stored yet. Each file holds a single day."""
        stored_days = self._writes.days()
        if not (new_days := set(distinct_dates(df, DAY)) - stored_days):
            return
        df = df.filter(F.col(DAY).isin(new_days))
        task_counts_df = df.groupBy(DAY).agg(
            F.ceil(F.count("*") / ROWS_PER_LOADING_TASK).alias("tasks")
        )
        repartitioned_df = _deal_out(
            encode_partition_values(df), DAY, task_counts_df, F.xxhash64("entry_id")
        )
        with self._writes.draft(kind=ADDED, days=stored_days | new_days) as folder:
            repartitioned_df.write.partitionBy(DEPARTMENT).parquet(folder)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge each partition's files under half of ``target_bytes`` into files of up to about ``target_bytes``.

        Larger files and partitions with no new small files are not read. The compacted files are
        committed only if every partition's row count and checksum match the source.

        Raises:
            CheckFailed: if the compacted data differs; the original files then remain active.
        """
        compaction_names = [
            folder.path.rpartition("/")[2] for folder in self._compactions()
        ]
        is_new = ~F.substring_index("file", "/", 1).isin(compaction_names)
        small_files_df = checkpoint(
            self.files().filter(F.col("bytes") < target_bytes / 2)
        )
        needs_compaction = ((F.count("*") > 1) & F.bool_or(is_new)).alias("is_due")
        stats_df = small_files_df.groupBy("folder").agg(
            F.ceil(F.sum("bytes") / target_bytes).alias("tasks"), needs_compaction
        )
        task_counts_df = stats_df.filter("is_due")
        # Safe to collect: listing the table has already loaded these file names on the driver.
        source_files = [
            name
            for (name,) in small_files_df.join(task_counts_df, "folder")
            .select("file")
            .collect()
        ]
        if not source_files:
            return

        source_df = self._scan(self._writes.folders()).filter(
            _file().isin(source_files)
        )
        salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        repartitioned_df = _deal_out(
            source_df.select("*", _folder()), "folder", task_counts_df, salt
        ).drop("folder")
        with self._writes.draft(kind=ADDED, days=self._writes.days()) as folder:
            repartitioned_df.write.partitionBy(DEPARTMENT).parquet(folder)
            output_checksums_df = _content(self._scan([folder]), "after")
            checksums_df = _content(source_df, "before").join(
                output_checksums_df, DEPARTMENT, "full"
            )
            enforce(check_counts_match(checksums_df, "before", "after"), "rows_changed")
            Folder(self.spark, folder).write_lines(REPLACES_MARKER, source_files)

    def _reader(self) -> DataFrameReader:
        """Return a reader that allows partitions under multiple base paths, which Spark rejects by default."""
        return self.spark.read.option("ignoreInvalidPartitionPaths", True)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self._reader().schema(self._writes.schema).parquet(*folders)

    def _compactions(self) -> list[Folder]:
        folders = (Folder(self.spark, path) for path in self._writes.folders())
        return [folder for folder in folders if folder.has(REPLACES_MARKER)]

    def _is_current(self) -> Column:
        return ~_file().isin(
            [
                name
                for folder in self._compactions()
                for name in folder.read_lines(REPLACES_MARKER)
            ]
        )


def partition_compaction(
    spark: SparkSession, tables: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the cleaned archive as daily files, compact it, and return statistics per department partition."""
    cleaned_df = read_table(spark, tables, "people_daily").filter(is_complete())
    archive = DepartmentArchive(spark, work_folder(spark, "archive"), cleaned_df.schema)
    archive.append_days(cleaned_df)
    counts_before_df = (
        archive.files().groupBy("folder").agg(F.count("*").alias("files_before"))
    )
    archive.compact(target_bytes)
    counts_after_df = (
        archive.files().groupBy("folder").agg(F.count("*").alias("files_after"))
    )
    return (
        decode_partition_values(archive.read().select("*", _folder()))
        .groupBy("folder", DEPARTMENT)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(DAY).alias("day_count"),
            F.avg("popularity").alias("avg_popularity"),
        )
        .join(counts_before_df.join(counts_after_df, "folder"), "folder")
        .drop("folder")
    )


def _file() -> Column:
    """Return the file path relative to the table root: ``<commit>/<partition>/<file name>``."""
    return F.substring_index("_metadata.file_path", "/", -3)


def _folder() -> Column:
    return F.split_part(_file(), F.lit("/"), F.lit(2)).alias("folder")


def _content(df: DataFrame, name: str) -> DataFrame:
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(20, 0)"))
    return df.groupBy(DEPARTMENT).agg(F.struct(F.count("*"), checksum).alias(name))


def _deal_out(
    df: DataFrame, key: str, task_counts_df: DataFrame, salt: Column
) -> DataFrame:
    """Repartition so each ``key`` value gets ``tasks`` dedicated partitions, with rows distributed by ``salt``."""
    running_total = F.sum("tasks").over(Window.orderBy(key))
    ranges_df = broadcast_if_small(
        task_counts_df.select(
            key, F.col("tasks").alias("_tasks"), running_total.alias("_last")
        )
    )
    num_partitions = ranges_df.agg(F.max("_last")).first()[0] or 1
    partition_id = (F.col("_last") - 1 - F.pmod("_draw", "_tasks")).cast("int")
    return (
        df.withColumn("_draw", salt)
        .join(ranges_df, key)
        .repartitionById(num_partitions, partition_id)
        .select(df.columns)
    )
