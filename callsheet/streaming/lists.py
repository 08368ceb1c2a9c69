"""Streaming jobs for the people dataset: CSV ingestion and live department statistics."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from callsheet.operators.aggregates import MEASURES_SCHEMA, score_stats
from callsheet.operators.checks import check_columns
from callsheet.plans.exports.archive import export_date, file_id, restore_exports
from callsheet.plans.exports.loading import has_person_columns, read_people
from callsheet.rules import DEPARTMENT, PERSON_COLUMNS, clean, is_complete
from callsheet.sources.csv_files import CsvFiles
from callsheet.sources.departments import read_by_department, encode_partition_values
from callsheet.sources.files import LISTING_SCHEMA, Folder
from callsheet.sources.tables import SCHEMAS, read_table
from callsheet.sources.versioned import VersionedTable
from callsheet.streaming.job import STATE_PARTITIONS_SETTING, StreamJob
from callsheet.streaming.replay import replay_folders, replay_rows
from callsheet.workspace import work_folder

_SOURCE_SCHEMA = "export_date date, file_id bigint"


class CsvIngest(StreamJob):
    """Cleans incoming CSV files and loads them exactly once into a table partitioned by department.

    A streaming CSV source applies one schema to all files, so this job streams only the paths
    of new files and parses each file using its own header. Each micro-batch writes to its own
    subpartitions, which are overwritten on retry.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = Folder(spark, f"{root}/cleaned")
        self._refused = Folder(spark, f"{root}/refused")
        self._table.make()
        self._refused.make()

    def read(self) -> DataFrame:
        schema = f"{_SOURCE_SCHEMA}, {SCHEMAS['people']}, gender_label string, popularity_tier string"
        return read_by_department(
            self.spark, self._table.path, StructType.fromDDL(schema)
        )

    def refused(self) -> DataFrame:
        """Return the rejected files and the columns missing from their headers."""
        schema = (
            f"{_SOURCE_SCHEMA}, path string, missing_columns string, batch_id bigint"
        )
        return self.spark.read.schema(schema).parquet(self._refused.path)

    def _writer(self, landing_dir: str) -> DataStreamWriter:
        files_df = (
            self._watcher()
            .format("binaryFile")
            .schema(LISTING_SCHEMA)
            .load(landing_dir)
        )
        return files_df.select("path").writeStream.foreachBatch(self._load)

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for (path,) in batch_df.collect()
        ]
        if not escaped_paths:
            return
        csv_files = CsvFiles(self.spark, *escaped_paths)
        people_df = read_people(
            csv_files, export_date(), file_id(), where=has_person_columns()
        )
        (
            encode_partition_values(clean(people_df))
            .hint("rebalance", DEPARTMENT)
            .withColumn("batch_id", F.lit(batch_id))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self._table.path, mode="overwrite", partitionBy=[DEPARTMENT, "batch_id"]
            )
        )
        (
            check_columns(csv_files.headers, PERSON_COLUMNS)
            .filter(~F.col("passed"))
            .select(export_date(), file_id(), "path", "missing_columns")
            .write.parquet(
                self._refused.child(f"batch_id={batch_id}"), mode="overwrite"
            )
        )


class LiveDepartmentStats(StreamJob):
    """Keeps the department report up to date as people records arrive."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._report = VersionedTable(
            spark, f"{root}/report", f"{DEPARTMENT} string, {MEASURES_SCHEMA}"
        )

    def read(self) -> DataFrame:
        return self._report.read()

    def _settings(self) -> dict[str, str]:
        """Use few state partitions, since state is one row per department regardless of input size."""
        return {STATE_PARTITIONS_SETTING: "4"}

    def _writer(self, landing_dir: str) -> DataStreamWriter:
        stats_df = score_stats(
            self._watch_table(landing_dir, "people").filter(is_complete()), DEPARTMENT
        )
        return stats_df.writeStream.outputMode("complete").foreachBatch(
            lambda report_df, _: self._report.replace(report_df)
        )


def stream_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the archived exports as a stream, date by date, and return the cleaned table."""
    job = CsvIngest(spark, work_folder(spark, "stream"))
    cleaned_df = replay_folders(
        job, partial(restore_exports, read_table(spark, tables_dir, "export_lines"))
    )
    print(f"Refused files are listed in {job.root}/refused")
    return cleaned_df


def stream_department_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the people table in random order and return the final department report."""
    job = LiveDepartmentStats(spark, work_folder(spark, "stream"))
    return replay_rows(job, read_table(spark, tables_dir, "people"), F.rand(seed=0))
