"""Parquet sinks that overwrite existing data so that reruns are idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class StoredTable:
    """The location, schema and row count of a written table."""

    spark: SparkSession
    path: str
    schema: StructType
    row_count: int

    def read(self) -> DataFrame:
        """Read the table with its known schema, so that even an empty table is readable."""
        return self.spark.read.schema(self.schema).parquet(self.path)


def open_table(spark: SparkSession, path: str) -> StoredTable:
    """Open an existing table, inferring its schema and counting its rows."""
    df = spark.read.parquet(path)
    return StoredTable(spark, path, df.schema, df.count())


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> StoredTable:
    """Overwrite the whole table at ``path``, counting the rows in the same pass.

    If ``partition_by`` is set, the output is partitioned by that column and stale partitions are dropped.
    Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
    """
    observation = Observation()
    output_df = rows.hint("rebalance", partition_by) if partition_by else rows
    (
        output_df.observe(observation, F.count("*").alias("rows"))
        .write.option("partitionOverwriteMode", "static")
        .parquet(path, mode="overwrite", partitionBy=partition_by)
    )
    return StoredTable(rows.sparkSession, path, rows.schema, observation.get["rows"])
