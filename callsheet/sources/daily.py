"""Date-partitioned Parquet tables whose partitions can be overwritten independently."""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsheet.sources.files import Folder


class DailyTable:
    """A table at ``path`` partitioned by the date column ``day``."""

    def __init__(
        self, spark: SparkSession, path: str, day: str, schema: StructType | str
    ):
        self.spark = spark
        self.path = path
        self.day = day
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)
        self._folder.make()

    def days(self) -> list[datetime.date]:
        """List the partition dates. A partition appears only after its write has finished."""
        parsed_names = (name.partition("=") for name in self._folder.names())
        return [
            datetime.date.fromisoformat(value)
            for key, _, value in parsed_names
            if key == self.day
        ]

    def read(self, days: Collection[datetime.date] | None = None) -> DataFrame:
        """Read the whole table, or only ``days`` without listing files in other partitions."""
        if days is None:
            paths = [self.path]
        else:
            paths = [self._day_folder(day) for day in self.days() if day in days]
        stored_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return stored_df.select(self.schema.names)

    def replace_days(self, df: DataFrame, days: Collection[datetime.date] = ()) -> None:
        """Overwrite the date partitions present in ``df``, which may be derived from :meth:`read`.

        Partitions in ``days`` with no rows in ``df`` are truncated; dynamic partition overwrite
        alone would leave their old data in place.
        """
        observation = Observation()
        rebalanced_df = df.hint("rebalance", self.day)
        self._overwrite(
            rebalanced_df.observe(observation, F.collect_set(self.day).alias("days"))
        )
        for empty_day in set(days) - set(observation.get["days"]):
            empty_df = df.drop(self.day).filter(F.lit(False))
            empty_df.write.parquet(self._day_folder(empty_day), mode="overwrite")

    def replace_parts(self, df: DataFrame, subpartition_col: str) -> None:
        """Overwrite only the (date, ``subpartition_col``) partitions present in ``df``."""
        self._overwrite(df.hint("rebalance", self.day), subpartition_col)

    def _overwrite(self, df: DataFrame, *subpartition_cols: str) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path, mode="overwrite", partitionBy=[self.day, *subpartition_cols]
        )

    def _day_folder(self, day: datetime.date) -> str:
        return self._folder.child(f"{self.day}={day}")
