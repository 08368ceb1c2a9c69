"""A sink that writes a human-readable report as a single UTF-8 file with ordered lines."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from callsheet.sources.files import ManagedFolder


def replace_text_file(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column ordered by ``position``, with LF line endings.

    A single task writes the file, so use this for summaries, not full tables. The file is staged
    next to ``path`` and then renamed, so readers never see a partially written report.
    """
    staging_dir = ManagedFolder(
        lines_df.sparkSession, posixpath.dirname(path) or ".", "_draft"
    )
    try:
        lines_df.repartition(1).sortWithinPartitions("position").select(
            "line"
        ).write.text(staging_dir.path)
        (part_file,) = (
            name for name in staging_dir.names() if name.startswith("part-")
        )
        staging_dir.move(part_file, path)
    finally:
        staging_dir.remove()


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file into a ``line`` column, splitting on LF only."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
