"""SparkSession setup for the tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from callsheet.session import SETTINGS


def local_session(temp_dir: Path) -> SparkSession:
    """Create a local session that mimics a cluster, with multiple shuffle partitions and task retries."""
    spark = (
        SparkSession.builder.master("local[*,2]")
        .appName("callsheet-tests")
        .config(map=SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
