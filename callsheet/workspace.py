"""Working storage on the cluster's shared file system.

Intermediate results are stored under ``spark.checkpoint.dir`` so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from callsheet.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only a local session may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="callsheet-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique output path for a model or table, and print it so the output can be found later."""
    output_dir = work_folder(spark, label)
    print(f"Storing {label} in {output_dir}")
    return output_dir


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory that is removed on exit, so results must not depend on its contents."""
    scratch_dir = ManagedFolder(spark, shared_folder(spark), label)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
