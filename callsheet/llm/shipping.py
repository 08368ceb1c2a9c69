"""Make this library importable in the executors' Python workers, even if it is not installed there."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import callsheet
from callsheet.sources.files import ManagedFolder
from callsheet.workspace import shared_folder

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the source files once per application, unless they were loaded from a ``--py-files`` archive."""
    package_dir = Path(callsheet.__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        folder = ManagedFolder(spark, shared_folder(spark), "library")
        folder.write(f"{folder.name}.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri()}/{folder.name}.zip")
        _shipped_contexts.add(spark.sparkContext)
