"""Directory operations on local disk, HDFS or object stores via the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Schema of Spark's ``binaryFile`` source, which only opens files when ``content`` is selected.
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Folder:
    """A directory on any file system accessible to the session. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._new_path = self._hadoop("Path")
        self._root = self._new_path(self.path)
        self._system = self._root.getFileSystem(self._settings)

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which is interpreted the same way on every node."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._system.exists(self._entry(name))

    def matches_anything(self) -> bool:
        """Return whether the path, which may be a file or a glob such as ``*.csv``, has any matches."""
        return bool(self._system.globStatus(self._root))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )

    def make(self) -> None:
        """Create the directory and its parents."""
        self._system.mkdirs(self._root)

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._system.create(self._entry(name)).close()

    def write(self, name: str, content: bytes) -> None:
        """Create a small file."""
        with closing(self._system.create(self._entry(name))) as stream:
            stream.write(content)

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        """Create a small text file, such as a table metadata file."""
        self.write(name, "".join(f"{line}\n" for line in lines).encode())

    def read_lines(self, name: str) -> list[str]:
        """Return the lines of a small text file, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        with closing(self._system.open(self._entry(name))) as stream:
            return stream.readAllBytes().decode().split("\n")[:-1]

    def move(self, name: str, target_path: str) -> None:
        """Rename an entry to ``target_path``, overwriting any existing file."""
        source = self._entry(name)
        destination = self._new_path(target_path)
        if self._system.exists(destination):
            self._move_over(source, destination)
        elif not self._system.rename(source, destination):
            raise OSError(f"Could not move {self.child(name)} to {target_path}")

    def _move_over(self, source: JavaObject, destination: JavaObject) -> None:
        """Rename over an existing file using ``FileContext``, since ``FileSystem`` cannot."""
        overwrite = self._hadoop("Options$Rename").OVERWRITE
        options = self._jvm.java.lang.reflect.Array.newInstance(overwrite.getClass(), 1)
        options[0] = overwrite
        context = self._hadoop("FileContext").getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(source, destination, options)

    def _entry(self, name: str) -> JavaObject:
        return self._new_path(self.child(name))

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")


class ManagedFolder(Folder):
    """A uniquely named directory owned by this run. Only managed directories can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._system.delete(self._root, True)
