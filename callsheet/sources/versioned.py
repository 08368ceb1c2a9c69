"""A versioned Parquet table with atomic commits that can be safely rewritten from its own data."""

import datetime
import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callsheet.sources.files import Folder, ManagedFolder

# Each version is either a full snapshot or an append.
WHOLE, ADDED = "whole", "added"
VERSION_FOLDER_PATTERN = re.compile(
    rf"(?P<version>[0-9]{{12}})-(?P<kind>{WHOLE}|{ADDED})-\w+"
)
COMMIT_MARKER = "_COMMITTED"
DAYS = "_DAYS"


class VersionedTable:
    """Writes each version to a new directory, which becomes visible once its commit marker exists.

    An interrupted write therefore leaves the previous version readable. Assumes a single writer.
    Directories written by this instance are deleted once two newer snapshots exist.
    Directories from earlier runs are retained; only those in :meth:`folders` are still needed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.schema = schema
        self._root = Folder(spark, root)
        self._written: list[ManagedFolder] = []

    def version(self) -> int | None:
        """Return the latest committed version number, or None for a new table."""
        return next(
            (int(commit["version"]) for commit in self._committed_newest_first()), None
        )

    def days(self) -> set[datetime.date]:
        """Return the input dates the table covers, as recorded by the latest commit."""
        latest_commit = next(self._committed_newest_first(), None)
        iso_dates = (
            self._root.read_lines(f"{latest_commit.string}/{DAYS}")
            if latest_commit
            else []
        )
        return set(map(datetime.date.fromisoformat, iso_dates))

    def folders(self) -> list[str]:
        """Return the paths of the latest full snapshot and all subsequent appends."""
        return [self._root.child(name) for name in self._names_since(whole_writes=1)]

    def read(self) -> DataFrame:
        """Read the current version; a new table is empty."""
        return self.spark.read.schema(self.schema).parquet(*self.folders())

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        days: Collection[datetime.date] = (),
    ) -> None:
        """Commit ``df``, which may be derived from :meth:`read`, as a new full snapshot."""
        with self.draft(version, days=days) as version_path:
            df.write.parquet(version_path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without rewriting existing data."""
        with self.draft(kind=ADDED) as version_path:
            df.write.parquet(version_path)

    @contextmanager
    def draft(
        self,
        version: int | None = None,
        kind: str = WHOLE,
        days: Collection[datetime.date] = (),
    ) -> Iterator[str]:
        """Yield a new version's path for writing and validation, then commit unless an error is raised."""
        current_version = self.version() or 0
        if version is not None and version <= current_version:
            raise ValueError(
                f"Version {version} does not follow version {current_version} of {self._root.path}"
            )
        version_dir = ManagedFolder(
            self.spark, self._root.path, f"{version or current_version + 1:012d}-{kind}"
        )
        yield version_dir.path
        if days:
            version_dir.write_lines(DAYS, map(str, sorted(days)))
        version_dir.touch(COMMIT_MARKER)
        self._written.append(version_dir)
        retained_names = self._names_since(whole_writes=2)
        while self._written[0].name not in retained_names:
            self._written.pop(0).remove()

    def _committed_newest_first(self) -> Iterator[re.Match]:
        for name in reversed(self._root.names()):
            if (match := VERSION_FOLDER_PATTERN.fullmatch(name)) and self._root.has(
                f"{name}/{COMMIT_MARKER}"
            ):
                yield match

    def _names_since(self, whole_writes: int) -> list[str]:
        names, kinds = [], []
        for commit in self._committed_newest_first():
            names.append(commit.string)
            kinds.append(commit["kind"])
            if kinds.count(WHOLE) == whole_writes:
                break
        return sorted(names)
