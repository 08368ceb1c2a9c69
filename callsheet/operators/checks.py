"""Data-quality checks.

Each check adds a ``passed`` column to a table of observations, so that its outcome can be stored
and compared like any other result. :func:`enforce` raises an exception on failure.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(ValueError):
    """Raised when a check fails. ``status`` identifies the check and ``observed`` holds the failing row."""

    def __init__(self, status: str, observed: Mapping[str, object]):
        details = ", ".join(f"{name}={value!r}" for name, value in observed.items())
        super().__init__(f"{status}: {details}")
        self.status = status
        self.observed = dict(observed)


def check_columns(headers: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Check that ``names`` contains an exact match for every required column, in any order."""
    missing = F.array_except(F.lit(sorted(required_cols)), "names")
    result_cols = {
        "missing_columns": F.array_join(missing, ", "),
        "passed": F.size(missing) == 0,
    }
    return headers.withColumns(result_cols)


def check_count_exceeds(counts: DataFrame, count_col: str, threshold: int) -> DataFrame:
    """Check that ``count_col`` is greater than ``threshold``; a null count fails."""
    return counts.withColumn(
        "passed", F.coalesce(F.col(count_col) > threshold, F.lit(False))
    )


def check_counts_match(counts: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Check that two independently computed counts are equal; a null count fails."""
    return counts.withColumn(
        "passed", F.coalesce(F.col(left_col) == F.col(right_col), F.lit(False))
    )


def enforce(check_results: DataFrame, status: str, **context: object) -> None:
    """Raise :class:`CheckFailed`, with one failing row and ``context``, if any row failed."""
    failure = check_results.filter(~F.col("passed")).drop("passed").first()
    if failure is not None:
        raise CheckFailed(status, failure.asDict() | context)
