"""Map codes and scores to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(code: Column, labels: Mapping[int, str], default: str) -> Column:
    """Map ``code`` to its label, using ``default`` for null or unknown codes."""
    cases = [F.when(code == value, label) for value, label in labels.items()]
    return F.coalesce(*cases, F.lit(default))


def assign_tier[T](
    score: Column, lower_bounds: Mapping[float, T], default: T
) -> Column:
    """Return the tier with the highest lower bound <= ``score``, or ``default`` if null or below all bounds."""
    descending_bounds = sorted(lower_bounds, reverse=True)
    cases = [F.when(score >= bound, lower_bounds[bound]) for bound in descending_bounds]
    return F.coalesce(*cases, F.lit(default))
