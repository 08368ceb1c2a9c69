"""Mergeable, bounded-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets use at most 16 KB with a standard error of about 0.8%, so a 5% error is six sigma.
LOG2_BUCKETS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would ignore the empty string.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), LOG2_BUCKETS
    )
