"""Deterministic, exact-size sampling that depends only on the rows and a seed, not on partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.operators.aggregates import count_by
from callsheet.operators.lookup import broadcast_if_small
from callsheet.operators.ranking import top_per_group

MANTISSA_BITS = 53
# The probability that a group has too few candidates is below exp(-OVERSAMPLING_MARGIN).
OVERSAMPLING_MARGIN = 50


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int, place: Column
) -> DataFrame:
    """Sample ``size`` rows from each group, uniformly and without replacement.

    Adds the group size as ``group_rows``. ``place`` distinguishes duplicate rows so that each is
    sampled independently; pass an id column or :func:`file_row_position`.

    Each row gets a pseudo-random key, and the rows with the smallest keys are selected. Rows are
    pre-filtered by a threshold based on group size, so little more than the sample is shuffled.
    """
    group_key = F.struct(*keys).alias("_group")
    random_key = uniform(F.xxhash64(F.lit(seed), place, *df.columns)).alias("_draw")
    threshold = (
        size
        + OVERSAMPLING_MARGIN
        + math.sqrt(OVERSAMPLING_MARGIN * (OVERSAMPLING_MARGIN + 2 * size))
    )
    candidates = (
        df.select("*", group_key, random_key)
        .join(broadcast_if_small(count_by(df, group_key, name="group_rows")), "_group")
        .filter(F.col("_draw") * F.col("group_rows") <= threshold)
    )
    return top_per_group(candidates, keys, ["_draw"], size, "_drawn").select(
        *df.columns, "group_rows"
    )


def file_row_position() -> Column:
    """Return a struct of the row's Parquet file name and its row index in that file."""
    return F.struct("_metadata.file_name", "_metadata.row_index")


def uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed value in (0, 1]."""
    return (F.shiftrightunsigned(hash_col, 64 - MANTISSA_BITS) + 1) / float(
        2**MANTISSA_BITS
    )


def hash_to_exponential(hash_col: Column) -> Column:
    """Map a 64-bit hash to an exponentially distributed value with mean 1."""
    return -F.log(uniform(hash_col))
