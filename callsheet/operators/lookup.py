"""Choose a join strategy when the size of the smaller side is not known in advance."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField

from callsheet.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20
# Limit for index tables with one row per file or block. Each row avoids shuffling a whole task's input.
MAX_INDEX_BYTES = 128 * 2**20
FIELD_OVERHEAD_BYTES = 16


def broadcast_if_small(
    df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its measured size is within the limit.

    A broadcast join avoids shuffling the large side, so key skew does not matter. Above the limit,
    a sort-merge join is hinted regardless of Spark's size estimate. As this side is then a plain scan,
    adaptive query execution can split skewed partitions, which it cannot do after an aggregation.
    """
    observation = Observation()
    row_bytes = sum(map(_estimate_field_bytes, df.schema), F.lit(0).cast("bigint"))
    checkpointed_df = checkpoint(
        df.observe(observation, F.sum(row_bytes).alias("bytes"))
    )
    is_small = (observation.get["bytes"] or 0) <= max_broadcast_bytes
    return checkpointed_df.hint("broadcast" if is_small else "merge")


def _estimate_field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType
    ):
        return FIELD_OVERHEAD_BYTES
    content_bytes = F.octet_length(F.col(field.name).cast("string"))
    return F.coalesce(content_bytes, F.lit(0)) + FIELD_OVERHEAD_BYTES
