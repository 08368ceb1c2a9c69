"""Running totals and lagged values for groups too large for one task.

A window function sorts each group in a single task. These operators instead range-partition the
rows into evenly sized slices, so that a skewed group spans many. Each slice is processed on its own,
then combined with the group's carry-over from earlier slices. Only a slice's first and last groups
can span other slices, so the carry-over is at most two rows per slice and safe to broadcast.

Rows that tie on both keys and sort columns have no defined order, so aggregate them first.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callsheet.workspace import checkpoint

SLICE = "_slice"


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Add ``running_<column>`` (including the current row) and ``total_<column>`` for each summed column."""
    sliced_df = _slice(df, keys, order_by)
    group_window = Window.partitionBy(*keys).orderBy(SLICE)
    slice_window = Window.partitionBy(SLICE, *keys).orderBy(*order_by)
    carry_cols, totals = {}, {}
    for column in sum_cols:
        carry_cols[f"_earlier_{column}"] = F.sum(column).over(
            _preceding_frame(group_window)
        )
        carry_cols[f"_total_{column}"] = F.sum(column).over(
            _unbounded_frame(group_window)
        )
        local_sum = F.sum(column).over(
            slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        totals[f"running_{column}"] = local_sum + F.coalesce(
            f"_earlier_{column}", F.lit(0)
        )
        totals[f"total_{column}"] = F.coalesce(
            f"_total_{column}", F.sum(column).over(_unbounded_frame(slice_window))
        )

    carry_df = (
        sliced_df.groupBy(SLICE, *keys)
        .agg(*(F.sum(column).alias(column) for column in sum_cols))
        .withColumns(
            {**carry_cols, "_slices": F.count("*").over(_unbounded_frame(group_window))}
        )
        .filter(F.col("_slices") > 1)
        .select(F.struct(SLICE, *keys).alias("_owner"), *carry_cols)
    )
    join_conditions = (
        F.col(column).eqNullSafe(F.col("_owner")[column]) for column in (SLICE, *keys)
    )
    return (
        sliced_df.join(
            F.broadcast(carry_df), reduce(operator.and_, join_conditions), "left"
        )
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` among the group's preceding rows."""
    return with_previous_values(df, keys, order_by, {output_col: value})


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Apply :func:`with_previous` to several named values independently, using a single sort."""
    sliced_df = _slice(df, keys, order_by)
    group_key = F.struct(*keys)
    slice_window = Window.partitionBy(SLICE, *keys).orderBy(*order_by)
    last_entries = []
    carry_cols = []
    local_cols = []
    output_cols = []
    for name, value in values.items():
        carry_col = f"_carried_{name}"
        local_col = f"_local_{name}"
        entry = F.struct(group_key.alias("group"), value.alias("value"))
        last_entries.append(
            F.max_by(
                entry, F.when(value.isNotNull(), F.struct(*keys, *order_by))
            ).alias(carry_col)
        )
        carry_cols.append(
            F.last(carry_col, ignorenulls=True)
            .over(_preceding_frame(Window.orderBy(SLICE)))
            .alias(carry_col)
        )
        local_cols.append(
            F.last(value, ignorenulls=True)
            .over(_preceding_frame(slice_window))
            .alias(local_col)
        )
        carry_value = F.when(
            F.col(carry_col)["group"] == group_key, F.col(carry_col)["value"]
        )
        output_cols.append(F.coalesce(local_col, carry_value).alias(name))

    carry_df = sliced_df.groupBy(SLICE).agg(*last_entries).select(SLICE, *carry_cols)
    # Shuffling each slice intact compresses better than letting the window hash-partition its groups.
    partitioned_df = sliced_df.repartitionById(
        max(sliced_df.rdd.getNumPartitions(), 1), SLICE
    )
    return (
        partitioned_df.select("*", *local_cols)
        .join(F.broadcast(carry_df), SLICE)
        .select(*df.columns, *output_cols)
    )


def _slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` and add slice ids. Bounds are sampled, so checkpoint to keep them stable."""
    return checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE, F.spark_partition_id()
        )
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
