"""Top-N selection and row ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]

WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int,
    rank_col: str = "row_number",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1; ties get distinct row numbers.

    Spark applies the limit in every task before the shuffle, so even a skewed group sends only ``n``
    rows per task. The threshold for this defaults to 1,000; a larger ``n`` raises it for the session.
    """
    conf = df.sparkSession.conf
    if n > int(conf.get(WINDOW_GROUP_LIMIT_CONF)):
        conf.set(WINDOW_GROUP_LIMIT_CONF, n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_overall(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``; each task keeps only its local top ``n``."""
    return with_position(df.orderBy(*order_by).limit(n), order_by)


def with_position(
    report: DataFrame, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` column to an aggregated report.

    For detail data of unbounded size, see :mod:`callsheet.operators.ordered`.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return report.withColumn("position", row_number)


def order_by_count_desc(group_col: str) -> Order:
    """Return the sort order for head-count reports: ``person_count`` descending, then ``group_col``."""
    return [F.desc("person_count"), F.asc(group_col)]
