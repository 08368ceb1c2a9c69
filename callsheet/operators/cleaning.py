"""Row-level cleaning transformations that require no shuffle."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nullify_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Replace empty strings with null in ``columns``. Whitespace is not trimmed."""
    return df.withColumns(
        {column: F.nullif(F.col(column), F.lit("")) for column in columns}
    )


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(
        reduce(operator.and_, (F.col(column).isNotNull() for column in columns))
    )
