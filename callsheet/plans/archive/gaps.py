"""Forward-fill missing values in the archive with each person's last known values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.operators.ordered import with_previous_values
from callsheet.plans.archive.snapshots import ENTRY_ORDER
from callsheet.rules import DEPARTMENT, PERSON_COLUMNS, is_complete
from callsheet.sources.parquet import replace_table
from callsheet.sources.tables import read_table
from callsheet.workspace import output_folder


def fill_gaps(daily_df: DataFrame) -> DataFrame:
    """Forward-fill each missing field from the person's most recent earlier entry that has a value.

    Nulls and empty departments count as missing. ``filled_columns`` lists the filled columns, and
    ``rescued`` flags entries that pass cleaning only because they were filled.
    """
    known_values = {f"earlier_{column}": _known(column) for column in PERSON_COLUMNS}
    filled_values = {
        column: F.coalesce(_known(column), f"earlier_{column}", column)
        for column in PERSON_COLUMNS
    }
    filled_names = (
        F.when(_known(column).isNull() & F.col(f"earlier_{column}").isNotNull(), column)
        for column in PERSON_COLUMNS
    )
    return (
        with_previous_values(daily_df, ["person_id"], ENTRY_ORDER, known_values)
        .withColumns(
            {
                "filled_columns": F.concat_ws(",", *filled_names),
                "was_complete": is_complete(),
                **filled_values,
            }
        )
        .select(
            *daily_df.columns,
            "filled_columns",
            (is_complete() & ~F.col("was_complete")).alias("rescued"),
        )
    )


def archive_gap_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return a copy of the archive with missing values forward-filled per person."""
    filled_df = fill_gaps(read_table(spark, tables, "people_daily"))
    return replace_table(filled_df, output_folder(spark, "filled-archive")).read()


def _known(column: str) -> Column:
    return (
        F.when(F.col(column) != "", F.col(column))
        if column == DEPARTMENT
        else F.col(column)
    )
