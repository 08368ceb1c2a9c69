"""Infer types for an export's extra columns and write the columns with those types."""

import datetime
from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN
from callsheet.operators.aggregates import distinct_dates
from callsheet.plans.exports.archive import restore_exports
from callsheet.plans.exports.loading import (
    column_named,
    extra_columns,
    has_person_columns,
    read_people,
)
from callsheet.rules import PERSON_COLUMNS, clean
from callsheet.session import run_concurrently
from callsheet.sources.csv_files import CsvFiles
from callsheet.sources.parquet import StoredTable, replace_table
from callsheet.sources.tables import inline_table, read_table
from callsheet.workspace import output_folder, scratch_folder

# Ordered from narrowest to widest: each type can hold the values of the preceding types.
WIDENING_TYPES = ("int", "bigint", "double", "string")

_VALUES_SCHEMA = "column_name string, stored_type string, integer_value bigint, double_value double, text_value string"


def infer_column_types(df: DataFrame, columns: Collection[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column, or ``string`` if all are null."""
    if not columns:
        return {}
    type_indexes = df.agg(
        *(F.max(_infer_type_index(column_named(column))) for column in columns)
    ).first()
    dtypes = (
        "string" if index is None else WIDENING_TYPES[index] for index in type_indexes
    )
    return dict(zip(columns, dtypes, strict=True))


def store_typed_export(
    files: CsvFiles, path: str
) -> tuple[StoredTable, dict[str, str]]:
    """Overwrite the cleaned table from the files that have the person columns, casting the extra columns.

    Types are inferred from all records before cleaning. Returns the table and its :func:`extra_columns`.
    """
    extras = extra_columns(files.column_names(having=PERSON_COLUMNS))
    people_df = read_people(files, extras=extras, where=has_person_columns())
    dtypes = infer_column_types(people_df, extras.values())
    typed_df = people_df.withColumns(
        {name: column_named(name).try_cast(dtype) for name, dtype in dtypes.items()}
    )
    return replace_table(clean(typed_df), path), extras


def typed_extra_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Write each export's cleaned table with typed extra columns, and return their stored values unpivoted."""
    lines_df = read_table(spark, tables, "export_lines")
    output_root = output_folder(spark, "typed-exports")

    def process_export(exports_root: str, day: datetime.date) -> DataFrame:
        table, extras = store_typed_export(
            CsvFiles(spark, f"{exports_root}/export_date={day}"), f"{output_root}/{day}"
        )
        return _unpivot_extra_columns(spark.read.parquet(table.path), extras).select(
            F.lit(day), "*"
        )

    with scratch_folder(spark, "exports") as folder:
        restore_exports(lines_df, folder)
        days = distinct_dates(lines_df, "export_date")
        unpivoted_dfs = run_concurrently(
            spark, (partial(process_export, folder, day) for day in days)
        )
    empty_df = inline_table(
        spark, [], f"export_date date, name string, {_VALUES_SCHEMA}"
    )
    return reduce(DataFrame.union, unpivoted_dfs, empty_df)


def _infer_type_index(text: Column) -> Column:
    is_integer = text.rlike(INTEGER_PATTERN)
    return (
        F.when(is_integer & text.try_cast("int").isNotNull(), 0)
        .when(is_integer & text.try_cast("bigint").isNotNull(), 1)
        .when(text.rlike(NUMBER_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )


def _unpivot_extra_columns(df: DataFrame, extras: Mapping[str, str]) -> DataFrame:
    dtypes = dict(df.dtypes)

    def build_value_struct(name: str, column: str) -> Column:
        type_groups = ("int", "bigint"), ("double",), ("string",)
        value_fields = (
            column_named(column) if dtypes[column] in group else F.lit(None)
            for group in type_groups
        )
        value_struct = F.struct(F.lit(name), F.lit(dtypes[column]), *value_fields).cast(
            f"struct<{_VALUES_SCHEMA}>"
        )
        return F.when(column_named(column).isNotNull(), value_struct)

    value_structs = F.array(
        *(build_value_struct(name, column) for name, column in extras.items())
    )
    return df.select(
        "name",
        F.inline(
            F.array_compact(value_structs.cast(f"array<struct<{_VALUES_SCHEMA}>>"))
        ),
    )
