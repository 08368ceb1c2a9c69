"""Profiling, duplicate detection and sampling for data quality review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from callsheet.functions.sketches import distinct_sketch
from callsheet.functions.text import is_blank
from callsheet.operators.aggregates import count_by
from callsheet.operators.sampling import file_row_position, sample_per_group
from callsheet.rules import DEPARTMENT, PERSON_COLUMNS
from callsheet.sources.tables import inline_table, read_cleaned, read_table


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row with the row count, ordered column names and Spark version."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(", ".join(df.columns)).alias("column_names"),
        F.lit(df.sparkSession.version).alias("spark_version"),
    )


def profile_values(df: DataFrame) -> DataFrame:
    """Return null, blank and exact distinct counts and min/max for each string or numeric column.

    For string columns, min/max refer to the length. All columns share one scan and one
    shuffle of their distinct values.
    """
    unpivoted_df = df.select(F.inline(F.array(*map(_column_value_struct, df.schema))))
    counts_df = count_by(unpivoted_df, *unpivoted_df.columns, name="rows")
    placeholder_rows = [(column, None, None, 0) for column in df.columns]
    value_or_length = F.coalesce("number", F.length("text"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return (
        counts_df.union(
            inline_table(
                df.sparkSession, placeholder_rows, counts_df.schema.toNullable().toDDL()
            )
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(value_or_length.isNull()).alias("null_count"),
            count_rows_where(is_blank(F.col("text"))).alias("blank_count"),
            F.count(value_or_length).alias("distinct_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )


def table_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row count and column names of the raw people table."""
    return profile_table(read_table(spark, tables, "people"))


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return null, blank and distinct counts and min/max for each column of the raw people table."""
    return profile_values(read_table(spark, tables, "people"))


def duplicate_rows_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the duplicate rows that remain after cleaning and are therefore ranked more than once."""
    counts_df = count_by(read_cleaned(spark, tables), *PERSON_COLUMNS, name="copies")
    return counts_df.filter(F.col("copies") > 1)


def approx_distinct_names(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct name count per department; only small HLL sketches are shuffled."""
    estimate = F.hll_sketch_estimate(distinct_sketch("name")).alias("distinct_names")
    return (
        read_cleaned(spark, tables)
        .groupBy(DEPARTMENT)
        .agg(F.count("*").alias("person_count"), estimate)
    )


def stratified_review_sample(
    spark: SparkSession, tables: str, rows_per_department: int = 100, seed: int = 42
) -> DataFrame:
    """Draw an equal-sized random sample per department, so large departments do not dominate."""
    cleaned_df = read_cleaned(spark, tables).select(*PERSON_COLUMNS)
    sample_df = sample_per_group(
        cleaned_df, [DEPARTMENT], rows_per_department, seed, file_row_position()
    )
    return sample_df.withColumnRenamed("group_rows", "department_rows")


def _column_value_struct(field: StructField) -> Column:
    value, null_lit = F.col(field.name), F.lit(None)
    text, number = (
        (value, null_lit)
        if isinstance(field.dataType, StringType)
        else (null_lit, value)
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )
