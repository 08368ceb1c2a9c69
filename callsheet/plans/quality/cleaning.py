"""Individual cleaning steps, quarantine of rejected rows, and department name normalisation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.text import fold_label
from callsheet.operators.aggregates import count_by
from callsheet.operators.checks import check_counts_match, enforce
from callsheet.operators.cleaning import drop_nulls, nullify_empty
from callsheet.operators.lookup import broadcast_if_small
from callsheet.rules import DEPARTMENT, clean, gender_label, popularity_tier
from callsheet.session import run_concurrently
from callsheet.sources.parquet import StoredTable, replace_table
from callsheet.sources.tables import inline_table, read_cleaned, read_table
from callsheet.workspace import output_folder


def get_rejected_rows(people_df: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, each tagged with the first matching ``reason``."""
    name_is_null = F.col("name").isNull()
    department = F.col(DEPARTMENT)
    reason = (
        F.when(name_is_null, "missing_name")
        .when(department.isNull(), "missing_department")
        .otherwise("empty_department")
    )
    return people_df.filter(
        name_is_null | department.isNull() | (department == "")
    ).withColumn("reason", reason)


def clean_with_quarantine(
    people_df: DataFrame, root: str
) -> tuple[StoredTable, StoredTable]:
    """Overwrite ``<root>/cleaned`` and ``<root>/quarantine``, and reconcile row counts with the input."""
    spark = people_df.sparkSession
    cleaned, quarantine, rows_read = run_concurrently(
        spark,
        [
            partial(replace_table, clean(people_df), f"{root}/cleaned"),
            partial(
                replace_table,
                get_rejected_rows(people_df).hint("rebalance"),
                f"{root}/quarantine",
            ),
            people_df.count,
        ],
    )
    rows_stored = cleaned.row_count + quarantine.row_count
    counts_df = inline_table(
        spark, [(rows_read, rows_stored)], "rows_read bigint, rows_stored bigint"
    )
    enforce(check_counts_match(counts_df, "rows_read", "rows_stored"), "rows_lost")
    return cleaned, quarantine


def match_spellings(cleaned_df: DataFrame, departments_df: DataFrame) -> DataFrame:
    """Map each department value to its canonical ``department``, with match status and row count.

    Normalisation runs on the distinct values rather than on every row.
    """
    value = F.col(DEPARTMENT)
    canonical_df = departments_df.groupBy(
        fold_label(F.col("department")).alias("folded")
    ).agg(F.collect_set("department").alias("spellings"))
    is_exact = F.array_contains("spellings", value)
    status = F.when(is_exact, "exact").when(~is_exact, "repaired").otherwise("unknown")
    return (
        count_by(cleaned_df, DEPARTMENT)
        .join(canonical_df, fold_label(value) == F.col("folded"), "left")
        .select(
            DEPARTMENT,
            F.when(is_exact, value)
            .otherwise(F.array_min("spellings"))
            .alias("department"),
            status.alias("status"),
            "row_count",
        )
    )


def repair_spellings(cleaned_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Apply the mapping from :func:`match_spellings`, leaving unmatched departments unchanged."""
    corrections_df = mapping_df.filter(F.col("status") == "repaired").select(
        F.col(DEPARTMENT).alias("_wrong"), F.col("department").alias("_right")
    )
    return (
        cleaned_df.join(corrections_df, F.col(DEPARTMENT) == F.col("_wrong"), "left")
        .withColumn(DEPARTMENT, F.coalesce("_right", DEPARTMENT))
        .drop(*corrections_df.columns)
    )


def empty_to_null(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw people table with empty departments replaced by null."""
    return nullify_empty(read_table(spark, tables, "people"), DEPARTMENT)


def drop_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw people table, excluding rows with a missing name or department."""
    return drop_nulls(empty_to_null(spark, tables), "name", DEPARTMENT)


def decode_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw people table with each gender code mapped to a ``gender_label``."""
    return read_table(spark, tables, "people").withColumn(
        "gender_label", gender_label()
    )


def threshold_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw people table with each score binned into a ``popularity_tier``."""
    return read_table(spark, tables, "people").withColumn(
        "popularity_tier", popularity_tier()
    )


def rejected_rows_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the people table and return the quarantined rows, so every dropped row is traceable."""
    people_df = read_table(spark, tables, "people")
    _, quarantine = clean_with_quarantine(people_df, output_folder(spark, "cleaning"))
    return quarantine.read()


def department_spelling_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Write the cleaned data with department case and spacing normalised, and return the mapping."""
    cleaned_df = read_cleaned(spark, tables)
    mapping_df = broadcast_if_small(
        match_spellings(cleaned_df, read_table(spark, tables, "departments"))
    )
    replace_table(
        repair_spellings(cleaned_df, mapping_df), output_folder(spark, "repaired")
    )
    return mapping_df
