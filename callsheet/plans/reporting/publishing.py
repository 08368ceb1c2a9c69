"""Write and read the cleaned table as Parquet, unpartitioned or partitioned by department."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.rules import clean
from callsheet.sources.departments import replace_by_department
from callsheet.sources.parquet import StoredTable, open_table, replace_table
from callsheet.sources.tables import read_table
from callsheet.workspace import work_folder


def write_cleaned_table(spark: SparkSession, tables: str) -> StoredTable:
    """Clean the people table and write it to a work directory for downstream jobs."""
    return replace_table(
        clean(read_table(spark, tables, "people")), work_folder(spark, "cleaned")
    )


def parquet_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Write the cleaned table and read it back by path alone, as a downstream job would."""
    return open_table(spark, write_cleaned_table(spark, tables).path).read()


def parquet_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite a raw table with its cleaned rows, and count the rows replaced, written and stored."""
    people_df = read_table(spark, tables, "people")
    raw = replace_table(people_df, work_folder(spark, "people"))
    cleaned = replace_table(clean(people_df), raw.path)
    return cleaned.read().agg(
        F.lit(raw.row_count).cast("bigint").alias("rows_replaced"),
        F.lit(cleaned.row_count).cast("bigint").alias("rows_written"),
        F.count("*").alias("rows_stored"),
    )


def partitioned_write(spark: SparkSession, tables: str) -> DataFrame:
    """Write the cleaned table partitioned by department and read it back."""
    cleaned = write_cleaned_table(spark, tables)
    partitioned = replace_by_department(
        cleaned.read(), work_folder(spark, "partitioned")
    )
    print(f"Wrote {partitioned.row_count} rows to {partitioned.path}")
    return partitioned.read()


def partitioned_scan(
    spark: SparkSession, tables: str, department: str = "Acting"
) -> DataFrame:
    """Read one department from the partitioned table without scanning other partitions."""
    cleaned_df = clean(read_table(spark, tables, "people"))
    return replace_by_department(cleaned_df, work_folder(spark, "partitioned")).read(
        department
    )
