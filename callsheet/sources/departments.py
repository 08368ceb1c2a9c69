"""Parquet tables partitioned by department, with support for arbitrary department strings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsheet.rules import DEPARTMENT
from callsheet.sources.files import Folder
from callsheet.sources.parquet import StoredTable, replace_table

# Holds the original department in the rare case that its partition value is hashed; otherwise null.
SPELLING_COLUMN = "_department_spelling"

# Most file systems limit names to 255 bytes. Spark percent-encodes each of these characters as three bytes.
MAX_PARTITION_VALUE_BYTES = 255 - len(f"{DEPARTMENT}=")
ESCAPED_CHARACTERS = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
# Spark reads NULL_PARTITION as null and ignores directories that end in HIDDEN_SUFFIX.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
HIDDEN_SUFFIX = "._COPYING_"


@dataclass(frozen=True)
class DepartmentTable(StoredTable):
    """A stored table partitioned by department."""

    def read(self, department: str | None = None) -> DataFrame:
        """Read the whole table or a single department's partition."""
        return read_by_department(self.spark, self.path, self.schema, department)


def replace_by_department(rows: DataFrame, path: str) -> DepartmentTable:
    """Overwrite the table at ``path``, dropping partitions for departments no longer present."""
    table = replace_table(encode_partition_values(rows), path, partition_by=DEPARTMENT)
    return DepartmentTable(table.spark, path, rows.schema, table.row_count)


def open_by_department(
    spark: SparkSession, path: str, schema: StructType
) -> DepartmentTable:
    """Open an existing department-partitioned table and count its rows."""
    return DepartmentTable(
        spark, path, schema, read_by_department(spark, path, schema).count()
    )


def read_by_department(
    spark: SparkSession, path: str, schema: StructType, department: str | None = None
) -> DataFrame:
    """Read a table with the given schema, pruning to one partition if ``department`` is set.

    The explicit schema keeps partition values as strings; type inference would read 007 as 7.
    """
    encoded_df = spark.read.schema(encoded_schema(schema)).parquet(path)
    if department is not None:
        encoded_df = encoded_df.filter(
            F.col(DEPARTMENT) == _partition_value(F.lit(department))
        )
    return decode_partition_values(encoded_df).to(schema.toNullable())


def list_department_partitions(spark: SparkSession, path: str) -> set[str]:
    """Return the table's partition directory names, one per department."""
    return {
        name
        for name in Folder(spark, path).names()
        if name.startswith(f"{DEPARTMENT}=")
    }


def encode_partition_values(rows: DataFrame) -> DataFrame:
    """Hash departments that are unsafe as partition values so they cannot fail the write."""
    department = F.col(DEPARTMENT)
    return rows.withColumns(
        {
            DEPARTMENT: _partition_value(department),
            SPELLING_COLUMN: F.when(_is_unsafe_partition_value(department), department),
        }
    )


def encoded_schema(schema: StructType) -> StructType:
    """Return the output schema of :func:`encode_partition_values`."""
    return StructType(list(schema)).add(SPELLING_COLUMN, "string")


def decode_partition_values(encoded_df: DataFrame) -> DataFrame:
    """Restore the department values hashed by :func:`encode_partition_values`."""
    return encoded_df.withColumn(
        DEPARTMENT, F.coalesce(SPELLING_COLUMN, DEPARTMENT)
    ).drop(SPELLING_COLUMN)


def _partition_value(department: Column) -> Column:
    digest = F.concat(F.lit("sha384-"), F.sha2(department, 384))
    return F.when(_is_unsafe_partition_value(department), digest).otherwise(department)


def _is_unsafe_partition_value(department: Column) -> Column:
    byte_length = F.octet_length(department)
    escaped_length = byte_length + 2 * F.regexp_count(
        department, F.lit(ESCAPED_CHARACTERS)
    )
    return (
        (
            (3 * byte_length > MAX_PARTITION_VALUE_BYTES)
            & (escaped_length > MAX_PARTITION_VALUE_BYTES)
        )
        | department.isin("", NULL_PARTITION)
        | department.endswith(HIDDEN_SUFFIX)
        | department.contains("\0")
    )
