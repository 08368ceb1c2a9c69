"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in one directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callsheet.rules import clean

MAX_REFERENCE_ROWS = 10_000

_PERSON = "name string, gender int, known_for_department string, original_name string, popularity double"

# Explicit schemas avoid a schema inference job over the Parquet footers on every read.
SCHEMAS = {
    "people": _PERSON,
    "people_daily": f"entry_id bigint, snapshot_date date, person_id bigint, {_PERSON}",
    "person_updates": (
        "update_id bigint, person_id bigint, change_type string, "
        f"changed_at timestamp_ntz, received_at timestamp_ntz, {_PERSON}"
    ),
    "export_lines": "file_id bigint, export_date date, line_no bigint, line_text string",
    "export_schedule": "export_date date",
    "departments": "department string",
    "tier_bounds": "scheme string, tier string, lower_bound double",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``tables_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_cleaned(
    spark: SparkSession, tables_dir: str, name: str = "people"
) -> DataFrame:
    """Read a people table, drop incomplete rows and add the label columns."""
    return clean(read_table(spark, tables_dir, name))


def collect_reference_table(
    spark: SparkSession, tables_dir: str, name: str
) -> list[Row]:
    """Collect a small reference table, such as the accepted departments, for building expressions."""
    rows = read_table(spark, tables_dir, name).take(MAX_REFERENCE_ROWS + 1)
    if len(rows) > MAX_REFERENCE_ROWS:
        raise ValueError(
            f"{name} should be a short list, but has over {MAX_REFERENCE_ROWS} rows"
        )
    return sorted(rows)


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, such as job results.

    Passing them as Arrow data embeds them in the query plan, so reading them needs no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
