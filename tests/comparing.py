"""Compare Spark results with expected rows computed in DuckDB or plain Python."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from callsheet.sources.tables import SCHEMAS


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run DuckDB SQL with the tables in ``tables_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def read_complete_rows(tables_dir: str, table_name: str = "people") -> pd.DataFrame:
    """Read a table with pandas and keep rows with a non-null name and a non-empty department."""
    pdf = pd.read_parquet(Path(tables_dir, f"{table_name}.parquet")).dropna(
        subset=["name", "known_for_department"]
    )
    return pdf[pdf.known_for_department != ""]


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_same_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal as multisets, allowing for floating-point error from summation order."""
    actual_rows = to_sorted_rows(actual_df)
    expected_rows = _sort_rows(map(tuple, expected))
    for one, other in zip(actual_rows, expected_rows, strict=False):
        assert len(one) == len(other) and all(
            map(_values_equal, one, other)
        ), f"{one} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that column names, column types and rows all match the SQL result."""
    expected = run_sql(sql, tables_dir)
    types = [field.type for field in to_arrow_schema(actual_df.schema)]
    assert list(zip(actual_df.columns, types, strict=True)) == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual_df, to_sorted_rows(expected))


def parse_stored_path(stdout: str, label: str) -> str:
    """Extract the output path for ``label`` from a query's captured stdout."""
    return re.search(f"^Storing {label} in (.+)$", stdout, re.MULTILINE)[1]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "float" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)
