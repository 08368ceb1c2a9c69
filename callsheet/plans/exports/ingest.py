"""Validated ingestion: clean an export only if two independent row counts match."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.text import is_blank
from callsheet.operators.checks import (
    CheckFailed,
    check_counts_match,
    check_columns,
    check_count_exceeds,
    enforce,
)
from callsheet.plans.exports.archive import (
    FILE,
    cut_archived_lines,
    run_for_each_export,
)
from callsheet.plans.exports.loading import extra_columns, open_export, read_people
from callsheet.rules import DEPARTMENT, EXPORT_RECORD_THRESHOLD, clean
from callsheet.sources.csv_lines import with_quoting
from callsheet.sources.parquet import StoredTable, replace_table
from callsheet.sources.tables import inline_table, read_table

CLEANING_INPUT_COLUMNS = ("name", "gender", DEPARTMENT, "popularity")
COUNTS_SCHEMA = "validated_rows bigint, loaded_rows bigint"


@dataclass(frozen=True)
class IngestOutcome:
    """The validated record count and the cleaned output table."""

    record_count: int
    cleaned: StoredTable


def run_guarded_ingest(
    spark: SparkSession,
    csv_path: str,
    output_root: str,
    record_floor: int = EXPORT_RECORD_THRESHOLD,
) -> IngestOutcome:
    """Validate the CSV files at ``csv_path`` and overwrite ``<output_root>/ingest/cleaned``.

    The parsed CSV record count is reconciled with the plain line count. The two differ when quoted
    line breaks or blank records would cause line-based tools to read different rows.

    Raises:
        FileNotFoundError: if there are no files.
        CheckFailed: with status ``too_few_rows``, ``count_mismatch`` or ``clean_failed``.
            Existing output is left unchanged.
    """
    files = open_export(spark, csv_path)
    observed = {
        "validated_rows": files.records().count(),
        "loaded_rows": files.filled_lines,
    }
    counts_df = inline_table(spark, [tuple(observed.values())], COUNTS_SCHEMA)
    enforce(
        check_count_exceeds(counts_df, "validated_rows", record_floor), "too_few_rows"
    )
    enforce(
        check_counts_match(counts_df, "validated_rows", "loaded_rows"), "count_mismatch"
    )
    enforce(check_count_exceeds(counts_df, "loaded_rows", record_floor), "too_few_rows")
    enforce(
        check_columns(files.headers, CLEANING_INPUT_COLUMNS), "clean_failed", **observed
    )

    people_df = read_people(files, extras=extra_columns(files.column_names()))
    cleaned_table = replace_table(clean(people_df), f"{output_root}/ingest/cleaned")
    return IngestOutcome(observed["validated_rows"], cleaned_table)


def guarded_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Validate and ingest every scheduled export. A failure on one date does not stop the others."""
    return run_for_each_export(
        spark,
        tables,
        _try_ingest,
        f"status string, {COUNTS_SCHEMA}, cleaned_rows bigint",
    )


def count_archived_exports(
    lines_df: DataFrame, block_lines: int | None = None
) -> DataFrame:
    """Count each export's records and non-blank lines without restoring files or shuffling line text."""
    headers_df, body_df = cut_archived_lines(lines_df, block_lines)
    line_text = F.col("line_text")
    flagged_df = with_quoting(
        body_df.withColumns(
            {"is_empty": line_text == "", "is_blank": is_blank(line_text)}
        ),
        FILE,
    )
    counts_df = flagged_df.groupBy("export_date").agg(
        F.count_if(~F.col("starts_in_quotes") & ~F.col("is_empty")).alias(
            "validated_rows"
        ),
        F.count_if(~F.col("is_blank")).alias("loaded_rows"),
    )
    return (
        headers_df.select("export_date")
        .distinct()
        .join(counts_df, "export_date", "left")
        .fillna(0)
    )


def min_rows_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each scheduled export has enough records to be loaded."""
    counts_df = count_archived_exports(read_table(spark, tables, "export_lines")).drop(
        "loaded_rows"
    )
    scheduled_df = read_table(spark, tables, "export_schedule").join(
        counts_df, "export_date", "left"
    )
    return check_count_exceeds(
        scheduled_df.fillna(0), "validated_rows", EXPORT_RECORD_THRESHOLD
    )


def load_count_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each delivered export's record count matches its line count."""
    counts_df = count_archived_exports(read_table(spark, tables, "export_lines"))
    return check_counts_match(counts_df, "validated_rows", "loaded_rows")


def _try_ingest(spark: SparkSession, csv_folder: str, output_root: str) -> tuple:
    try:
        outcome = run_guarded_ingest(spark, csv_folder, output_root)
    except FileNotFoundError:
        return "missing_file", 0, 0, None
    except CheckFailed as exc:
        observed = exc.observed
        return exc.status, observed["validated_rows"], observed["loaded_rows"], None
    return "ok", outcome.record_count, outcome.record_count, outcome.cleaned.row_count
