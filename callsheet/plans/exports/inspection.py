"""Inspect delivered CSV files: headers, column types, malformed records and duplicate files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsheet.functions.csv import field_value, header_names, index_of, raw_fields
from callsheet.functions.numbers import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    parse_integer,
    parse_number,
)
from callsheet.operators.checks import check_columns
from callsheet.operators.lookup import broadcast_if_small
from callsheet.operators.ordered import with_running_totals
from callsheet.plans.exports.archive import (
    FILE,
    cut_archived_lines,
    export_date,
    file_id,
    restored_files,
)
from callsheet.rules import PERSON_COLUMNS
from callsheet.sources.csv_files import CsvFiles
from callsheet.sources.csv_lines import join_records
from callsheet.sources.parquet import replace_table
from callsheet.sources.tables import read_table
from callsheet.workspace import checkpoint, work_folder

DIGEST_WORDS = 2
HEX_DIGITS_PER_WORD = 15


def profile_columns(files: CsvFiles, *file_keys: Column | str) -> DataFrame:
    """Return counts and the inferred type for each column of each file, identified by ``file_keys``."""
    key_names = files.headers.select(*file_keys).columns
    value = F.col("value")
    inferred_type = (
        F.when(F.bool_and(value.rlike(INTEGER_PATTERN)), "integer")
        .when(F.bool_and(value.rlike(NUMBER_PATTERN)), "double")
        .alias("inferred_type")
    )
    column_stats = (
        files.records(*file_keys)
        .select(*key_names, F.posexplode("fields").alias("place", "value"))
        .groupBy(*key_names, "place")
        .agg(
            inferred_type,
            F.count("*").alias("fields"),
            F.count(value).alias("value_count"),
        )
    )
    header_columns = files.headers.select(
        *file_keys, F.posexplode("names").alias("place", "column_name")
    )
    return (
        header_columns.distinct()
        .join(column_stats, [*key_names, "place"], "left")
        .fillna({"inferred_type": "string", "fields": 0, "value_count": 0})
        .select(
            *key_names,
            (F.col("place") + 1).alias("position"),
            "column_name",
            "inferred_type",
            F.max("fields").over(Window.partitionBy(*key_names)).alias("row_count"),
            "value_count",
        )
    )


def find_malformed_records(
    lines: DataFrame, block_lines: int | None = None
) -> DataFrame:
    """Return the malformed records in the archived lines, each with its first error and raw text."""
    headers, body = cut_archived_lines(lines, block_lines)
    column_names = header_names(F.col("header"))
    layouts = headers.select(
        *FILE,
        "part",
        F.size(column_names).alias("width"),
        index_of(column_names, "gender").alias("gender_at"),
        index_of(column_names, "popularity").alias("popularity_at"),
    )
    validation_columns = {
        "field_count": F.size("fields"),
        "gender": field_value(F.get("fields", "gender_at")),
        "popularity": field_value(F.get("fields", "popularity_at")),
    }
    # Exploding a null or single-element array drops the valid records. A filter would do the same,
    # but Spark would push it down and re-parse each record for every field the predicate references.
    errors = F.when(F.col("fault").isNotNull(), F.array("fault"))
    return (
        join_records(body, FILE)
        .join(layouts, [*FILE, "part"])
        .withColumn("fields", raw_fields(F.col("record_text")))
        .withColumns(validation_columns)
        .withColumn("fault", _first_error_reason())
        .select(*FILE, "line_no", F.explode(errors).alias("fault"), "record_text")
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Return the files that duplicate an earlier file line for line.

    Files are compared by sums of line hashes, which allows partial aggregation in each task. A cheap,
    order-independent checksum finds candidates first; only those have their lines numbered and
    compared using 120 bits of SHA-256.
    """
    candidates = _find_files_by_checksum_match(
        lines.withColumn("digest", F.xxhash64("line_text")), [F.col("digest")]
    )
    candidate_lines = lines.join(
        broadcast_if_small(candidates.select(*FILE)), list(FILE), "left_semi"
    )
    numbered_lines = with_running_totals(
        candidate_lines.withColumn("lines", F.lit(1)), FILE, ["line_no"], "lines"
    )

    digest = F.sha2(F.concat_ws(":", "running_lines", "line_text"), 256)
    digest_words = [
        F.conv(
            F.substring("digest", 1 + i * HEX_DIGITS_PER_WORD, HEX_DIGITS_PER_WORD),
            16,
            10,
        )
        for i in range(DIGEST_WORDS)
    ]
    return (
        _find_files_by_checksum_match(
            numbered_lines.withColumn("digest", digest), digest_words
        )
        .filter(F.struct(*FILE) != F.col("first"))
        .select(
            *FILE,
            *(F.col("first")[key].alias(f"first_{key}") for key in FILE),
            "line_count",
        )
    )


def required_columns_check(spark: SparkSession, tables: str) -> DataFrame:
    """Report which required person columns are missing from each delivered file's header."""
    headers = (
        read_table(spark, tables, "export_lines")
        .groupBy(*FILE)
        .agg(header_names(F.min_by("line_text", "line_no")).alias("names"))
    )
    return check_columns(headers, PERSON_COLUMNS).select(
        *FILE, F.size("names").alias("column_count"), "missing_columns", "passed"
    )


def csv_load_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile every delivered file: its record count, its columns in order and their types."""
    profile = profile_columns(restored_files(spark, tables), export_date(), file_id())
    print(f"CSV profile made with Spark {spark.version}")
    return profile


def malformed_record_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine records with a wrong field count, an unparseable number or an embedded line break."""
    malformed_records = find_malformed_records(
        read_table(spark, tables, "export_lines")
    )
    return replace_table(
        malformed_records, work_folder(spark, "malformed-records")
    ).read()


def resent_file_detection(spark: SparkSession, tables: str) -> DataFrame:
    """List the files that were delivered more than once, since they inflate every count."""
    return find_resent_files(read_table(spark, tables, "export_lines"))


def _first_error_reason() -> Column:
    gender = F.col("gender")
    popularity = F.col("popularity")
    return (
        F.when(F.col("field_count") < F.col("width"), "short_record")
        .when(F.col("field_count") > F.col("width"), "long_record")
        .when(gender.isNotNull() & parse_integer(gender).isNull(), "bad_gender")
        .when(
            popularity.isNotNull() & parse_number(popularity).isNull(), "bad_popularity"
        )
        .when(F.col("record_text").contains("\n"), "line_break")
    )


def _find_files_by_checksum_match(
    lines: DataFrame, digest_words: list[Column]
) -> DataFrame:
    """Return files with matching line counts and checksums, with each group's earliest file as ``first``."""
    checksums = F.array(*(F.sum(word.cast("decimal(20, 0)")) for word in digest_words))
    join_keys = ["line_count", "sums"]
    files = checkpoint(
        lines.groupBy(*FILE).agg(
            F.count("*").alias("line_count"), checksums.alias("sums")
        )
    )
    groups = files.groupBy(*join_keys).agg(
        F.min(F.struct(*FILE)).alias("first"), F.count("*").alias("copies")
    )
    return files.join(broadcast_if_small(groups.filter(F.col("copies") > 1)), join_keys)
