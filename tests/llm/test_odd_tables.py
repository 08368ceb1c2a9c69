"""Tests for every operator and stage on empty tables, nulls, duplicate rows and column name collisions."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

from callsheet.llm.bpe import encode_documents
from callsheet.llm.inputs import resolve_vocabulary_path
from callsheet.llm.jaccard_join import jaccard_classes
from callsheet.llm.language import identify_languages, train_language_model
from callsheet.llm.mixing import measure_documents, plan_mix
from callsheet.llm.passage_dedup import remove_repeated_passages
from callsheet.llm.quality import evaluate_quality, build_language_profiles
from callsheet.llm.queries import RANKS_FILE, MIX_CONFIG, TOKENIZER_FILE
from callsheet.llm.suffix_dedup import remove_repeated_bytes
from callsheet.llm.token_counts import count_tokens
from callsheet.llm.token_files import read_token_files, write_token_files
from callsheet.sources.tables import inline_table
from callsheet.workspace import work_folder
from corpus_pipeline import STAGES
from tests.llm.corpora import DOCUMENT_SCHEMA, make_random_text

ROWS = [
    *[(1, make_random_text(1, 100), "en", "web")] * 2,
    (2, None, "en", "web"),
    (3, "", "en", "web"),
    (4, make_random_text(4, 100), None, None),
    (None, make_random_text(5, 100), "en", "web"),
    (None, None, None, None),
]
# Names that the operators use for intermediate columns, plus some that require quoting.
PASSTHROUGH_COLUMNS = [
    *(
        "row",
        "shard",
        "id",
        "key",
        "words",
        "count",
        "anchor",
        "start",
        "item",
        "_0",
        "col",
        "rows",
    ),
    *(
        "language",
        "word",
        "place",
        "document",
        "others",
        "epochs",
        "of_lang",
        "a.b",
        "c`d e",
    ),
]
OVERWRITTEN_COLUMNS = [
    "N_WORDS",
    "n_tokens",
    "n_bytes",
    "ids",
    "score",
    "kept",
    "size",
    "target",
    "copies",
]


def stored_and_read(documents):
    output_dir = work_folder(documents.sparkSession, "token-files")
    write_token_files(documents, output_dir, resolve_vocabulary_path(TOKENIZER_FILE))
    return read_token_files(documents.sparkSession, output_dir)


def stage(name, documents):
    result_df = dict(STAGES)[name](documents.sparkSession, documents, "")
    assert name == STAGES[-1][0] or result_df.dtypes == documents.dtypes
    return result_df


# Job name -> (transform, expected output row count for ROWS).
JOBS = {
    "repeated bytes": (remove_repeated_bytes, 7),
    "token counts": (
        lambda df: count_tokens(df, resolve_vocabulary_path(TOKENIZER_FILE), 512),
        7,
    ),
    "repeated passages": (remove_repeated_passages, 7),
    "mix": (lambda df: plan_mix(measure_documents(df), MIX_CONFIG), 7),
    "classes": (jaccard_classes, 4),
    "encoding": (
        lambda df: encode_documents(df, resolve_vocabulary_path(RANKS_FILE)),
        7,
    ),
    "languages": (lambda df: identify_languages(df, train_language_model(df)), 7),
    "quality": (lambda df: evaluate_quality(df, build_language_profiles(df)), 7),
    "token files": (stored_and_read, 7),
    "language stage": (partial(stage, "language_id"), 4),
    "near copy stage": (partial(stage, "jaccard_join"), 6),
    "passage stage": (partial(stage, "substring_dedup"), 5),
    "mix stage": (partial(stage, "source_mix"), pytest.approx(6, abs=1)),
    "encoding stage": (partial(stage, "bpe_encoding"), 7),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all jobs on both tables concurrently, since a single small job leaves most cores idle."""
    extra_columns = (
        F.lit(name).alias(name) for name in PASSTHROUGH_COLUMNS + OVERWRITTEN_COLUMNS
    )
    edge_case_df = inline_table(spark, ROWS, DOCUMENT_SCHEMA).select(
        "*", *extra_columns
    )
    data_dir = tmp_path_factory.mktemp("odd")
    edge_case_df.coalesce(1).write.parquet(str(data_dir / "odd"))
    edge_case_df.limit(0).write.parquet(str(data_dir / "empty"))

    def run_job(job, table):
        return job(spark.read.parquet(str(data_dir / table))).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        tables = "odd", "empty"
        yield {
            (name, table): pool.submit(run_job, JOBS[name][0], table)
            for name in JOBS
            for table in tables
        }


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_produces_empty_output(results, name):
    assert len(results[name, "empty"].result()) == 0


@pytest.mark.parametrize("name", JOBS)
def test_handles_edge_case_rows_and_column_name_collisions(results, name):
    result = results[name, "odd"].result()
    assert len(result) == JOBS[name][1]
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    if "text" in result.column_names:
        assert all(
            result[column].unique().to_pylist() == [column]
            for column in PASSTHROUGH_COLUMNS
        )
