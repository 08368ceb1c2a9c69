"""Tests for token files: lossless round trips, random access, and simulated corruption and task failures."""

import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings, strategies
from pyspark import TaskContext

from callsheet.llm import token_files
from callsheet.llm.inputs import resolve_vocabulary_path
from callsheet.llm.plane_file import PlaneReader, PlaneWriter
from callsheet.llm.queries import TOKENIZER_FILE, token_file_round_trip
from callsheet.llm.token_files import read_token_files, write_token_files
from tests.llm.brute_force import reference_token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_random_text,
)


def write_to_bytes(batches, chunk_size):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, chunk_size)
    for ids in batches:
        writer.append(np.array(ids, np.uint32))
    writer.finish()
    return stream.getvalue().to_pybytes()


def expected(texts):
    """Return the expected start offset and serialized token IDs for each text."""
    id_arrays = [np.array([*reference_token_ids(text), 0], "<u4") for text in texts]
    return list(
        zip(
            accumulate(map(len, id_arrays), initial=0),
            (ids.tobytes() for ids in id_arrays),
            strict=False,
        )
    )


@settings(deadline=None)
@given(
    strategies.lists(strategies.lists(strategies.integers(0, 2**32 - 1))),
    strategies.integers(1, 9),
)
def test_range_reads_return_written_ids(batches, chunk_size):
    ids = [token_id for batch in batches for token_id in batch]
    reader = PlaneReader(pa.BufferReader(write_to_bytes(batches, chunk_size)))
    for start in range(len(ids) + 1):
        assert reader.read(start, len(ids) - start).tolist() == ids[start:]
        assert (
            reader.read(start // 2, start - start // 2).tolist()
            == ids[start // 2 : start]
        )


def test_byte_planes_compress_better_than_raw_ids():
    ids = reference_token_ids(make_random_text(1, 20_000))
    assert len(write_to_bytes([ids], 2**16)) < len(
        zstandard.compress(np.array(ids, "<u4").tobytes(), 1)
    )


def test_detects_truncated_or_corrupted_file():
    content = write_to_bytes([range(1000)], 500)
    with pytest.raises(ValueError, match="not a finished file"):
        PlaneReader(pa.BufferReader(content[:-1]))
    corrupted_reader = PlaneReader(
        pa.BufferReader(content[:40] + b"\xff" + content[41:])
    )
    assert corrupted_reader.read(500, 2).tolist() == [500, 501]
    with pytest.raises(zstandard.ZstdError):
        corrupted_reader.read(0, 2)


def test_writes_documents_in_order_despite_task_retries(spark, tmp_path, monkeypatch):
    original_write_file = token_files._write_file

    def fail_first_attempt(*args):
        for batch in original_write_file(*args):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("A made-up failure")

    monkeypatch.setattr(token_files, "_write_file", fail_first_attempt)
    texts = [*EDGE_CASE_TEXTS, make_random_text(1, 20_000), *EDGE_CASE_TEXTS]
    output_dir = str(tmp_path / "token files")
    documents_df = make_documents_df(spark, texts).orderBy("text")
    write_token_files(
        documents_df, output_dir, resolve_vocabulary_path(TOKENIZER_FILE), chunk_ids=100
    )
    assert [
        (row.start, row.ids)
        for row in collect_sorted_by_id(read_token_files(spark, output_dir))
    ] == expected(texts)
    with pytest.raises(FileExistsError):
        write_token_files(
            documents_df, output_dir, resolve_vocabulary_path(TOKENIZER_FILE)
        )


def test_query_returns_expected_offsets_lengths_and_checksums(spark, small_sample):
    texts = (
        pd.read_parquet(f"{small_sample}/documents.parquet").sort_values("doc_id").text
    )
    assert [
        row[1:]
        for row in collect_sorted_by_id(token_file_round_trip(spark, small_sample))
    ] == [
        (start, len(id_bytes) // 4, zlib.crc32(id_bytes))
        for start, id_bytes in expected(texts)
    ]
