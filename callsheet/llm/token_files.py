"""Write a corpus as token ids for training, and read it back.

Output layout::

    ids/         one file per doc_id range, in the format of :mod:`callsheet.llm.plane_file`
    documents/   Parquet: each document's file, offset in that file and token count
    files/       Parquet: each file's offset in the corpus; written last to commit the output

Each task attempt writes a uniquely named file, and only the attempts that Spark commits are
listed in the index tables. A lost executor therefore leaves at most an orphaned file.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.llm.arrays import run_offsets
from callsheet.llm.byte_level import ByteLevelVocabulary
from callsheet.llm.inputs import broadcast_vocabulary
from callsheet.llm.pieces import PieceCache
from callsheet.llm.plane_file import CHUNK_IDS, PlaneReader, PlaneWriter
from callsheet.llm.shipping import ship_library
from callsheet.llm.texts import Texts, block_bounds, blocks, valid_text
from callsheet.operators.lookup import broadcast_if_small
from callsheet.operators.ordered import with_running_totals
from callsheet.sources.files import Folder

TEXT_BYTES_PER_FILE = 128 * 2**20
IDS_PER_BATCH = 2**20

_DOCUMENT_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint"
_FILE_INDEX_SCHEMA = "file string, ids_before bigint, n_ids bigint"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: Path | str,
    end_id: int = 0,
    chunk_ids: int = CHUNK_IDS,
) -> None:
    """Encode every ``text``, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Null text produces only ``end_id``. Rows with a null ``doc_id`` sort first, ties are broken by
    text hash, and duplicate rows are preserved. ``folder`` must be empty or new, and on a file
    system accessible to both Spark and Arrow.
    """
    spark = documents.sparkSession
    ship_library(spark)
    output = Folder(spark, folder)
    if output.names():
        raise FileExistsError(f"{folder} is not empty")
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), valid_text().alias("text")
    )
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = spark.sparkContext.defaultParallelism
    file_count = cores * (1 + text_bytes // (cores * TEXT_BYTES_PER_FILE))

    sort_keys = "doc_id", F.xxhash64("text")
    write = partial(
        _write_file,
        output.uri(),
        broadcast_vocabulary(spark, tokenizer),
        end_id,
        chunk_ids,
    )
    sorted_df = texts.repartitionByRange(file_count, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.mapInArrow(write, _DOCUMENT_INDEX_SCHEMA).write.parquet(
        output.child("documents")
    )

    index = spark.read.schema(_DOCUMENT_INDEX_SCHEMA).parquet(output.child("documents"))
    file_sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("n_ids"))
    ids_before = (F.col("running_n_ids") - F.col("n_ids")).alias("ids_before")
    files = with_running_totals(file_sizes, [], ["file"], "n_ids").select(
        "file", ids_before, "n_ids"
    )
    files.write.parquet(output.child("files"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its token offset in the corpus) and ``ids``.

    The ids are packed into one binary value as little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    source = Folder(spark, folder)
    files = broadcast_if_small(
        spark.read.schema(_FILE_INDEX_SCHEMA).parquet(source.child("files"))
    )
    index = (
        spark.read.schema(_DOCUMENT_INDEX_SCHEMA)
        .parquet(source.child("documents"))
        .join(files, "file")
    )
    # Each index row expands to thousands of ids, so don't let Spark size the partitions by input bytes.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    offset_bucket = F.floor(F.col("offset") / IDS_PER_BATCH)
    sorted_df = index.repartition(
        num_partitions, "file", offset_bucket
    ).sortWithinPartitions("file", "offset")
    return sorted_df.mapInArrow(
        partial(_read_documents, source.uri()),
        "doc_id bigint, start bigint, ids binary",
    )


@lru_cache(maxsize=1)
def _load_vocabulary(tokenizer_file: bytes) -> ByteLevelVocabulary:
    return ByteLevelVocabulary(tokenizer_file)


def _write_file(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    chunk_ids: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block_iter = blocks(batches)
    first_block = next(block_iter, None)
    if first_block is None:
        return
    vocabulary = _load_vocabulary(tokenizer.value)
    cache = PieceCache(vocabulary.encode_pieces)
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(f"{root}/ids")
    file_name = f"{TaskContext.get().partitionId():08}-{uuid.uuid4().hex}.planes"
    with fs.open_output_stream(f"{root}/ids/{file_name}") as stream:
        writer = PlaneWriter(stream, chunk_ids)
        for block in chain([first_block], block_iter):
            pieces = vocabulary.splitter.split(Texts.of(block["text"]))
            ids, piece_offsets = cache.look_up(pieces.content)
            doc_bounds = piece_offsets[pieces.first]
            offsets = writer.size + doc_bounds + np.arange(len(doc_bounds))
            writer.append(np.insert(ids.view(np.uint32), doc_bounds[1:], end_id))
            columns = [
                block["doc_id"],
                pa.repeat(file_name, len(block)),
                offsets[:-1],
                np.diff(offsets),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "file", "offset", "n_tokens"]
            )
        writer.finish()


def _read_documents(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    for batch in batches:
        for start, end in pairwise(
            run_offsets(batch["ids_before"].to_numpy()).tolist()
        ):
            with fs.open_input_file(
                f"{root}/ids/{batch['file'][start].as_py()}"
            ) as file:
                yield from _read_token_batches(PlaneReader(file), batch[start:end])


def _read_token_batches(
    reader: PlaneReader, index: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for start, end in block_bounds(index["n_tokens"].to_numpy(), IDS_PER_BATCH):
        batch = index[start:end]
        spans = zip(
            batch["offset"].to_pylist(), batch["n_tokens"].to_pylist(), strict=True
        )
        ids = [reader.read(offset, count).tobytes() for offset, count in spans]
        starts = batch["ids_before"].to_numpy() + batch["offset"].to_numpy()
        yield pa.record_batch({"doc_id": batch["doc_id"], "start": starts, "ids": ids})
