"""Load corpus tables and vocabulary files."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

MAX_VOCABULARY_BYTES = 64 * 2**20


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source, ...) from the ``tables`` directory."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def read_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Read ``embeddings`` (vec_id, embedding, ...) from the ``tables`` directory."""
    return spark.read.parquet(f"{tables}/embeddings.parquet")


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_vocabulary(spark: SparkSession, path: Path | str) -> Broadcast:
    """Broadcast a vocabulary file's bytes so that executors do not need access to the file."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_bytes())
