"""Queries that run each operator on a full table with production settings and return per-item summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.llm.bpe import encode_documents
from callsheet.llm.embedding_dedup import cluster_embeddings
from callsheet.llm.inputs import (
    read_documents,
    read_embeddings,
    resolve_vocabulary_path,
)
from callsheet.llm.jaccard_join import jaccard_classes
from callsheet.llm.language import identify_languages, train_language_model
from callsheet.llm.mixing import MixConfig, measure_documents, plan_mix
from callsheet.llm.passage_dedup import remove_repeated_passages
from callsheet.llm.quality import evaluate_quality, build_language_profiles
from callsheet.llm.suffix_dedup import remove_repeated_bytes
from callsheet.llm.token_counts import count_tokens
from callsheet.llm.token_files import read_token_files, write_token_files
from callsheet.llm.words import split_words
from callsheet.workspace import checkpoint, work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 512
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def suffix_array_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's removal counts and output digest."""
    return remove_repeated_bytes(
        read_documents(spark, tables).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds 512 tokens, and how much of it fits."""
    documents = read_documents(spark, tables).select("doc_id", "text")
    return count_tokens(
        documents, resolve_vocabulary_path(TOKENIZER_FILE), TOKEN_LIMIT
    ).drop("text")


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """What every document loses to repeated passages of 35 words, and a digest of the words it keeps."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, tables).select("doc_id", "text")
    )
    digest = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    metrics = measure_documents(read_documents(spark, tables)).select(
        "doc_id", "source", "size", "quality"
    )
    mix_plan = plan_mix(checkpoint(metrics), MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's class and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_classes(read_documents(spark, tables))


def embedding_near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's links, connected component and keep flag at a cosine threshold of 0.9."""
    return cluster_embeddings(read_embeddings(spark, tables))


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    return encode_with_digests(read_documents(spark, tables)).drop("ids")


def encode_with_digests(documents: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and decoded bytes."""
    encoded = encode_documents(
        documents.select("doc_id", "text"),
        resolve_vocabulary_path(RANKS_FILE),
        verify=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language using a model trained with a third of the documents held out."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    documents = read_documents(spark, tables).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = train_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents.drop("lang"), model).drop("text")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's base counts, distances from its language profile, and ``kept`` flag."""
    documents = read_documents(spark, tables).select("doc_id", "text", "lang")
    evaluated = evaluate_quality(documents, build_language_profiles(documents))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance"
    )


def token_file_round_trip(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset and checksum."""
    folder = folder or work_folder(spark, "token-files")
    write_token_files(
        read_documents(spark, tables), folder, resolve_vocabulary_path(TOKENIZER_FILE)
    )
    n_tokens = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    stored = read_token_files(spark, folder)
    return stored.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))
