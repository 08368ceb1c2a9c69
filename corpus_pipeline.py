"""From raw documents to token ids: identify, deduplicate, mix and encode.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage consumes the previous stage's output. Results are written as Parquet to the cluster's shared
directory and read back, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.llm.inputs import read_documents
from callsheet.llm.jaccard_join import drop_near_duplicates
from callsheet.llm.language import filter_by_language_score, train_language_model
from callsheet.llm.mixing import mix_documents
from callsheet.llm.passage_dedup import remove_repeated_passages
from callsheet.llm.queries import MIX_CONFIG, encode_with_digests
from callsheet.session import get_session
from callsheet.workspace import scratch_folder, work_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with no detected language."""
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop documents that become empty as a result."""
    metadata = F.struct("*").dropFields("text").alias("row")
    deduped_df = remove_repeated_passages(docs.select(metadata, "doc_id", "text"))
    filtered_df = deduped_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return filtered_df.select(
        *(
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of words."""
    return mix_documents(docs, MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs, with digests of the IDs and the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``. Only the final output is retained."""
    docs = read_documents(spark, sf_dir)
    with scratch_folder(spark, "corpus-stages") as scratch_dir:
        paths = [
            *(f"{scratch_dir}/{name}" for name, _ in STAGES[:-1]),
            output_dir or work_folder(spark, "corpus"),
        ]
        for (_, stage), path in zip(STAGES, paths, strict=True):
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    print(
        f"Wrote {run(get_session(), options.tables, options.output).count()} rows to {options.output}"
    )
