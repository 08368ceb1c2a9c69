"""Language identification by multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log-probabilities, languages by hash buckets. Its size does not depend
on the corpus, so it is broadcast, and neither training nor scoring shuffles any text.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.llm.arrays import lengths_to_offsets
from callsheet.llm.shipping import ship_library
from callsheet.llm.texts import blocks, valid_text, with_text_results

UNDETERMINED = "und"
MAX_MODEL_CELLS = 2**24
MIN_SCORE = 0.5

_BLOCK_BYTES = 2**18
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Maps the lower-cased character n-grams of 1 to ``longest`` characters to ``2**bits`` buckets."""

    longest: int = 3
    bits: int = 16

    def sparse_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the count matrix in CSR form: the bucket of every n-gram and each text's row offset.

        Texts are padded with spaces, so no n-gram spans two texts and no row is empty.
        """
        padded = [
            f"{' ' * (self.longest - 1)}{text.lower()} " for text in texts.to_pylist()
        ]
        code_points = np.frombuffer(
            "".join([*padded, " " * self.longest]).encode("utf-32-le"), np.uint32
        )
        size = len(code_points) - self.longest
        buckets = np.empty((size, self.longest), np.intp)
        state = np.ones(size, np.uint32)
        for offset in range(self.longest):
            state = (
                (state ^ (state >> 15)) + code_points[offset : offset + size]
            ) * _HASH_FACTOR
            buckets[:, offset] = state >> (32 - self.bits)
        return (
            buckets.ravel(),
            lengths_to_offsets([len(text) for text in padded]) * self.longest,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained naive Bayes model; row ``i`` of each array corresponds to ``languages[i]``."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior probability.

        Overlapping n-grams count every character several times, so the joint log-likelihood is
        divided by that factor before it is normalized to a probability.
        """
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        buckets, offsets = self.hasher.sparse_rows(texts)
        log_likelihoods = [
            np.add.reduceat(row.take(buckets), offsets[:-1])
            for row in self.log_probabilities
        ]
        overlap = self.hasher.longest * (self.hasher.longest + 1) / 2
        log_joint = (np.column_stack(log_likelihoods) + self.log_priors) / overlap
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def train_language_model(
    documents: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full text of every row with a non-null ``text`` and ``lang``, including duplicates.

    Each task emits one count per language and bucket. Raises ``ValueError`` if there are more
    languages than fit in ``MAX_MODEL_CELLS`` (256 languages by default).
    """
    ship_library(documents.sparkSession)
    labelled = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    labelled = labelled.select(
        F.col("lang").cast("string").alias("lang"), valid_text().alias("text")
    )
    max_languages = MAX_MODEL_CELLS >> hasher.bits
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"A model with {hasher.bits}-bit buckets holds at most {max_languages} languages"
        )

    totals = (
        labelled.mapInArrow(
            partial(_count_ngrams, hasher), "lang string, bucket bigint, ngrams bigint"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )
    ngram_counts = np.full((len(doc_counts), 2**hasher.bits), smoothing)
    language_indices = pc.index_in(
        totals["lang"], pa.array(list(doc_counts), pa.string())
    )
    ngram_counts[language_indices.to_numpy(), totals["bucket"].to_numpy()] += totals[
        "ngrams"
    ].to_numpy()
    priors = np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    probabilities = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        hasher, list(doc_counts), np.log(priors), np.log(probabilities)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, based only on its full ``text``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties go to the language that sorts first. Duplicate rows get identical results.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    result_schema = "lang_pred string, score double"
    return with_text_results(
        documents, result_schema, lambda: broadcast_model.value.predict, _BLOCK_BYTES
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``.

    Texts that are null or have no letters are dropped. A model with no languages drops only those.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    passthrough = F.struct("*").withField("text", F.lit("")).alias("others")
    scored = identify_languages(documents.select(passthrough, "text"), model)
    filtered = scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return filtered.select(
        F.col("others").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _count_ngrams(
    hasher: NgramHasher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(int)
    for block in blocks(batches, 4 * _BLOCK_BYTES):
        for language in block["lang"].unique():
            buckets, _ = hasher.sparse_rows(
                block["text"].filter(pc.equal(block["lang"], language))
            )
            counts_by_language[language.as_py()] += np.bincount(
                buckets, minlength=2**hasher.bits
            )
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": [language] * len(nonzero),
                "bucket": nonzero,
                "ngrams": counts[nonzero],
            }
        )
