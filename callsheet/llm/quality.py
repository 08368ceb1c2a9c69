"""Quality rules based on simple counts and each document's divergence from its language profile.

Prose in a given language has a stable distribution of character classes and function words. Tables,
all-caps text, symbol spam and keyword lists deviate from it. Each document's character and word
histograms are therefore compared with those of its language using Jensen-Shannon distance.
Everything here runs in the JVM, and only counts are shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.llm.words import SYMBOL_PATTERN, WORD_PATTERN, count_matches, split_words
from callsheet.operators.lookup import broadcast_if_small
from callsheet.operators.ranking import top_per_group

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
COMMON_WORDS = 16
MAX_COMMON_WORD_LENGTH = 4
MAX_REFERENCE_SYMBOL_SHARE = 0.02
NOISE_STDDEVS = 3

# Character classes. The bulk of prose is lowercase or caseless letters, digits and whitespace. The rare
# classes are uppercase letters and sentence punctuation. All other characters fall into a final class.
BULK_CLASS = r"[a-z\s\p{Ll}\p{Lo}\p{M}\p{N}]"
RARE_CLASSES = (r"\p{L}", r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}。、，]""")


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum allowed distances (0 to 1) and the minimum document lengths at which they apply."""

    max_char_distance: float = 0.12
    min_chars: int = 200
    max_word_distance: float = 0.2
    min_words: int = 40


def build_language_profiles(documents: DataFrame) -> DataFrame:
    """Build one row of reference histograms per ``lang``, excluding symbol-heavy texts.

    ``class_counts`` holds the count of each character class. ``word_counts`` holds the counts of the
    ``common_words`` (the most frequent short words), followed by the count of all other words. Texts
    with a null ``lang`` could be in any language, so their profile has no common words.
    """
    text = F.col("text")
    prose = documents.filter(
        count_matches(text, SYMBOL_PATTERN)
        <= MAX_REFERENCE_SYMBOL_SHARE * F.octet_length(text)
    )
    language = F.struct("lang").alias("language")
    class_counts = (
        prose.select(
            language, F.posexplode(_class_counts(text)).alias("place", "count")
        )
        .groupBy("language", "place")
        .agg(F.sum("count").alias("count"))
        .groupBy("language")
        .agg(_collect_ordered("count").alias("class_counts"))
    )
    is_candidate = F.col("lang").isNotNull() & _is_short(F.col("word"))
    word_counts = (
        prose.select("lang", F.explode_outer(split_words(text)).alias("word"))
        .groupBy("lang", F.when(is_candidate, F.col("word")).alias("candidate"))
        .agg(F.count("word").alias("count"))
        .select(language, "candidate", "count")
    )
    frequency_order = [F.col("candidate").isNull(), F.desc("count"), "candidate"]
    common_words = (
        top_per_group(word_counts, ["language"], frequency_order, COMMON_WORDS, "place")
        .filter(F.col("candidate").isNotNull())
        .groupBy("language")
        .agg(
            _collect_ordered("candidate").alias("common_words"),
            _collect_ordered("count").alias("common"),
        )
    )
    totals = word_counts.groupBy("language").agg(F.sum("count").alias("words"))
    return (
        class_counts.join(totals, "language")
        .join(common_words, "language", "left")
        .select(
            "language.lang",
            "class_counts",
            F.coalesce("common_words", F.array()).alias("common_words"),
            _append_remainder(F.coalesce("common", F.array()), F.col("words")).alias(
                "word_counts"
            ),
        )
    )


def evaluate_quality(
    documents: DataFrame,
    profiles: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the base counts, ``base_failed``, both distances and the ``kept`` flag to every row.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by 5-grams
    that repeat within the text). Too few words or too many repeated words fail the base rules.

    A distance is null, and its check is skipped, if the text is below the minimum length or its language
    has no profile. Null text is treated as empty and fails the base rules. Duplicate rows get equal results.
    """
    profile_lookup = broadcast_if_small(profiles.withColumnRenamed("lang", "of_lang"))
    text = F.col("text")
    words = F.col("words")
    n_words = F.col("n_words")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length("spaced") - F.size(words),
        "n_symbols": count_matches(text, SYMBOL_PATTERN),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(F.col("spaced")),
    }
    char_distance = _adjusted_js_distance(
        _class_counts(text), F.col("class_counts"), n_words
    )
    word_distance = _adjusted_js_distance(
        _word_counts(words, F.col("common_words")), F.col("word_counts"), n_words
    )
    quality_signals = {
        "base_failed": (n_words < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
        "char_distance": F.when(F.length(text) >= thresholds.min_chars, char_distance),
        "word_distance": F.when(n_words >= thresholds.min_words, word_distance),
    }
    is_char_outlier = F.col("char_distance") > thresholds.max_char_distance
    is_word_outlier = F.col("word_distance") > thresholds.max_word_distance
    evaluated = (
        documents.select(F.struct("*").alias("row"), "lang", _text_or_empty())
        .join(profile_lookup, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
        .withColumn("words", split_words(text))
        .withColumn("spaced", F.concat_ws(" ", F.lit(""), words))
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .withColumns(quality_signals)
        .withColumn(
            "kept",
            ~F.coalesce(
                F.col("base_failed") | is_char_outlier | is_word_outlier, F.lit(False)
            ),
        )
    )
    row = F.col("row")
    for name in (*counts, *quality_signals, "kept"):
        row = row.withField(name, F.col(name))
    return evaluated.select(row.alias("row")).select("row.*")


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it inside its lambdas."""
    return F.transform(F.array(value), body)[0]


def _array_sum(values: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def _append_remainder(counts: Column, total: Column) -> Column:
    return _let(
        counts, lambda values: F.array_append(values, total - _array_sum(values))
    )


def _collect_ordered(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("place", column)))[column]


def _is_short(word: Column) -> Column:
    return F.length(word) <= MAX_COMMON_WORD_LENGTH


def _class_counts(text: Column) -> Column:
    """Count characters per class, stripping the bulk class first so the other patterns scan less text."""

    def count_classes(rare_chars: Column) -> Column:
        bulk_count = (F.length(text) - F.length(rare_chars)).cast("bigint")
        return F.array(
            bulk_count,
            *(count_matches(rare_chars, pattern) for pattern in RARE_CLASSES),
        )

    return _append_remainder(
        _let(F.regexp_replace(text, f"{BULK_CLASS}+", ""), count_classes),
        F.length(text),
    )


def _word_counts(words: Column, common_words: Column) -> Column:
    """Return the count of each common word, followed by the count of all other words.

    Short words are individually space-padded and concatenated. Each count is derived from how much
    that string shrinks when the word is removed.
    """

    def count_occurrences(text: Column, substring: Column) -> Column:
        return (
            F.octet_length(text) - F.octet_length(F.replace(text, substring))
        ) / F.octet_length(substring)

    padded_words = F.transform(
        common_words, lambda word: F.concat(F.lit(" "), word, F.lit(" "))
    )
    joined = F.concat(
        F.lit(" "), F.array_join(F.filter(words, _is_short), "  "), F.lit(" ")
    )
    counts = _let(
        joined,
        lambda text: F.transform(
            padded_words, lambda word: count_occurrences(text, word)
        ),
    )
    return _append_remainder(counts.cast("array<bigint>"), F.size(words))


def _adjusted_js_distance(
    counts: Column, reference_counts: Column, n_words: Column
) -> Column:
    """Compute the Jensen-Shannon distance, corrected for sampling noise in a text of ``n_words`` words.

    The noise follows a chi-squared distribution. Its mean plus ``NOISE_STDDEVS`` standard deviations
    is subtracted from the divergence.
    """

    def normalize(histogram: Column) -> Column:
        return _let(
            _array_sum(histogram),
            lambda total: F.transform(histogram, lambda n: F.try_divide(n, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)) / 2)

    def excess_divergence(observed: Column) -> Column:
        terms = F.zip_with(
            normalize(observed),
            normalize(reference_counts),
            lambda p, q: kl_term(p, q) + kl_term(q, p),
        )
        dof = F.size(observed) - 1
        noise = F.try_divide(
            dof + NOISE_STDDEVS * F.sqrt(2 * dof), 8 * math.log(2) * n_words
        )
        return _array_sum(terms, "double") - noise

    return _let(
        _let(counts, excess_divergence),
        lambda excess: F.when(excess < 0, 0.0).otherwise(F.sqrt(excess)),
    )


def _count_duplicate_lines(text: Column) -> Column:
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _let(
        nonblank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(spaced_text: Column) -> Column:
    """Count the words covered by repeated n-grams. Each input word must be preceded by a single space.

    N-grams are sorted to make duplicates adjacent. The sort is skipped if there are no duplicates.
    """

    def find_repeat_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_entries, index - 1)
            next_entry = F.get(sorted_entries, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return _array_sum(
            F.transform(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW)))
        )

    def count_repeats(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams,
            lambda ngram, index: F.struct(ngram.alias("window"), index.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            _let(_let(F.sort_array(entries), find_repeat_starts), count_covered_words),
        )

    pattern = " ".join([WORD_PATTERN] * REPEAT_WINDOW)
    return F.coalesce(
        _let(
            F.regexp_extract_all(spaced_text, F.lit(f" (?=({pattern}))"), 1),
            count_repeats,
        ),
        F.lit(0),
    )
