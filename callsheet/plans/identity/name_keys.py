"""Normalize full-name variants to a single match key and compute each key's frequency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsheet.functions.text import fold_name
from callsheet.operators.lookup import broadcast_if_small
from callsheet.operators.sieve import apply_bloom_filter
from callsheet.operators.typos import generate_deletion_keys
from callsheet.workspace import checkpoint

WORD_PATTERN = r"[\p{L}\p{N}]+"
# A hyphenated suffix, such as a married name, at the end of a name or of a surname before a comma.
NAME_SUFFIX_PATTERN = r"(?<=[\p{L}\p{N}])-[\p{L}\p{N}]++(?=,|\z)"
# In shorter names, including most Chinese and Korean ones, one edit is a different name, not a typo.
MIN_CORRECTION_LENGTH = 6
# A word that occurs in at least this many distinct original names is assumed to be spelled correctly.
MIN_TRUSTED_SUPPORT = 2


def build_name_keys(list_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Assign a match ``key`` to every ``text`` used as a name or original name in either table.

    The key covers all words of the name. It ignores case, accents, punctuation, word order and one
    typo, which may be a missing space. A name with a hyphenated suffix also gets a ``shorter_key``,
    computed without the suffix. Texts with no words, such as a lone hyphen, are dropped.

    ``as_name`` and ``as_original`` count the key's occurrences in ``list_df``, and ``expected`` is the
    expected count if words were independent. ``is_extended`` flags a key that is also some name's
    shorter key. ``is_archived`` flags texts found in ``archive_df``, and ``text_id`` is :func:`text_id`.
    """
    texts = _count_name_occurrences(list_df, archive_df).withColumn(
        "folded", fold_name(F.col("text"))
    )
    texts = checkpoint(texts.withColumn("number", F.monotonically_increasing_id()))
    words = texts.withColumn("word", F.explode(_words(F.col("folded"))))
    vocabulary = words.groupBy("word").agg(
        F.count_if("is_original").alias("support"),
        F.greatest(F.sum("as_name"), F.sum("as_original")).alias("bearers"),
    )

    row_count = list_df.count()
    word_freq = F.least((F.col("bearers") + 1) / (row_count + 1), F.lit(1.0))
    name_stats = (
        words.join(broadcast_if_small(vocabulary), "word")
        .groupBy("number")
        .agg(
            F.min("support").alias("support"),
            F.round(F.sum(F.log(word_freq)), 6).alias("log_share"),
        )
    )
    without_suffix = F.regexp_replace("folded", NAME_SUFFIX_PATTERN, "")
    key_info = F.struct(
        "support",
        "log_share",
        _name_key(F.col("folded")).alias("key"),
        F.when(without_suffix != F.col("folded"), _name_key(without_suffix)).alias(
            "shorter_key"
        ),
    )
    spelling = F.array_join(_words(F.col("folded")), " ").alias("spelling")
    usage_cols = "text", "is_archived", "as_name", "as_original"
    parsed_names = checkpoint(
        texts.join(name_stats.hint("merge"), "number").select(
            "number", *usage_cols, spelling, key_info.alias("meant")
        )
    )
    corrected = parsed_names.join(
        broadcast_if_small(_find_typo_corrections(parsed_names)), "number", "left"
    )
    keyed = corrected.withColumn("meant", F.coalesce("corrected", "meant")).select(
        *usage_cols, "meant.*"
    )

    extended_keys = keyed.select(
        F.col("shorter_key").alias("key"), F.lit(True).alias("is_extended")
    )
    key_window = Window.partitionBy("key")
    return keyed.join(
        broadcast_if_small(extended_keys.distinct()), "key", "left"
    ).select(
        "key",
        "text",
        "shorter_key",
        (row_count * F.exp("log_share")).alias("expected"),
        *(
            F.sum(column).over(key_window).alias(column)
            for column in ("as_name", "as_original")
        ),
        F.col("is_extended").isNotNull().alias("is_extended"),
        "is_archived",
        text_id("text").alias("text_id"),
    )


def text_id(column: str) -> Column:
    """Hash the column's exact text into a numeric join key, to avoid shuffling the text itself."""
    return F.xxhash64(column)


def _words(normalized_name: Column) -> Column:
    return F.regexp_extract_all(normalized_name, F.lit(WORD_PATTERN), 0)


def _name_key(normalized_name: Column) -> Column:
    return F.xxhash64(F.sort_array(_words(normalized_name)))


def _count_name_occurrences(list_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    def explode_names(df: DataFrame, is_listed: bool) -> DataFrame:
        texts = F.posexplode(F.array("name", "original_name")).alias("role", "text")
        return df.select(texts, F.lit(is_listed).alias("is_listed")).dropna()

    is_listed = F.col("is_listed")
    is_original = F.col("role") == 1
    return (
        explode_names(list_df, True)
        .union(explode_names(archive_df, False))
        .groupBy("text")
        .agg(
            F.count_if(is_listed & ~is_original).alias("as_name"),
            F.count_if(is_listed & is_original).alias("as_original"),
            F.bool_or(is_original).alias("is_original"),
            F.bool_or(~is_listed).alias("is_archived"),
        )
    )


def _find_typo_corrections(parsed_names: DataFrame) -> DataFrame:
    """Map names containing a low-support word to a better-supported full name one typo away.

    Names that share a deletion key differ by one character or one transposition. The best name is
    selected per key, which avoids generating name pairs. There is one key per character, but only
    those of low-support names can yield a correction, so the rest are filtered out before the shuffle.
    """
    names = parsed_names.filter(F.length("spelling") >= MIN_CORRECTION_LENGTH).select(
        "number", "spelling", "meant"
    )
    has_low_support = F.col("meant.support") < MIN_TRUSTED_SUPPORT
    low_support = names.filter(has_low_support)
    key_count = low_support.agg(F.sum(F.length("spelling") + 1)).first()[0] or 0
    return (
        apply_bloom_filter(
            generate_deletion_keys(names, "spelling"),
            generate_deletion_keys(low_support, "spelling"),
            "key",
            key_count,
        )
        .withColumn("corrected", F.max("meant").over(Window.partitionBy("key")))
        .filter(has_low_support & (F.col("corrected") > F.col("meant")))
        .groupBy("number")
        .agg(F.max("corrected").alias("corrected"))
    )
