"""Drop rows with no join match before the shuffle, using a Bloom filter of bounded size.

The filter is a table with one row per page of bits. All bits for a key are in one word of one page.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.operators.lookup import MAX_BROADCAST_BYTES

# These settings give a false positive rate of about 0.5%.
FILTER_BYTES_PER_KEY = 2
BITS_SET_PER_KEY = 4
PAGE_WORDS = 32


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    join_key: str,
    key_count: int,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Keep rows whose ``join_key`` is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    The key must have the same type on both sides. If there are more keys than ``key_count`` or than
    fit in ``max_bytes``, the false positive rate rises, but there are never false negatives.
    """
    page_count = (
        min(key_count * FILTER_BYTES_PER_KEY, max_bytes) // (8 * PAGE_WORDS) + 1
    )
    key_hash = F.xxhash64(join_key)
    page = F.shiftrightunsigned(key_hash, 32) % page_count
    word = F.shiftrightunsigned(key_hash, 6 * BITS_SET_PER_KEY) % PAGE_WORDS
    bit_positions = (
        F.shiftrightunsigned(key_hash, 6 * i) % 64 for i in range(BITS_SET_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos.cast("int"))
        for pos in bit_positions
    )
    address_cols = {
        "_page": page,
        "_word": word,
        "_mask": reduce(lambda a, b: a.bitwiseOR(b), bits),
    }

    word, mask = F.col("_word"), F.col("_mask")
    words = (F.bit_or(F.when(word == i, mask).otherwise(0)) for i in range(PAGE_WORDS))
    # Repartition the keys by page first, so that tasks don't each shuffle a partial copy of every page.
    partitioned_keys = (
        keys_df.select(join_key).repartition(page).withColumns(address_cols)
    )
    pages = partitioned_keys.groupBy("_page").agg(F.array(*words).alias("_words"))
    return (
        df.withColumns(address_cols)
        .join(F.broadcast(pages), "_page")
        .filter(F.col("_words")[word].bitwiseAND(mask) == mask)
        .select(df.columns)
    )
