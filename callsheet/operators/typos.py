"""Find pairs of texts at edit distance 1 without an all-pairs comparison.

Each text is hashed once per character with that character deleted. Two texts differ by one
substitution if their deletion hashes match at the same position, and by one insertion if a deletion
hash of one matches the full-text hash of the other. Both are equi-joins on 64-bit keys that yield
only true matches (hash collisions are filtered out at the end), so the cost is linear in the size of
the input and output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from callsheet.operators.lookup import broadcast_if_small
from callsheet.workspace import checkpoint

# Texts are processed in chunks of this many characters. The text around a chunk is hashed once,
# so a very long text is not copied for each of its characters.
CHUNK_CHARS = 64
# Sentinel ``gap`` for keys with no character deleted. Deletion positions are 1-based.
NO_DELETION = 0

KEYS_PER_TASK = 1_000_000
MAX_TASKS = 100_000


def generate_deletion_keys(
    df: DataFrame, text_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode to one row per deleted character, with its position (``gap``) and deletion hash (``key``).

    Extra rows with ``gap`` set to ``NO_DELETION`` hold the keys that a text one character longer could have.
    """
    deletions = (
        _split_into_chunks(df, text_col, group_cols, CHUNK_CHARS)
        .filter(F.col("_piece") != "")
        .withColumn("gap", F.explode(F.sequence(F.lit(1), F.length("_piece"))))
        .withColumn("_piece", F.overlay("_piece", F.lit(""), "gap", 1))
    )
    originals = _split_into_chunks(
        df, text_col, group_cols, CHUNK_CHARS - 1
    ).withColumn("gap", F.lit(NO_DELETION))
    key = F.xxhash64("_around", "_piece").alias("key")
    return deletions.unionByName(originals).select(*df.columns, "gap", key)


def pairs_one_edit_apart(
    df: DataFrame, text_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Pair distinct rows that match on ``group_cols`` and differ in ``text_col`` by exactly one code point.

    Each pair is returned once, as the structs ``a`` and ``b``, where the text in ``a`` sorts first. Only
    row ids are shuffled with the keys; the full rows are joined back once the pairs are known.
    """
    observation = Observation()
    observed_df = df.observe(observation, F.sum(F.length(text_col)).alias("characters"))
    indexed_df = checkpoint(
        observed_df.withColumn("_number", F.monotonically_increasing_id())
    )
    keys = generate_deletion_keys(indexed_df, text_col, group_cols).select(
        "key", "gap", "_number"
    )
    members = _self_join_keys(keys, observation.get["characters"] or 0).withColumn(
        "_number", F.explode("_pair")
    )

    row = F.struct(*df.columns)
    pairs = (
        indexed_df.join(broadcast_if_small(members), "_number")
        .groupBy("_pair", *group_cols)
        .agg(F.min_by(row, text_col).alias("a"), F.max_by(row, text_col).alias("b"))
    )
    return pairs.filter(
        F.levenshtein(F.col("a")[text_col], F.col("b")[text_col], threshold=1) == 1
    ).select("a", "b")


def _self_join_keys(keys: DataFrame, key_count: int) -> DataFrame:
    """Self-join the deletion keys in a single shuffle to find candidate pairs.

    Spark's size estimate does not account for one key per character, so by default it would
    broadcast all keys or sort them in too few tasks.
    """
    cores = keys.sparkSession.sparkContext.defaultParallelism
    partitioned_keys = keys.repartition(
        min(max(key_count // KEYS_PER_TASK, cores), MAX_TASKS), "key"
    )
    gap, other_gap = F.col("gap"), F.col("other_gap")
    is_substitution = (gap == other_gap) & (F.col("_number") < F.col("other"))
    return (
        partitioned_keys.join(
            partitioned_keys.toDF("key", "other_gap", "other").hint("merge"), "key"
        )
        .filter(
            F.when(gap == NO_DELETION, other_gap != NO_DELETION).otherwise(
                is_substitution
            )
        )
        .select(F.sort_array(F.array("_number", "other")).alias("_pair"))
        .distinct()
    )


def _split_into_chunks(
    df: DataFrame, text_col: str, group_cols: Sequence[str], width: int
) -> DataFrame:
    """Emit a ``_piece`` of ``width`` characters every ``CHUNK_CHARS``, hashing the rest as ``_around``."""
    start = F.col("_start")
    return df.withColumn(
        "_start",
        F.explode(F.sequence(F.lit(0), F.length(text_col), F.lit(CHUNK_CHARS))),
    ).withColumns(
        {
            "_piece": F.substr(text_col, start + 1, F.lit(width)),
            "_around": F.xxhash64(
                *group_cols,
                F.left(text_col, start),
                F.substr(text_col, start + width + 1),
            ),
        }
    )
