"""Mix sources to target weights by weighted sampling (Efraimidis and Spirakis, 2006).

Each source contributes as many full epochs as fit its target. For the remainder, each document draws
an exponential key scaled by its quality, and documents are sampled in key order until their cumulative
size is closest to the target. This yields one cutoff key per source, so the documents themselves are
never sorted or shuffled. Everything here runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.llm.words import SYMBOL_PATTERN, WORD_PATTERN, count_matches
from callsheet.operators.lookup import broadcast_if_small
from callsheet.operators.ordered import with_running_totals
from callsheet.operators.sampling import hash_to_exponential
from callsheet.workspace import checkpoint

MIN_QUALITY = 1e-6
SYMBOL_PENALTY = 50


@dataclass(frozen=True)
class MixConfig:
    """Configures how much to sample from each source.

    ``weights`` are assigned cyclically to the sources, sorted by code point with nulls last. The total
    budget is ``budget`` times the corpus size. Each source is capped at ``max_epochs`` times its size;
    any excess allocation is redistributed by weight among the other sources.
    """

    weights: Sequence[float] = (1,)
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.weights, default=0) <= 0 or self.budget < 0 or self.max_epochs < 0:
            raise ValueError(
                "Weights must be positive, and the budget and the epochs not negative"
            )


def measure_documents(documents: DataFrame) -> DataFrame:
    """Add ``size`` (word count, 0 for null text) and ``quality`` (1, decreasing with the symbol ratio)."""
    text = F.col("text")
    symbol_ratio = count_matches(text, SYMBOL_PATTERN) / F.greatest(
        F.octet_length(text), F.lit(1)
    )
    quality = 1 / (1 + SYMBOL_PENALTY * symbol_ratio)
    return documents.withColumns(
        {"size": count_matches(text, WORD_PATTERN), "quality": quality}
    )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``source_size``, the source's ``target`` size and the number of ``copies`` to sample of each row.

    Requires ``doc_id``, ``source``, ``size`` and ``quality``. The result depends only on those columns
    and the seed. A source deviates from its target by at most half a document.

    Null is treated as a separate source. Rows whose size is 0 or null get no copies, and a null or
    non-positive quality is treated as ``MIN_QUALITY``. Rows that match on all four columns, null
    ids included, get the same sampling key and are selected or skipped together.
    """
    quality = F.greatest(
        F.nanvl(F.col("quality").cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
    )
    keyed = documents.select(
        F.struct("*").alias("row"),
        "source",
        F.coalesce("size", F.lit(0)).alias("size"),
        (
            hash_to_exponential(F.xxhash64(F.lit(config.seed), "doc_id", "size"))
            / quality
        ).alias("key"),
    )
    key_sizes = checkpoint(
        keyed.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    targets = _allocate_budget(
        key_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )

    fits_remainder = F.col("running_size") - F.col("size") / 2 < F.col("remainder")
    cutoffs = (
        _with_source_columns(
            with_running_totals(key_sizes, ["source"], ["key"], "size"), targets
        )
        .groupBy("source", "source_size", "target", "epochs")
        .agg(F.max(F.when(fits_remainder, F.col("key"))).alias("cutoff"))
    )
    extra_copy = F.coalesce(F.col("key") <= F.col("cutoff"), F.lit(False)).cast(
        "bigint"
    )
    copies = F.when(F.col("size") > 0, F.col("epochs") + extra_copy).otherwise(0)
    row = (
        F.col("row")
        .withField("source_size", F.col("source_size"))
        .withField("target", F.col("target"))
    )
    plan = _with_source_columns(keyed, cutoffs).select(
        row.withField("copies", copies).alias("row")
    )
    return plan.select("row.*")


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated as specified by :func:`plan_mix`."""
    packed = documents.select(
        F.struct("*").alias("document"), "doc_id", "source", "text"
    )
    plan = plan_mix(measure_documents(packed).drop("text"), config)
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return plan.select("document", repeats).select("document.*")


def _allocate_budget(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget across sources by water-filling, without iterating.

    Sources reach their cap in order of capacity per unit weight. Assuming that all sources before a
    given one are capped gives a candidate budget per unit weight; the true value is the largest candidate.
    """
    flagged = sources.withColumns(
        {"unnamed": F.col("source").isNull(), "one": F.lit(1)}
    )
    numbered = with_running_totals(flagged, [], ["unnamed", "source"], "one")
    weights = F.lit([float(weight) for weight in config.weights])
    weight = F.get(
        weights, ((F.col("running_one") - 1) % len(config.weights)).cast("int")
    )
    size = F.col("source_size")
    weighted = numbered.select(
        "source", size, weight.alias("weight"), (size / weight).alias("depth")
    )
    ordered = checkpoint(
        with_running_totals(weighted, [], ["depth", "source"], "source_size", "weight")
    )

    already_allocated = config.max_epochs * (F.col("running_source_size") - size)
    remaining_weight = F.col("total_weight") - F.col("running_weight") + F.col("weight")
    budget_per_weight = (
        config.budget * F.col("total_source_size") - already_allocated
    ) / remaining_weight
    allocation = F.col("weight") * ordered.select(F.max(budget_per_weight)).scalar()
    return (
        ordered.select(
            "source",
            size,
            F.least(allocation, size * float(config.max_epochs)).alias("target"),
        )
        .withColumn("epochs", F.floor(F.col("target") / F.greatest(size, F.lit(1))))
        .withColumn("remainder", F.col("target") - F.col("epochs") * size)
    )


def _with_source_columns(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(per_source.withColumnRenamed("source", "of_source"))
    return df.join(lookup, F.col("source").eqNullSafe(F.col("of_source")))
