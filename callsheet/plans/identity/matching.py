"""Probabilistic entity resolution for the people list, using a model trained on the archive.

The list has no primary key, so two entries that share a name key or an original-name key are either
the same person or a name collision. The archive provides labelled examples of both, from which a
logistic regression learns a weight for each field agreement. That score is combined with prior odds
estimated from the list itself: the duplicate rate divided by the name's expected collisions.

Names match only in full. A name with a hyphenated suffix also matches the name without it, but
never one with a different suffix: Lind-Berg can match Lind, while Min-jun cannot match Min-ho.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.operators.aggregates import count_by
from callsheet.operators.components import connected_components
from callsheet.operators.lookup import broadcast_if_small
from callsheet.operators.ordered import with_previous
from callsheet.operators.regression import LinearModel, fit_logistic, probability
from callsheet.plans.identity.name_keys import build_name_keys, text_id
from callsheet.rules import DEPARTMENT, PERSON_COLUMNS
from callsheet.sources.tables import read_table
from callsheet.workspace import checkpoint, output_folder

NAME_FIELDS = ("name_key", "original_key")
FIELDS = (*NAME_FIELDS, "gender", DEPARTMENT)

# A name is rare if its expected count by chance is below this threshold. The second value is
# a lower bound on the expected collisions of any name.
RARE_NAME_THRESHOLD = 0.1
MIN_NAME_COLLISIONS = 0.005
# Prior for the duplicate rate, before observing rare names: about one duplicate per this many entries.
ENTRIES_PER_DUPLICATE = 20

# Blocking rules: maps the fields on which entries must agree to be compared to a name collision limit.
# At or above the limit that agreement cannot yield a match, so more common names can be skipped.
type Blockings = Mapping[tuple[str, ...], float]


def match_people(
    people: DataFrame, snapshots: DataFrame
) -> tuple[DataFrame, LinearModel]:
    """Cluster the distinct entries of ``people`` by person and return them with the fitted model.

    Each entry has its ``row_count``, the ``person_key`` of its cluster, and the highest
    ``match_probability`` among its edges (null if it is unmatched).
    """
    digest = F.unhex(F.md5(F.to_json(F.struct(*PERSON_COLUMNS))))
    entries = checkpoint(count_by(people, *PERSON_COLUMNS)).withColumn("id", digest)
    keys = broadcast_if_small(build_name_keys(entries, snapshots).drop("text"))

    model = _fit_match_model(
        _with_comparison_struct(
            snapshots.withColumnRenamed("person_id", "id"), keys.filter("is_archived")
        )
    )
    candidates = _with_comparison_struct(entries, keys).filter("has_company")
    edges = checkpoint(
        _find_match_edges(candidates, model, _estimate_duplicate_rate(keys))
    )
    max_probabilities = (
        edges.select(F.explode(F.array("a", "b")).alias("id"), "probability")
        .groupBy("id")
        .agg(F.max("probability").alias("match_probability"))
    )
    matched = max_probabilities.join(
        connected_components(edges).withColumnRenamed("node", "id"), "id"
    )
    person_key = F.hex(F.coalesce("component", "id")).alias("person_key")
    resolved_entries = entries.join(broadcast_if_small(matched), "id", "left")
    return (
        resolved_entries.select(
            *PERSON_COLUMNS, "row_count", person_key, "match_probability"
        ),
        model,
    )


def same_person_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each distinct entry in the people list a key shared by all entries for the same person."""
    people = read_table(spark, tables, "people")
    snapshots = read_table(spark, tables, "people_daily")
    resolved_entries, model = match_people(people, snapshots)
    model.save(spark, output_folder(spark, "matching-model"))
    return resolved_entries


def _estimate_duplicate_rate(keys: DataFrame) -> float:
    """Estimate the average number of duplicates (other entries for the same person) per entry.

    Uses rare names, for which any matches beyond those expected by chance are treated as duplicates.
    """
    rare_names = keys.filter(F.col("expected") < RARE_NAME_THRESHOLD).dropDuplicates(
        ["key"]
    )
    name_count = F.col("as_name")
    excess_matches = F.greatest(
        F.sum(name_count * (name_count - 1 - F.col("expected"))), F.lit(0.0)
    )
    entry_count, duplicate_count = rare_names.agg(
        F.coalesce(F.sum(name_count), F.lit(0)), excess_matches
    ).first()
    return min((duplicate_count + 1) / (entry_count + ENTRIES_PER_DUPLICATE), 1.0)


def _with_comparison_struct(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``entry``, a struct of the comparison fields, using hashes to keep it compact.

    A row with a hyphenated name suffix is also emitted without the suffix, flagged ``is_shortened``.
    A row of the people list can share a key with another entry only if ``has_company`` is true.
    """
    # Observed counts are reliable for common names; for rare names the token-based estimate is better.
    other_count = F.greatest("as_name", "as_original", F.lit(2)) - 2
    collisions = (other_count + 1) * F.col("expected") / (F.col("expected") + 1)
    is_shared = (F.greatest("as_name", "as_original") > 1) | F.col("is_extended")
    name_attributes = F.struct(
        "key",
        "shorter_key",
        collisions.alias("namesakes"),
        is_shared.alias("is_shared"),
    )
    is_shortened = F.col("is_shortened")

    def get_name_key(name_type: str) -> Column:
        return F.coalesce(
            F.when(is_shortened, F.col(f"{name_type}.shorter_key")), f"{name_type}.key"
        )

    entry = F.struct(
        "id",
        is_shortened,
        get_name_key("current").alias("name_key"),
        get_name_key("original").alias("original_key"),
        F.col("current.namesakes"),
        F.col("original.namesakes").alias("original_namesakes"),
        "gender",
        F.xxhash64(DEPARTMENT).alias(DEPARTMENT),
        F.asinh(F.coalesce("popularity", F.lit(0.0))).alias("level"),
    )
    return (
        _join_name_attributes(df, keys.select("text_id", name_attributes))
        .withColumn("is_shortened", F.explode(F.lit([False, True])))
        .filter(
            ~is_shortened
            | F.coalesce("current.shorter_key", "original.shorter_key").isNotNull()
        )
        .withColumn("entry", entry)
        .withColumn(
            "has_company",
            F.greatest(is_shortened, "current.is_shared", "original.is_shared"),
        )
    )


def _join_name_attributes(df: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Join ``name_lookup`` on text id to add attributes for the ``current`` and ``original`` names.

    Only rows with two different names go through a second join.
    """

    def join_lookup(subset: DataFrame, name_type: str) -> DataFrame:
        return subset.join(
            name_lookup.toDF(f"{name_type}_id", name_type), f"{name_type}_id", "left"
        )

    is_same = F.col("is_same")
    keyed = df.withColumns(
        {
            "current_id": text_id("name"),
            "original_id": text_id("original_name"),
            "is_same": F.col("name").eqNullSafe(F.col("original_name")),
        }
    )
    has_one_name = is_same | F.col("original_name").isNull()
    one_name_rows = join_lookup(keyed.filter(has_one_name), "current").withColumn(
        "original", F.when(is_same, F.col("current"))
    )
    two_name_rows = join_lookup(
        join_lookup(keyed.filter(~has_one_name), "current"), "original"
    )
    return one_name_rows.unionByName(two_name_rows)


def _expected_name_collisions(
    entry: Column, same_name: Column, same_original: Column
) -> Column:
    """Return the expected collisions for the rarer of the names that an entry shares with another.

    A shortened entry has no frequency estimate for its shorter name, so it gets the lower bound
    and the other entry supplies the estimate.
    """
    collisions = F.least(
        F.when(same_name, entry["namesakes"]),
        F.when(same_original, entry["original_namesakes"]),
    )
    return F.greatest(
        F.when(~entry["is_shortened"], collisions), F.lit(MIN_NAME_COLLISIONS)
    )


def _compare_sorted_neighbours(
    entries: DataFrame, blocking_rules: Blockings, order_by: Sequence[Column]
) -> DataFrame:
    """Compare each ``entry`` with ``other``, the nearest preceding unshortened entry in its block.

    Blocks containing shortened entries are also scanned in reverse. ``order_by`` must be numeric.
    A pair is emitted once for every scan that finds it.
    """
    entry = F.col("entry")
    other = F.col("other")
    rule = F.col("blocking")
    rule_structs = (
        F.struct(
            *(F.lit(field in fields).alias(field) for field in FIELDS),
            F.lit(limit).alias("limit"),
        )
        for fields, limit in blocking_rules.items()
    )
    block_values = {field: F.when(rule[field], entry[field]) for field in FIELDS}
    block_key = F.xxhash64(rule, *map(F.xxhash64, block_values.values()))
    # Sorting by name first keeps an entry's per-block copies together, which improves compression.
    name_key = F.coalesce(block_values["original_key"], block_values["name_key"])
    blocked_entries = (
        checkpoint(entries)
        .withColumn("blocking", F.explode(F.array(*rule_structs)))
        .filter(name_key.isNotNull())
        .filter(
            _expected_name_collisions(entry, *(rule[field] for field in NAME_FIELDS))
            < rule["limit"]
        )
        .select(*entries.columns, name_key.alias("name"), block_key.alias("block"))
    )
    bidirectional_blocks = broadcast_if_small(
        blocked_entries.filter(entry["is_shortened"]).select("block").distinct()
    )
    reverse_scan = blocked_entries.join(
        bidirectional_blocks, "block", "left_semi"
    ).withColumn("step", F.lit(-1))
    scans = blocked_entries.withColumn("step", F.lit(1)).unionByName(reverse_scan)
    sort_keys = [F.col("step") * column.cast("double") for column in order_by]
    unshortened = F.when(~entry["is_shortened"], entry)
    pairs = with_previous(
        scans, ["name", "block", "step"], sort_keys, unshortened, "other"
    )
    return (
        pairs.dropna(subset="other")
        .select("entry", "other")
        .withColumns(_pair_features(entry, other))
    )


def _pair_features(entry: Column, other: Column) -> dict[str, Column]:
    """Return a pair's comparison features; higher values never lower the match probability."""
    agreements = {field: entry[field].eqNullSafe(other[field]) for field in FIELDS}
    original_key = entry["original_key"]
    shares_distinct_original = (original_key == other["original_key"]) & (
        original_key != entry["name_key"]
    )
    return agreements | {
        "telling_original": F.coalesce(
            shares_distinct_original & agreements["name_key"], F.lit(False)
        ),
        "closeness": -F.abs(entry["level"] - other["level"]),
    }


def _fit_match_model(archived_entries: DataFrame) -> LinearModel:
    """Fit a model of a pair's log-likelihood ratio for a true match versus a name collision.

    Sorted by id, adjacent entries are either the same person or two arbitrary people who share a name.
    That class balance is not representative of the list, so its log odds are subtracted from the intercept.
    """
    blocking_rules = {(field,): math.inf for field in NAME_FIELDS}
    order_by = [F.col("entry.id"), F.col("entry_id")]
    candidate_pairs = _compare_sorted_neighbours(
        archived_entries.select("entry", "entry_id"), blocking_rules, order_by
    )

    # Deduplicate pairs by hash. Each field is hashed separately because xxhash64 skips nulls.
    fields = candidate_pairs.schema["entry"].dataType.names
    pair_hash = F.xxhash64(
        *(
            F.xxhash64(f"{side}.{field}")
            for side in ("entry", "other")
            for field in fields
        )
    )
    features = [*FIELDS, "telling_original", "closeness"]
    label = (F.col("entry.id") == F.col("other.id")).alias("same")
    pairs = checkpoint(
        candidate_pairs.select(label, *features, pair_hash.alias("pair"))
        .distinct()
        .drop("pair")
    )
    model = fit_logistic(pairs, features, "same", non_negative=True)
    match_count, non_match_count = pairs.agg(
        F.count_if("same"), F.count_if(~F.col("same"))
    ).first()
    return replace(
        model,
        intercept=model.intercept - math.log((match_count + 1) / (non_match_count + 1)),
    )


def _find_match_edges(
    entries: DataFrame, model: LinearModel, duplicate_rate: float
) -> DataFrame:
    """Return match edges (``a``, ``b``) with the same connected components as an all-pairs comparison.

    For any likely match, sort by popularity all entries that agree on the same fields as that pair.
    Each adjacent pair between the two agrees on those fields and is closer in popularity, so it is
    at least as likely to match. Comparing neighbours under every blocking rule that can yield a
    match therefore loses no recall, and stays linear even for the most common name.
    """

    def compute_collision_limit(fields: Sequence[str]) -> float:
        """Return the name collision count at which agreeing on ``fields`` and popularity gives even odds."""
        features = (
            [*fields, "telling_original"] if set(NAME_FIELDS) <= set(fields) else fields
        )
        max_score = model.intercept + sum(
            model.weights.get(name, 0.0) for name in features
        )
        return duplicate_rate * math.exp(max_score)

    blocking_rules = {
        fields: compute_collision_limit(fields)
        for field_count in range(1, len(FIELDS) + 1)
        for fields in combinations(FIELDS, field_count)
        if fields[0] in NAME_FIELDS
    }
    pairs = _compare_sorted_neighbours(
        entries.select("entry"),
        blocking_rules,
        [F.col("entry.level"), F.xxhash64("entry.id")],
    )
    return _filter_likely_matches(pairs, model, duplicate_rate)


def _filter_likely_matches(
    pairs: DataFrame, model: LinearModel, duplicate_rate: float
) -> DataFrame:
    """Score candidate pairs and keep those that share a name and have a match probability above 0.5."""
    entry, other = F.col("entry"), F.col("other")
    shares_name = F.greatest(*(entry[field] == other[field] for field in NAME_FIELDS))
    collisions = F.greatest(
        *(
            _expected_name_collisions(side, *map(F.col, NAME_FIELDS))
            for side in (entry, other)
        )
    )
    match_probability = probability(F.log(duplicate_rate / collisions) + model.score())
    return (
        pairs.filter(
            shares_name & ~other["is_shortened"] & (entry["id"] != other["id"])
        )
        .select(
            entry["id"].alias("a"),
            other["id"].alias("b"),
            match_probability.alias("probability"),
        )
        .filter(F.col("probability") > 0.5)
    )
