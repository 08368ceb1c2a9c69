"""Evaluate entity resolution on synthetic people who do not appear in the training archive."""

import itertools
import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from callsheet.operators.regression import LinearModel
from callsheet.plans.identity import matching
from callsheet.plans.identity.matching import match_people, same_person_matching
from callsheet.plans.identity.name_keys import build_name_keys
from callsheet.rules import PERSON_COLUMNS
from callsheet.sources.tables import SCHEMAS, inline_table, read_table
from tests.building import day, person, write_tables
from tests.comparing import assert_same_rows, to_sorted_rows, parse_stored_path
from tests.measuring import track_shuffle_reads

NAME_CORRUPTIONS = {
    "none": lambda name: name,
    "typo": lambda name: name[:-3] + "x" + name[-2:],
    "lost space": lambda name: name.replace(" ", ""),
    "swapped words": lambda name: " ".join(reversed(name.split())),
    "case and spaces": lambda name: f" {name.upper()}",
    "married": lambda name: f"{name}-Quist",
    "renamed": lambda name: name[::-1],
}

DISTINCT_PERSON_NAME_PAIRS = [
    ("Gwak Min-jun", "Gwak Min-ho"),
    ("Jean-Luc Vexin", "Jean-Paul Vexin"),
    ("Omar Al-Qadri", "Omar Al-Zubaidi"),
]
SAME_PERSON_NAME_PAIRS = [
    ("Quillon Brastock", "QuillonBrastock"),
    ("Wyn Oxley", "Wyn Oxley-Chivers"),
    ("Zev Wyx", "Zev Wix"),
]


def make_similar_persons(names):
    return frozenset(
        person(name, "Sound", 5 + i / 100, 2, name) for i, name in enumerate(names)
    )


def get_pairs_within_groups(groups):
    return {
        frozenset(pair) for group in groups for pair in itertools.combinations(group, 2)
    }


def get_matched_pairs(resolved_df):
    entries_by_person = defaultdict(list)
    for row in resolved_df.collect():
        entries_by_person[row.person_key].append(row[: len(PERSON_COLUMNS)])
    return get_pairs_within_groups(entries_by_person.values())


def generate_synthetic_persons(rng, count):
    """Yield person records with a few very common names and a long tail of rare ones."""
    words = ["".join(rng.choices("abdefgiklmnoprstu", k=7)).title() for _ in range(300)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    for _ in range(count):
        name = " ".join(rng.choices(words, weights, k=2))
        department = rng.choice(["Acting", "Acting", "Sound", "Writing"])
        yield person(
            name, department, rng.lognormvariate(2, 1), rng.choice([1, 2]), name
        )


def make_noisy_duplicate(rng, entry, corruption):
    name, gender, department, original_name, score = entry
    return (
        NAME_CORRUPTIONS[corruption](name),
        gender,
        department,
        original_name,
        score * rng.lognormvariate(0, 0.05),
    )


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    """Return the ground-truth duplicate pairs with their corruption types, and the predicted pairs."""
    rng = random.Random(0)
    persons = list(generate_synthetic_persons(rng, 6000))
    train_entries = persons[:3000]
    holdout_entries = persons[3000:]
    daily_rows = []
    for person_id, entry in enumerate(train_entries):
        later_entry = make_noisy_duplicate(
            rng, entry, rng.choice([*["none"] * 8, "married", "renamed"])
        )
        daily_rows += [
            (2 * person_id, day(1), person_id, *entry),
            (2 * person_id + 1, day(9), person_id, *later_entry),
        ]
    duplicates = [
        (entry, make_noisy_duplicate(rng, entry, corruption), corruption)
        for entry, corruption in zip(
            holdout_entries[: 30 * len(NAME_CORRUPTIONS)],
            itertools.cycle(NAME_CORRUPTIONS),
        )
    ]
    people = [
        *holdout_entries,
        *(duplicate for _, duplicate, _ in duplicates),
        person(None),
        person("-"),
        person(" "),
    ]
    people += [
        entry
        for names in DISTINCT_PERSON_NAME_PAIRS + SAME_PERSON_NAME_PAIRS
        for entry in make_similar_persons(names)
    ]
    tables = write_tables(
        tmp_path_factory.mktemp("matching"), people=people, people_daily=daily_rows
    )
    matched_pairs = get_matched_pairs(same_person_matching(spark, tables))
    return {
        frozenset(pair): corruption for *pair, corruption in duplicates
    }, matched_pairs


def test_precision_is_high_despite_shared_names(outcome):
    true_pairs, matched_pairs = outcome
    assert len(matched_pairs & true_pairs.keys()) / len(matched_pairs) > 0.8


@pytest.mark.parametrize("damage", NAME_CORRUPTIONS)
def test_most_duplicates_are_matched_for_each_corruption_type(outcome, damage):
    true_pairs, matched_pairs = outcome
    expected_pairs = {
        pair for pair, corruption in true_pairs.items() if corruption == damage
    }
    assert len(expected_pairs & matched_pairs) / len(expected_pairs) > 0.5


@pytest.mark.parametrize("names", DISTINCT_PERSON_NAME_PAIRS + SAME_PERSON_NAME_PAIRS)
def test_matching_compares_full_names(outcome, names):
    _, matched_pairs = outcome
    assert (make_similar_persons(names) in matched_pairs) == (
        names in SAME_PERSON_NAME_PAIRS
    )


def test_precision_and_recall_on_archive_holdout(spark, sample):
    archive_pdf = pd.read_parquet(f"{sample}/people_daily.parquet").sort_values(
        ["snapshot_date", "entry_id"]
    )
    boundary_ids = (
        archive_pdf[archive_pdf.person_id % 2 == 1]
        .groupby("person_id")
        .entry_id.agg(["first", "last"])
    )
    daily_df = read_table(spark, sample, "people_daily")
    holdout_df = daily_df.where(
        F.col("entry_id").isin(
            [*boundary_ids["first"].tolist(), *boundary_ids["last"].tolist()[::4]]
        )
    )
    entries_by_person = defaultdict(set)
    for person_id, *entry in holdout_df.select("person_id", *PERSON_COLUMNS).collect():
        entries_by_person[person_id].add(tuple(entry))

    resolved_df, _ = match_people(
        holdout_df.select(*PERSON_COLUMNS), daily_df.where(F.col("person_id") % 2 == 0)
    )
    true_pairs = get_pairs_within_groups(entries_by_person.values())
    matched_pairs = get_matched_pairs(resolved_df)
    precision, recall = (
        len(matched_pairs & true_pairs) / len(pairs)
        for pairs in (matched_pairs, true_pairs)
    )
    print(
        f"Precision {precision:.2f} and recall {recall:.2f} on {len(true_pairs)} pairs"
    )
    assert precision > 0.9
    assert recall > 0.8


def test_sorted_neighborhood_yields_same_clusters_as_cross_join(spark):
    rng = random.Random(1)
    surnames = "Lind", "Lind-Berg", "Lind-Quist", "Ek"
    names = [f"{first} {last}" for first in ("Marta", "Oleg") for last in surnames]
    rows = []
    for row_id, name in enumerate(rng.choices(names, range(1, 9), k=120)):
        original_name = rng.choice([name, name, None, rng.choice(names)])
        score = rng.lognormvariate(2, 2)
        rows.append(
            (
                row_id,
                *person(
                    name, rng.choice("AS"), score, rng.choice([1, 2]), original_name
                ),
            )
        )
    people_df = inline_table(spark, rows, f"id bigint, {SCHEMAS['people']}")
    entries_df = (
        matching._with_comparison_struct(
            people_df, build_name_keys(people_df, people_df)
        )
        .select("entry")
        .checkpoint()
    )
    weights = {
        "name_key": 3,
        "original_key": 2,
        "gender": 1,
        "known_for_department": 1,
        "closeness": 5,
    }
    model = LinearModel(-2.5, weights | {"telling_original": 1})

    cross_joined_df = entries_df.crossJoin(entries_df.toDF("other"))
    all_pairs_df = cross_joined_df.withColumns(
        matching._pair_features(F.col("entry"), F.col("other"))
    )

    def find_clusters(edges_df):
        cluster_by_id = {row_id: frozenset([row_id]) for row_id in range(len(rows))}
        for src, dst, _ in edges_df.collect():
            cluster_by_id |= dict.fromkeys(
                merged := cluster_by_id[src] | cluster_by_id[dst], merged
            )
        return set(cluster_by_id.values())

    expected = find_clusters(matching._filter_likely_matches(all_pairs_df, model, 0.5))
    assert 20 < len(expected) < 110
    assert find_clusters(matching._find_match_edges(entries_df, model, 0.5)) == expected


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_every_distinct_entry_gets_one_person_key(spark, request, capsys, tables):
    tables_dir = request.getfixturevalue(tables)
    entry_counts_df = (
        read_table(spark, tables_dir, "people").groupBy(*PERSON_COLUMNS).count()
    )
    resolved_df = same_person_matching(spark, tables_dir).dropna(subset="person_key")
    assert_same_rows(
        resolved_df.select(*PERSON_COLUMNS, "row_count"),
        to_sorted_rows(entry_counts_df),
    )
    loaded_model = LinearModel.load(
        spark, parse_stored_path(capsys.readouterr().out, "matching-model")
    )
    assert ("name_key" in loaded_model.weights) == (tables == "awkward")


def test_name_variants_share_one_key(spark):
    variants = ["Marta Lind", "LIND, Márta", "MartaLind", "Matra Lind", "Marta Lindd"]
    rows = [
        person(name, original="Marta Lind")
        for name in [*variants, "Marta Berg", "Marta Lind-Berg", "-"]
    ]
    people_df = inline_table(spark, rows, SCHEMAS["people"])
    keys_df = build_name_keys(people_df, people_df)
    groups_df = keys_df.groupBy("key", "as_name").agg(
        F.sort_array(F.collect_list("text"))
    )
    expected = [(5, sorted(variants)), (1, ["Marta Berg"]), (1, ["Marta Lind-Berg"])]
    assert_same_rows(groups_df.drop("key"), expected)
    rows_by_text = {row.text: row for row in keys_df.collect()}
    assert rows_by_text["Marta Lind-Berg"].shorter_key == rows_by_text["Marta Lind"].key


def test_names_without_typo_candidates_are_not_shuffled_once_per_character(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abdefgiklmnoprstu", k=15)) for _ in range(60)]
    names = [" ".join(pair) for pair in itertools.combinations(words, 2)]
    typo = names[0][:-1]
    rows = [
        *(person(name, original=name) for name in names),
        person(typo, original=None),
    ]
    people_df = inline_table(spark, rows, SCHEMAS["people"])
    with track_shuffle_reads(spark) as stages:
        keys = {
            row.text: row.key for row in build_name_keys(people_df, people_df).collect()
        }
    assert keys[typo] == keys[names[0]]
    assert len(set(keys.values())) == len(names)
    assert sum(map(sum, stages)) < 10 * len(names)


def test_pruning_singletons_preserves_all_match_edges(spark):
    singletons = [
        ("Ines Vogt", "Ines Vogt"),
        ("Ruth Amsel", None),
        ("Kai Dorn", "Ines Amsel"),
        (None, None),
    ]
    pairs = [
        [("Marta Lind", None), ("LIND, Marta", None)],
        [("Oleg Ek", "Oleg Ek"), ("Oleg Ek-Berg", "Oleg Ek-Berg")],
        [("Tove Holm", "Tove Quist"), (None, "Tove Quist")],
        [("Una Falk", "Una Strand"), ("Una Wolde", "Una Strand-Moen")],
    ]
    names = [*itertools.chain(*pairs), *singletons]
    rows = [
        (row_id, name, 1, "Sound", original_name, 5.0)
        for row_id, (name, original_name) in enumerate(names)
    ]
    people_df = inline_table(spark, rows, f"id bigint, {SCHEMAS['people']}")
    candidates_df = (
        matching._with_comparison_struct(
            people_df, build_name_keys(people_df, people_df)
        )
        .where("has_company")
        .checkpoint()
    )
    assert {row.id for row in candidates_df.collect()} == set(range(8))
    edges_df = matching._find_match_edges(candidates_df, LinearModel(10.0, {}), 0.5)
    assert {tuple(sorted(edge[:2])) for edge in edges_df.collect()} == {
        (0, 1),
        (2, 3),
        (4, 5),
        (6, 7),
    }
