"""Test models against reference solutions or on holdout data. The datasets built here are synthetic."""

import datetime
import math
import random
import re

import numpy as np
import pandas as pd
import pytest

from callsheet.operators.regression import LinearModel
from callsheet.plans.models.departments import (
    DepartmentModel,
    fit_department_model,
    missing_department_model,
)
from callsheet.plans.models.next_list import (
    DROPOUT_FEATURES,
    list_dropout_risk,
    next_day_popularity_forecast,
    build_person_day_features,
)
from callsheet.plans.models.usual_score import expected_popularity_model
from callsheet.rules import DEPARTMENT, GENDER_LABELS, UNKNOWN
from callsheet.sources.tables import (
    SCHEMAS,
    inline_table,
    collect_reference_table,
    read_table,
)
from tests.building import make_edge_case_tables, day, person, write_tables
from tests.comparing import (
    assert_same_rows,
    read_complete_rows,
    to_sorted_rows,
    run_sql,
    parse_stored_path,
)

LAST_TWO_SNAPSHOTS_SQL = """
WITH entries AS (
    SELECT person_id, popularity, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age FROM people_daily
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY person_id, snapshot_date)
), latest AS (FROM entries WHERE age = 1), previous AS (FROM entries WHERE age = 2)
"""


def fit_reference_least_squares(tables):
    people_pdf = read_complete_rows(tables)
    labels = people_pdf.gender.map(GENDER_LABELS).fillna(UNKNOWN)
    people_pdf = people_pdf.assign(
        label=labels, is_missing=people_pdf.popularity.isna()
    )
    group_cols = [DEPARTMENT, "label"]
    train_pdf = people_pdf[people_pdf.popularity > 0]
    design_matrix = pd.get_dummies(train_pdf[group_cols], dtype=float)
    fitted = (
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(train_pdf.popularity))[0]
    )
    missing_counts = people_pdf.groupby(group_cols).is_missing.sum()
    return [
        (
            *key,
            len(group_pdf),
            int(missing_counts[key]),
            math.exp(fitted[group_pdf.index[0]]),
        )
        for key, group_pdf in train_pdf.groupby(group_cols)
    ]


def test_expected_popularity_matches_least_squares_fit(spark, awkward, capsys):
    assert_same_rows(
        expected_popularity_model(spark, awkward), fit_reference_least_squares(awkward)
    )
    assert not spark.read.parquet(
        parse_stored_path(capsys.readouterr().out, "usual-score-model")
    ).isEmpty()


def test_expected_popularity_when_departments_have_disjoint_gender_labels(
    spark, tmp_path
):
    groups = [
        ("Acting", 1),
        ("Acting", 2),
        ("Sound", 1),
        ("Sound", 2),
        ("Sound", 2),
        ("Writing", 3),
    ]
    people = [
        person("Ann", department, 2.0**n + n, gender)
        for n, (department, gender) in enumerate(groups)
    ]
    tables = write_tables(tmp_path, people=people)
    assert_same_rows(
        expected_popularity_model(spark, tables), fit_reference_least_squares(tables)
    )


def test_model_save_load_round_trip(spark, tmp_path):
    model = LinearModel(-1.5, {"one": 0.25, "other": 3.0})
    model.save(spark, str(tmp_path / "model"))
    assert LinearModel.load(spark, str(tmp_path / "model")) == model


@pytest.mark.parametrize(
    ("tables", "share_of_error"), [("sample", 1.0), ("large_sample", 0.95)]
)
def test_forecasts_beat_last_value_baseline(
    spark, request, capsys, tables, share_of_error
):
    forecasts_df = next_day_popularity_forecast(spark, request.getfixturevalue(tables))
    log_scores = np.log(forecasts_df.drop("person_id").toPandas())
    mse = log_scores.sub(log_scores.actual_popularity, axis="index").pow(2).mean()
    assert mse.predicted_popularity < share_of_error * mse.previous_popularity

    stdout = capsys.readouterr().out
    reported_mse = re.search(
        r"log error: (\S+); repeating the last score: (\S+)", stdout
    ).groups()
    expected = [mse.predicted_popularity, mse.previous_popularity]
    assert list(map(float, reported_mse)) == pytest.approx(expected)
    assert (
        LinearModel.load(spark, parse_stored_path(stdout, "score-model")).weights[
            "gap_to_mean"
        ]
        > 0
    )


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_dropout_risks_have_high_auc_and_are_calibrated(spark, request, capsys, tables):
    risks_pdf = list_dropout_risk(spark, request.getfixturevalue(tables)).toPandas()
    dropped_probs = risks_pdf.dropout_probability[risks_pdf.dropped]
    retained_probs = risks_pdf.dropout_probability[~risks_pdf.dropped]
    auc = np.greater.outer(dropped_probs.to_numpy(), retained_probs.to_numpy()).mean()
    assert auc > 0.75
    assert risks_pdf.dropout_probability.mean() == pytest.approx(
        risks_pdf.dropped.mean(), abs=0.05
    )

    stdout = capsys.readouterr().out
    assert float(re.search(r"ROC curve: (\S+)", stdout)[1]) == pytest.approx(
        auc, abs=0.02
    )
    assert (
        tuple(
            LinearModel.load(spark, parse_stored_path(stdout, "dropout-model")).weights
        )
        == DROPOUT_FEATURES
    )


def test_features_use_full_history(spark):
    days = [day(1) + datetime.timedelta(offset) for offset in range(100)]
    entries = [
        (n, snapshot_date, 7, *person(score=math.exp(100 if n == 0 else 0)))
        for n, snapshot_date in enumerate(days)
    ]
    features_df = build_person_day_features(
        inline_table(spark, entries, SCHEMAS["people_daily"]), days
    )
    assert features_df.where("leaves IS NULL").first().mean_log_score == pytest.approx(
        1.0
    )


def test_forecasts_cover_all_people_scored_in_last_two_snapshots(spark, awkward):
    expected_sql = f"""{LAST_TWO_SNAPSHOTS_SQL}
        SELECT person_id, previous.popularity AS before, latest.popularity AS after
        FROM previous JOIN latest USING (person_id) WHERE before > 0 AND after > 0
    """
    forecasts_df = next_day_popularity_forecast(spark, awkward)
    valid_df = forecasts_df.where("predicted_popularity BETWEEN 1e-308 AND 1e308")
    assert_same_rows(
        valid_df.drop("predicted_popularity"),
        to_sorted_rows(run_sql(expected_sql, awkward)),
    )


def test_dropout_risks_cover_all_people_in_previous_snapshot(spark, awkward):
    expected_sql = f"""{LAST_TWO_SNAPSHOTS_SQL}
        SELECT person_id, latest.age IS NULL FROM previous LEFT JOIN latest USING (person_id)
    """
    valid_df = list_dropout_risk(spark, awkward).where(
        "dropout_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        valid_df.drop("dropout_probability"),
        to_sorted_rows(run_sql(expected_sql, awkward)),
    )


@pytest.mark.parametrize("predict", [next_day_popularity_forecast, list_dropout_risk])
def test_holdout_snapshot_does_not_leak_into_training(spark, tmp_path, predict):
    history_rows = make_edge_case_tables(seed=3)["people_daily"]
    predictions = []
    for score, num_people in ((1.0, 20), (500.0, 60)):
        holdout_rows = [
            (9000 + person_id, day(20), person_id, *person(score=score))
            for person_id in range(num_people)
        ]
        tables = write_tables(
            tmp_path / f"{num_people}", people_daily=history_rows + holdout_rows
        )
        predictions.append(
            {row.person_id: row[-1] for row in predict(spark, tables).collect()}
        )
    assert predictions[0]
    assert predictions[0].items() <= predictions[1].items()


@pytest.mark.parametrize("predict", [next_day_popularity_forecast, list_dropout_risk])
@pytest.mark.parametrize(("days", "predictions"), [(1, 0), (2, 1), (3, 1)])
def test_prediction_count_for_one_person_with_short_constant_history(
    spark, tmp_path, predict, days, predictions
):
    entries = [(offset, day(offset + 1), 7, *person()) for offset in range(days)]
    assert (
        predict(spark, write_tables(tmp_path, people_daily=entries)).dropna().count()
        == predictions
    )


def test_masked_departments_are_imputed_from_profiles_and_same_name_rows(
    spark, tmp_path, capsys
):
    rng = random.Random(0)
    people, masked_departments = [], {}
    for i in range(600):
        name, department = f"Person {i}", rng.choice(
            ["Acting", "Acting", "Sound", "Stunts"]
        )
        # Stunts can only be inferred from high scores; everyone else has other rows with the same name.
        base_score, num_entries = (100, 1) if department == "Stunts" else (1, 3)
        spellings = [
            rng.choice([department, f" {department.lower()}"])
            for _ in range(num_entries)
        ]
        if i < 100:
            masked_departments[name], spellings[0] = department, rng.choice([None, ""])
        people += [
            person(name, spelling, base_score + rng.random()) for spelling in spellings
        ]
    people += [person(None, None), person("Unlisted", "007", None, None)]
    tables = write_tables(
        tmp_path, people=people, departments=[("Acting",), ("Sound",), ("Stunts",)]
    )
    suggestions_df = missing_department_model(spark, tables)
    assert_same_rows(
        suggestions_df.select("name", "suggested_department"),
        masked_departments.items(),
    )

    stdout = capsys.readouterr().out
    assert "recall={'Acting': 1.0, 'Sound': 1.0, 'Stunts': 1.0}" in stdout
    loaded_model = DepartmentModel.load(
        spark, parse_stored_path(stdout, "department-model")
    )
    unseen_df = inline_table(
        spark, [person("New", None, score) for score in (1.5, 100.5)], SCHEMAS["people"]
    )
    unseen_suggestions_df = loaded_model.suggest(unseen_df).select(
        "suggested_department", "prior_only"
    )
    assert_same_rows(unseen_suggestions_df, [("Acting", True), ("Stunts", False)])


def test_department_log_loss_beats_class_prior_baseline(spark, large_sample):
    departments = [
        name for (name,) in collect_reference_table(spark, large_sample, "departments")
    ]
    evaluation = fit_department_model(
        read_table(spark, large_sample, "people"), departments
    ).evaluation
    assert evaluation.log_loss < evaluation.baseline_log_loss


def test_every_named_row_without_a_department_gets_a_suggestion(spark, awkward):
    expected_sql = (
        "FROM people WHERE name IS NOT NULL AND coalesce(known_for_department, '') = ''"
    )
    suggestions_df = missing_department_model(spark, awkward).where(
        "confidence BETWEEN 0 AND 1"
    )
    assert_same_rows(
        suggestions_df.select(suggestions_df.columns[:5]),
        to_sorted_rows(run_sql(expected_sql, awkward)),
    )


@pytest.mark.parametrize(
    "model",
    [
        expected_popularity_model,
        next_day_popularity_forecast,
        list_dropout_risk,
        missing_department_model,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty, model):
    assert model(spark, empty).collect() == []
