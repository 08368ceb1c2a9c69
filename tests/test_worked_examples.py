"""Tests on small synthetic tables with hand-calculated expected results."""

from callsheet.plans.archive.changes import snapshot_diff, top_movers, top_three_streaks
from callsheet.plans.archive.gaps import archive_gap_fill
from callsheet.plans.archive.monitoring import popularity_drift
from callsheet.plans.exports.extra_types import typed_extra_columns
from callsheet.plans.exports.inspection import csv_load_profile, resent_file_detection
from callsheet.plans.popularity.spread import popularity_concentration
from callsheet.plans.popularity.tiers import natural_tier_bounds
from callsheet.plans.quality.cleaning import department_spelling_repair
from callsheet.plans.reporting.verdict import quality_verdict
from callsheet.rules import DEPARTMENT, PERSON_COLUMNS
from tests.building import day, person, write_tables
from tests.comparing import assert_same_rows, parse_stored_path


def archive(data_dir, snapshots):
    """Write test tables with ``people_daily`` built from ``{day of March: {person ID: record}}``."""
    entries = [
        (day(day_of_month), person_id, *record)
        for day_of_month, snapshot in snapshots.items()
        for person_id, record in snapshot.items()
    ]
    return write_tables(
        data_dir,
        people_daily=[(entry_id, *entry) for entry_id, entry in enumerate(entries)],
    )


def make_persons_with_scores(*scores):
    return {
        person_id: person(score=score)
        for person_id, score in enumerate(scores, start=1)
    }


def exports(data_dir, csv_files):
    """Write test tables with ``export_lines`` built from ``{(day of March, file ID): CSV text}``."""
    lines = [
        (file_id, day(day_of_month), line_no, line)
        for (day_of_month, file_id), csv_text in csv_files.items()
        for line_no, line in enumerate(csv_text.split("\n"))
    ]
    return write_tables(data_dir, export_lines=lines)


def test_snapshot_diff(spark, tmp_path):
    before = {1: person(), 2: person(), 3: person(original=None)}
    after = {1: person(), 3: person(original="", score=2.0), 4: person()}
    assert_same_rows(
        snapshot_diff(spark, archive(tmp_path, {1: before, 5: after})),
        [
            (day(5), 2, "removed", None),
            (day(5), 3, "changed", "original_name,popularity"),
            (day(5), 4, "added", None),
        ],
    )


def test_top_movers(spark, tmp_path):
    before = make_persons_with_scores(1.0, 5.0, 3.0, 9.0, None, 4.0)
    after = make_persons_with_scores(3.0, 7.0, 6.5, 8.0, 50.0, 4.0)
    data_dir = archive(tmp_path, {1: before, 2: after})
    assert_same_rows(
        top_movers(spark, data_dir).select(
            "direction", "position", "person_id", "popularity_change"
        ),
        [("up", 1, 3, 3.5), ("up", 2, 1, 2.0), ("up", 3, 2, 2.0), ("down", 1, 4, -1.0)],
    )


def test_top_three_streaks(spark, tmp_path):
    snapshots = {
        1: make_persons_with_scores(9.0, 8.0, 7.0, 1.0),
        2: make_persons_with_scores(8.0, 9.0, 1.0, 7.0),
        9: make_persons_with_scores(9.0, 7.0, 8.0, 1.0),
    }
    assert_same_rows(
        top_three_streaks(spark, archive(tmp_path, snapshots)).drop(DEPARTMENT),
        [
            *[(1, day(1), day(9), 3, 1), (2, day(1), day(9), 3, 1)],
            *[
                (3, day(1), day(1), 1, 3),
                (3, day(9), day(9), 1, 2),
                (4, day(2), day(2), 1, 3),
            ],
        ],
    )


def test_popularity_drift(spark, tmp_path):
    # At score 3, the empirical CDF is 0.75 on the first day and 0 on the second.
    data_dir = archive(
        tmp_path,
        {
            1: make_persons_with_scores(1.0, 2.0, 3.0, 4.0),
            2: make_persons_with_scores(4.0, 5.0),
            4: make_persons_with_scores(None),
        },
    )
    expected = [(day(2), day(1), 2, 4, 0.75), (day(4), day(2), 0, 2, None)]
    assert_same_rows(popularity_drift(spark, data_dir), expected)


def test_popularity_concentration(spark, tmp_path):
    # Gini coefficient: sum the pairwise differences 1, 6 and 5, counting each twice, and divide by 2 * 3 * 10.
    data_dir = write_tables(
        tmp_path, people=[person(score=score) for score in (1.0, 2.0, 7.0, 0.0, None)]
    )
    assert_same_rows(
        popularity_concentration(spark, data_dir), [("Acting", 3, 10.0, 0.7, 0.4)]
    )


def test_natural_tier_bounds(spark, tmp_path):
    # The first iteration gives centroids 8.5 and 14. Score 10 is below their midpoint, so it moves to cluster 1.
    data_dir = write_tables(
        tmp_path, people=[person(score=score) for score in (8.0, 9.0, 10.0, 18.0, 61.0)]
    )
    assert_same_rows(
        natural_tier_bounds(spark, data_dir),
        [(1, 9.0, None, 3), (2, 18.0, 13.5, 1), (3, 25.0, 21.5, 0), (4, 61.0, 43.0, 1)],
    )


def test_resent_file_detection(spark, tmp_path):
    csv_files = {
        (1, 9): "h\na\nb",
        (2, 1): "h\na\nb",
        (2, 2): "h\nb\na",
        (2, 3): "h\na\nb\n",
        (3, 1): "h\na\nb",
    }
    assert_same_rows(
        resent_file_detection(spark, exports(tmp_path, csv_files)),
        [(day(2), 1, day(1), 9, 3), (day(3), 1, day(1), 9, 3)],
    )


def test_archive_gap_fill_only_forward_fills(spark, tmp_path):
    snapshots = {
        1: {1: person(None, "Sound", 2.0, 0), 2: person("Bo", "", None)},
        2: {1: person("Ann", "", None, None, "")},
        9: {1: person(None, None, 3.0, 1)},
    }
    assert_same_rows(
        archive_gap_fill(spark, archive(tmp_path, snapshots)).drop(
            "entry_id", "snapshot_date", "person_id"
        ),
        [
            (None, 0, "Sound", None, 2.0, "", False),
            ("Bo", 1, "", None, None, "", False),
            (
                "Ann",
                0,
                "Sound",
                "",
                2.0,
                "gender,known_for_department,popularity",
                True,
            ),
            (
                "Ann",
                1,
                "Sound",
                "",
                3.0,
                "name,known_for_department,original_name",
                True,
            ),
        ],
    )


def test_type_inference_includes_records_dropped_by_cleaning(spark, tmp_path, capsys):
    header = ",".join([*PERSON_COLUMNS, "small", "large", "ratio", "mixed", "unused"])
    csv_text = f"{header}\nAnn,1,Acting,,1,007,1,2,3,\n,,,,,-1,2147483648,0.5, 4,"
    assert_same_rows(
        typed_extra_columns(spark, exports(tmp_path, {(1, 1): csv_text})).drop(
            "export_date", "name"
        ),
        [
            *[("small", "int", 7, None, None), ("large", "bigint", 1, None, None)],
            *[
                ("ratio", "double", None, 2.0, None),
                ("mixed", "string", None, None, "3"),
            ],
        ],
    )
    stored_df = spark.read.parquet(
        f"{parse_stored_path(capsys.readouterr().out, 'typed-exports')}/{day(1)}"
    )
    assert dict(stored_df.dtypes)["unused"] == "string"


def test_department_spelling_repair_writes_to_reported_path(spark, tmp_path, capsys):
    people = map(
        person, ["Ann", "Bo", "Cy", "Di"], [" set  DESIGN", "Set Design", "Sets", ""]
    )
    department_spelling_repair(
        spark, write_tables(tmp_path, people=people, departments=[("Set Design",)])
    )
    stored_df = spark.read.parquet(
        parse_stored_path(capsys.readouterr().out, "repaired")
    ).select("name", DEPARTMENT)
    assert_same_rows(
        stored_df, [("Ann", "Set Design"), ("Bo", "Set Design"), ("Cy", "Sets")]
    )


def test_quality_verdict_prints_one_message_per_day(spark, tmp_path, capsys):
    quality_verdict(
        spark,
        archive(
            tmp_path,
            {
                1: make_persons_with_scores(*[1.0] * 100),
                2: make_persons_with_scores(*[1.0] * 101),
            },
        ),
    )
    assert capsys.readouterr().out.splitlines() == [
        "WARNING: fewer rows than expected — 100",
        "Pipeline finished successfully: 101 rows processed",
    ]


def test_csv_load_profile_prints_spark_version(spark, tmp_path, capsys):
    csv_load_profile(spark, exports(tmp_path, {(1, 1): "name\nAnn"}))
    assert f"Spark {spark.version}" in capsys.readouterr().out
