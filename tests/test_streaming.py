"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

import pytest

from callsheet.operators import lookup
from callsheet.rules import LABEL_COLUMNS
from callsheet.streaming import sql
from callsheet.streaming.lists import CsvIngest, LiveDepartmentStats
from callsheet.streaming.messages import HourlyActivity, MessageRouter
from callsheet.streaming.persons import CurrentPeople, LiveLeaders
from callsheet.streaming.tiers import TierChanges
from tests.building import (
    make_edge_case_tables,
    day,
    delete,
    moment,
    upsert,
    write_rows,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows

FEED = "person_updates"
ROUTED_COLUMNS = ("update_id", "person_id", "changed_at", "route", *LABEL_COLUMNS)


def delete_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def ingest_batch(job, base_dir, batch_name, rows, table=FEED):
    write_rows(base_dir / "landing" / f"{batch_name}.parquet", table, rows)
    job.catch_up(str(base_dir / "landing"))
    return job.read()


@pytest.mark.parametrize(
    ("job_type", "options", "table", "definition", "columns"),
    [
        pytest.param(
            LiveDepartmentStats,
            {},
            "people",
            sql.LIVE_DEPARTMENT_STATS,
            "*",
            id="stats",
        ),
        pytest.param(
            MessageRouter, {}, FEED, sql.ROUTED_MESSAGES, ROUTED_COLUMNS, id="routes"
        ),
        pytest.param(HourlyActivity, {}, FEED, sql.HOURLY_ACTIVITY, "*", id="hours"),
        pytest.param(
            CurrentPeople,
            {"rewrite_after": 2},
            FEED,
            sql.CURRENT_PEOPLE,
            "*",
            id="people",
        ),
        pytest.param(
            LiveLeaders,
            {"shortlist_length": 4},
            FEED,
            sql.LIVE_LEADERS,
            "*",
            id="leaders",
        ),
        pytest.param(TierChanges, {}, FEED, sql.TIER_CHANGES, "*", id="tiers"),
    ],
)
def test_output_matches_sql_after_out_of_order_input_and_batch_replay(
    spark, tmp_path, job_type, options, table, definition, columns
):
    rows = make_edge_case_tables(seed=2)[table]
    job_dir = tmp_path / "job"
    ingest_batch(
        job_type(spark, str(job_dir), **options), tmp_path, "first", rows[0::3], table
    )
    ingest_batch(
        job_type(spark, str(job_dir), **options), tmp_path, "second", rows[1::3], table
    )
    delete_last_commit(job_dir)
    result_df = ingest_batch(
        job_type(spark, str(job_dir), **options), tmp_path, "third", rows[2::3], table
    )
    assert_matches_sql(
        result_df.select(*columns),
        definition,
        write_tables(tmp_path / "all", **{table: rows}),
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with broadcast joins, then with lookup size estimates inflated to force shuffle joins."""
    if request.param == "shuffled":
        monkeypatch.setattr(lookup, "FIELD_OVERHEAD_BYTES", 2**40)


def test_router_writes_edge_case_messages_intact_and_exactly_once(
    spark, tmp_path, either_join
):
    job = MessageRouter(spark, str(tmp_path / "job"))
    null_fields = upsert(1, None, moment(1), score=None, gender=None)
    null_update_id = upsert(None, 7, moment(1))
    null_name = upsert(2, 7, moment(1), name=None)
    empty_department = upsert(3, 7, moment(2), department="")
    deletion = delete(4, 7, moment(2))
    deletion_with_payload = (5, 8, "delete", *upsert(5, 8, moment(3))[3:])
    null_change_type = (6, 9, None, *upsert(6, 9, moment(3))[3:])
    reused_update_id = delete(1, 7, moment(1))

    ingest_batch(job, tmp_path, "nothing", [])
    ingest_batch(
        job,
        tmp_path,
        "first",
        [null_fields, null_update_id, null_name, deletion, null_change_type] * 2,
    )
    ingest_batch(job, tmp_path, "nothing-more", [])
    ingest_batch(
        job,
        tmp_path,
        "second",
        [
            null_fields,
            null_name,
            empty_department,
            deletion,
            deletion_with_payload,
            reused_update_id,
        ]
        * 2,
    )

    cleaned_rows = [
        (*null_fields, "Unknown", "Unknown"),
        (*null_update_id, "Female", "Unknown"),
    ]
    for route, expected in [
        ("cleaned", cleaned_rows),
        ("deleted", [deletion, deletion_with_payload, reused_update_id]),
        ("rejected", [null_name, empty_department]),
    ]:
        assert_same_rows(
            job.outputs[route].read().drop("changed_on", "batch_id"), expected
        )


def test_leaderboard_refills_from_outside_shortlist(spark, tmp_path):
    job = LiveLeaders(spark, str(tmp_path / "job"), shortlist_length=3)

    def ingest_and_get_leader_ids(batch_name, messages):
        return [
            row.person_id
            for row in ingest_batch(job, tmp_path, batch_name, messages)
            .orderBy("row_number")
            .collect()
        ]

    initial_upserts = [
        upsert(person_id, person_id, moment(2), score=float(person_id))
        for person_id in range(1, 9)
    ]
    assert ingest_and_get_leader_ids("everyone", initial_upserts) == [8, 7, 6]
    leader_updates = [delete(10, 8, moment(3)), upsert(11, 7, moment(3), score=0.5)]
    assert ingest_and_get_leader_ids("falls", leader_updates) == [6, 5, 4]
    assert ingest_and_get_leader_ids(
        "stale", [upsert(12, 8, moment(1), score=99.0)]
    ) == [6, 5, 4]


@pytest.mark.parametrize(
    ("job_type", "table"), [(LiveDepartmentStats, "people"), (LiveLeaders, FEED)]
)
def test_stream_limits_state_partitions_and_preserves_session_config(
    spark, tmp_path, configure, job_type, table
):
    configure("spark.sql.shuffle.partitions", "1000")
    conf_before = spark.conf.getAll
    ingest_batch(
        job_type(spark, str(tmp_path / "job")),
        tmp_path,
        "rows",
        make_edge_case_tables(seed=2)[table][:5],
        table,
    )
    state_stores = list(
        (tmp_path / "job" / "checkpoint" / "state" / "0").glob("[0-9]*")
    )
    assert 0 < len(state_stores) <= max(spark.sparkContext.defaultParallelism, 4)
    assert spark.conf.getAll == conf_before


def test_late_score_can_retract_recorded_tier_change(spark, tmp_path):
    job = TierChanges(spark, str(tmp_path / "job"))
    on_time = [upsert(1, 7, moment(1), score=5.0), upsert(2, 7, moment(9), score=45.0)]
    assert_same_rows(
        ingest_batch(job, tmp_path, "on-time", on_time),
        [(2, 7, moment(9), "Unknown", "A-list", 45.0)],
    )
    late = [upsert(3, 7, moment(5), received_at=moment(30), score=41.0)]
    assert_same_rows(
        ingest_batch(job, tmp_path, "late", late),
        [(3, 7, moment(5), "Unknown", "A-list", 41.0)],
    )


def test_tier_changes_handle_null_keys_duplicates_and_empty_batches(
    spark, tmp_path, either_join
):
    job_dir = tmp_path / "job"
    job = TierChanges(spark, str(job_dir))
    low_score = upsert(1, 7, moment(1), score=5.0)
    high_score = upsert(2, 7, moment(4), score=45.0)
    null_key_updates = [
        upsert(3, None, moment(1), score=5.0),
        upsert(4, None, moment(2), score=45.0),
    ]
    expected_change = 2, 7, moment(4), "Unknown", "A-list", 45.0

    unscored = [upsert(5, 7, moment(2), score=None), delete(6, 7, moment(2))]
    assert_same_rows(ingest_batch(job, tmp_path, "unscored", unscored), [])
    assert_same_rows(
        ingest_batch(
            job, tmp_path, "first", [low_score, high_score, *null_key_updates] * 2
        ),
        [expected_change],
    )
    delete_last_commit(job_dir)
    assert_same_rows(
        ingest_batch(
            job, tmp_path, "only-copies", [high_score, low_score, *null_key_updates]
        ),
        [expected_change],
    )

    late = [
        upsert(None, 7, moment(3), score=25.0),
        upsert(7, None, moment(3), score=25.0),
    ]
    assert_same_rows(
        ingest_batch(job, tmp_path, "late", late * 2),
        [
            (None, 7, moment(3), "Unknown", "B-list", 25.0),
            (2, 7, moment(4), "B-list", "A-list", 45.0),
        ],
    )


def test_csv_ingest_loads_files_once_and_reports_invalid_headers(spark, tmp_path):
    # Synthetic files; the first filename contains characters that a glob pattern would misinterpret.
    csv_files = [
        (
            1,
            "a [1] {x}*%20.csv",
            "name,gender,known_for_department,original_name,popularity\nAnn,1,007,,40",
        ),
        (2, "b.csv", "name,gender\nBo,2"),
        (
            3,
            "c.csv",
            "popularity,original_name,known_for_department,gender,name\nn/a,,007,2,Cy\n1,,,2,Di",
        ),
    ]
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"
    for file_id, filename, content in csv_files:
        partition_dir = landing_dir / f"export_date={day(1)}" / f"file_id={file_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / filename).write_text(content)
        job = CsvIngest(spark, str(job_dir))
        job.catch_up(str(landing_dir))
        delete_last_commit(job_dir)

    assert_same_rows(
        job.read(),
        [
            (day(1), 1, "Ann", 1, "007", None, 40.0, "Female", "A-list"),
            (day(1), 3, "Cy", 2, "007", None, None, "Male", "Unknown"),
        ],
    )
    rejected_df = job.refused().select("file_id", "missing_columns")
    assert_same_rows(
        rejected_df, [(2, "known_for_department, original_name, popularity")]
    )
