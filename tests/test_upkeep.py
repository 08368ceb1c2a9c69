"""Tests that incremental table maintenance is idempotent and independent of batch boundaries."""

import pytest
from pyspark.sql import functions as F

from callsheet.operators.checks import CheckFailed
from callsheet.plans.archive import compaction
from callsheet.plans.archive import sql as archive_sql
from callsheet.plans.archive.history import (
    backfill_reports,
    rebuild_reports,
    report_history,
)
from callsheet.plans.archive.master import master_table, merge_snapshots
from callsheet.plans.archive.snapshots import DAY
from callsheet.plans.feed import sql as feed_sql
from callsheet.plans.feed.erasure import purge_deleted_from_archive
from callsheet.plans.feed.messages import received_date
from callsheet.plans.feed.people import PeopleTable
from callsheet.plans.feed.running_report import IncrementalDepartmentReport
from callsheet.rules import DEPARTMENT, is_complete
from callsheet.sources.daily import DailyTable
from callsheet.sources.departments import decode_partition_values
from callsheet.sources.tables import SCHEMAS, inline_table, read_table
from tests.building import day, delete, get_file_mtimes, moment, person, upsert
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_complete_rows,
    to_sorted_rows,
)


@pytest.fixture
def daily(spark, awkward):
    return read_table(spark, awkward, "people_daily")


@pytest.fixture
def updates(spark, awkward):
    return read_table(spark, awkward, "person_updates")


def test_backfill_adds_missing_days_and_rebuild_rewrites_one_partition(
    spark, tmp_path, awkward, daily
):
    history = report_history(spark, str(tmp_path))
    rebuild_reports(daily, history, [day(10)])
    assert day(10) not in backfill_reports(daily, history)
    assert backfill_reports(daily, history) == []

    mtimes_before = get_file_mtimes(tmp_path)
    rebuild_reports(daily, history, [day(4)])
    changed_files = {
        path
        for path, _ in mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
        if ".parquet" in path.name
    }
    assert {path.parent.name for path in changed_files} == {f"{DAY}={day(4)}"}
    assert_matches_sql(history.read(), archive_sql.DAILY_REPORTS_BACKFILL, awkward)


def test_incremental_snapshot_merge_is_idempotent(spark, tmp_path, awkward, daily):
    for end_day in (3, 3, 9, 4, 11, 11):
        master = master_table(spark, str(tmp_path))
        merge_snapshots(daily.filter(F.col(DAY) <= day(end_day)), master)
    assert_matches_sql(master.read(), archive_sql.SNAPSHOT_MERGE, awkward)


def test_late_arriving_snapshot_is_merged(spark, tmp_path, awkward, daily):
    master = master_table(spark, str(tmp_path))
    merge_snapshots(daily.filter(F.col(DAY) != day(4)), master)
    merge_snapshots(daily.filter(F.col(DAY) == day(4)), master)
    assert_matches_sql(master.read(), archive_sql.SNAPSHOT_MERGE, awkward)


def test_incremental_report_rejects_late_arriving_day(spark, tmp_path, updates):
    report = IncrementalDepartmentReport(spark, str(tmp_path))
    report.apply(updates.filter(received_date() != day(6)))
    with pytest.raises(CheckFailed, match="late_day: batch_date='2024-03-06'"):
        report.apply(updates)


def test_feed_merge_handles_out_of_order_and_replayed_batches(
    spark, tmp_path, awkward, daily, updates
):
    people = PeopleTable(spark, str(tmp_path))
    people.load(daily)
    is_recent = F.col("changed_at").cast("date") > day(8)
    for batch_df in (
        updates.filter(is_recent),
        updates.filter(~is_recent),
        updates.filter(~is_recent),
    ):
        people.merge(batch_df)
    assert_matches_sql(people.cleaned(), feed_sql.PEOPLE_UPSERT, awkward)


def test_incremental_report_requires_only_new_days(spark, tmp_path, awkward, updates):
    for start_day, end_day in ((1, 5), (6, 6), (6, 6), (7, 31)):
        report = IncrementalDepartmentReport(spark, str(tmp_path))
        report.apply(
            updates.filter(received_date().between(day(start_day), day(end_day)))
        )
    assert_matches_sql(
        report.reports.read(), feed_sql.INCREMENTAL_DEPARTMENT_STATS, awkward
    )


def test_purge_rewrites_only_affected_partitions_and_rerun_is_noop(spark, tmp_path):
    deleted_id, restored_id, unchanged_id = 1, 2, 3
    snapshot_keys = [
        (day(1), deleted_id),
        (day(2), deleted_id),
        (day(2), deleted_id),
        (day(2), restored_id),
        (day(3), unchanged_id),
    ]
    entries = [
        (entry_id, *key, *person()) for entry_id, key in enumerate(snapshot_keys)
    ]
    messages = [
        *(
            delete(1, deleted_id, moment(5)),
            upsert(9, deleted_id, moment(4), received_at=moment(8)),
        ),
        *(delete(2, restored_id, moment(5)), upsert(3, restored_id, moment(5))),
    ]
    feed_df = inline_table(spark, messages, SCHEMAS["person_updates"])
    archive = DailyTable(spark, str(tmp_path), DAY, SCHEMAS["people_daily"])
    archive.replace_days(inline_table(spark, entries, SCHEMAS["people_daily"]))
    unaffected_mtimes = get_file_mtimes(tmp_path / f"{DAY}={day(3)}")

    assert_same_rows(
        purge_deleted_from_archive(archive, feed_df),
        [(day(1), 1, 1, 1, 0), (day(2), 3, 2, 1, 1), (day(3), 1, 0, 0, 1)],
    )
    assert_same_rows(archive.read(), entries[3:])
    mtimes_after_purge = get_file_mtimes(tmp_path)
    assert unaffected_mtimes.items() <= mtimes_after_purge.items()
    purge_deleted_from_archive(archive, feed_df)
    assert get_file_mtimes(tmp_path) == mtimes_after_purge


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_compaction_leaves_one_file_per_small_partition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (
            department,
            len(group),
            group[DAY].nunique(),
            group.popularity.mean() if group.popularity.count() else None,
            1,
        )
        for department, group in read_complete_rows(data_dir, "people_daily").groupby(
            DEPARTMENT
        )
    ]
    result_df = compaction.partition_compaction(spark, data_dir)
    assert_same_rows(result_df.drop("files_before"), expected)
    assert result_df.filter(F.col("files_before") < F.col("day_count")).isEmpty()


def test_compaction_splits_large_partition_evenly_and_preserves_rows(
    spark, tmp_path, sample
):
    cleaned_df = read_table(spark, sample, "people_daily").filter(is_complete())
    archive = compaction.DepartmentArchive(spark, str(tmp_path), cleaned_df.schema)
    archive.append_days(cleaned_df.filter(F.col(DAY) < day(1)))
    archive.append_days(cleaned_df.filter(F.col(DAY) >= day(1)))

    def get_file_sizes():
        metadata_df = (
            archive.read().filter(F.col(DEPARTMENT) == "Acting").select("_metadata.*")
        )
        return [
            size
            for _, size in metadata_df.select("file_path", "file_size")
            .distinct()
            .collect()
        ]

    archive.compact(target_bytes=sum(get_file_sizes()) // 3 + 1)
    assert len(get_file_sizes()) == 3
    assert max(get_file_sizes()) < 1.2 * min(get_file_sizes())
    assert_same_rows(
        decode_partition_values(archive.read()).select(cleaned_df.columns),
        to_sorted_rows(cleaned_df),
    )


def test_compaction_skips_large_files_and_rerun_is_noop(spark, tmp_path, sample):
    cleaned_df = read_table(spark, sample, "people_daily").filter(
        F.col(DEPARTMENT) == "Acting"
    )
    cleaned_df = cleaned_df.filter(
        (F.col(DAY) < day(4)) | (F.col("entry_id") % 100 == 0)
    )
    archive = compaction.DepartmentArchive(spark, str(tmp_path), cleaned_df.schema)
    archive.append_days(cleaned_df.filter(F.col(DAY) < day(4)))
    archive.compact()
    [large_file] = archive.files().collect()

    archive.append_days(cleaned_df)
    archive.compact(target_bytes=large_file.bytes)
    assert archive.files().count() == 2
    assert large_file in archive.files().collect()

    mtimes_before = get_file_mtimes(tmp_path)
    archive.append_days(cleaned_df)
    archive.compact(target_bytes=large_file.bytes)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_same_rows(
        decode_partition_values(archive.read()).select(cleaned_df.columns),
        to_sorted_rows(cleaned_df),
    )


def test_compaction_is_not_committed_when_rows_are_lost(
    spark, tmp_path, daily, monkeypatch
):
    cleaned_df = daily.filter(F.col(DEPARTMENT) == "Acting")
    archive = compaction.DepartmentArchive(spark, str(tmp_path), cleaned_df.schema)
    archive.append_days(cleaned_df)
    monkeypatch.setattr(
        compaction, "_deal_out", lambda df, *_: df.filter(F.col(DAY) != day(4))
    )
    with pytest.raises(CheckFailed, match="rows_changed"):
        archive.compact()
    assert archive.read().count() == cleaned_df.count()
