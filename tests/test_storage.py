"""Tests for table and text file storage: round trips, overwrites and failed writes."""

import gc
import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from callsheet.sources.daily import DailyTable
from callsheet.sources.departments import (
    list_department_partitions,
    replace_by_department,
)
from callsheet.sources.parquet import open_table, replace_table
from callsheet.sources.tables import SCHEMAS, inline_table
from callsheet.sources.text import replace_text_file
from callsheet.sources.versioned import VersionedTable
from callsheet.workspace import (
    CHECKPOINT_SETTING,
    checkpoint,
    scratch_folder,
    shared_folder,
    work_folder,
)
from tests.building import DEPARTMENTS, day, person
from tests.comparing import assert_same_rows


def with_failing_column(df, column):
    """Return a DataFrame that raises an error inside a task when ``column`` is evaluated."""
    return df.repartition(2).withColumn(
        column, F.coalesce(F.raise_error("stopped"), column)
    )


def test_replace_table_overwrites_existing_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    assert replace_table(spark.range(10), path).row_count == 10
    assert replace_table(spark.range(0), path).row_count == 0
    assert open_table(spark, path).row_count == 0


def test_department_partition_values_round_trip(spark, tmp_path):
    people = [person(department=department) for department in set(DEPARTMENTS)]
    table = replace_by_department(
        inline_table(spark, people, SCHEMAS["people"]), str(tmp_path / "table")
    )
    assert_same_rows(table.read(), people)
    for department in {*DEPARTMENTS, "Absent"} - {None}:
        assert_same_rows(
            table.read(department), [row for row in people if row[2] == department]
        )


def test_long_department_names_are_readable_with_plain_spark(spark, tmp_path):
    departments = [("x" * 100,), ("y" * 234,), ("/" * 78,), ("ә" * 117,)]
    people = [person(department=department) for (department,) in departments]
    replace_by_department(inline_table(spark, people, SCHEMAS["people"]), str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("known_for_department"), departments
    )


def test_stale_department_partitions_are_removed_even_in_dynamic_overwrite_mode(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    path = str(tmp_path / "table")
    for department in ("Sound", "007"):
        df = inline_table(spark, [person(department=department)], SCHEMAS["people"])
        table = replace_by_department(df, path)
    assert list_department_partitions(spark, path) == {"known_for_department=007"}
    assert_same_rows(table.read(), [person(department="007")])


def test_replace_days_overwrites_or_empties_only_target_partitions(spark, tmp_path):
    schema = "listed date, value int"
    table = DailyTable(spark, str(tmp_path), "listed", schema)
    assert table.read().count() == 0
    table.replace_days(
        inline_table(spark, [(day(1), 1), (day(2), 2), (day(3), 3)], schema)
    )
    table.replace_days(inline_table(spark, [(day(2), 20)], schema), [day(2), day(3)])
    assert_same_rows(table.read(), [(day(1), 1), (day(2), 20)])
    assert_same_rows(table.read([day(2), day(9)]), [(day(2), 20)])
    assert table.days() == [day(1), day(2), day(3)]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(with_failing_column(table.read(), "id"))

    reopened = VersionedTable(spark, str(tmp_path), "id bigint")
    assert_same_rows(reopened.read(), [(0,), (1,)])
    reopened.append(spark.range(5, 6))
    assert_same_rows(reopened.read(), [(0,), (1,), (5,)])


def test_cleanup_removes_only_old_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for _ in range(4):
        table.replace(table.read())
    assert sorted(int(folder.name.split("-")[0]) for folder in tmp_path.glob("0*")) == [
        1,
        4,
        5,
    ]
    with pytest.raises(ValueError, match="does not follow"):
        table.replace(table.read(), version=5)


def test_replace_text_file_is_atomic(spark, tmp_path):
    path = tmp_path / "new" / "report.txt"
    lines_df = inline_table(
        spark, [(3, "Әли"), (1, " first"), (2, "")], "position int, line string"
    )
    replace_text_file(lines_df.union(lines_df), str(path))
    replace_text_file(lines_df, str(path))
    with pytest.raises(Exception, match="stopped"):
        replace_text_file(with_failing_column(lines_df, "line"), str(path))
    assert path.read_bytes() == " first\n\nӘли\n".encode()
    assert [entry.name for entry in path.parent.glob("[!.]*")] == ["report.txt"]


def get_checkpoints_after_cleanup(spark, checkpoint_dir):
    """Trigger garbage collection so Spark deletes unused checkpoints, then return the remaining paths."""
    previous_paths = None
    while (
        current_paths := set(Path(checkpoint_dir).glob("*/rdd-*"))
    ) != previous_paths:
        previous_paths = current_paths
        for collect_garbage in (gc.collect, spark.sparkContext._jvm.System.gc):
            collect_garbage()
            time.sleep(2)
    return current_paths


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    checkpoints_before = get_checkpoints_after_cleanup(spark, checkpoint_dir)
    checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > checkpoints_before
    assert work_folder(spark, "label").startswith(f"{checkpoint_dir}/label-")


def test_scratch_folder_is_deleted_without_affecting_other_data(spark):
    retained_table = replace_table(spark.range(1), work_folder(spark, "label"))
    with scratch_folder(spark, "label") as folder:
        replace_table(spark.range(1), folder)
    assert not Path(folder).exists()
    assert retained_table.read().count() == 1


def test_shared_folder_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = Mock(
        conf={}, sparkContext=Mock(master="local[2]", getCheckpointDir=lambda: None)
    )
    folder = shared_folder(local_session)
    assert Path(folder).parent == tmp_path
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_session)
