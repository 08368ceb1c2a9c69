"""Test that results stay correct when tasks fail and are retried, as after executor loss."""

import pytest
from pyspark import TaskContext

from callsheet.operators.ordered import with_running_totals
from callsheet.sources.parquet import replace_table
from tests.comparing import assert_same_rows

NUM_ROWS = 400


@pytest.fixture
def flaky(spark):
    """Return a DataFrame of sequential IDs whose tasks each fail once, after emitting their rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A made-up failure")

    df = spark.range(0, NUM_ROWS, numPartitions=2).selectExpr("'hot' AS key", "id")
    return df.mapInArrow(fail_once, df.schema)


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_retried_write_stores_and_counts_each_row_once(tmp_path, flaky, partition_by):
    table = replace_table(flaky, str(tmp_path / "table"), partition_by)
    assert table.row_count == table.read().count() == NUM_ROWS


def test_range_partitions_contain_each_row_once_after_retry(flaky):
    expected = [
        ("hot", row_id, sum(range(row_id + 1)), sum(range(NUM_ROWS)))
        for row_id in range(NUM_ROWS)
    ]
    assert_same_rows(with_running_totals(flaky, ["key"], ["id"], "id"), expected)


def test_range_partitions_are_not_recomputed_from_source(spark, tmp_path):
    source = replace_table(
        spark.range(3).selectExpr("'hot' AS key", "id"), str(tmp_path / "table")
    )
    totals_df = with_running_totals(source.read(), ["key"], ["id"], "id")
    replace_table(spark.range(0), source.path)
    assert_same_rows(totals_df.select("running_id"), [(0,), (1,), (3,)])
