"""Scalability tests for scan pruning, size-based broadcast joins and data skew handling."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from callsheet.operators import lookup
from callsheet.operators.ordered import with_previous, with_running_totals
from callsheet.plans.exports.inspection import malformed_record_quarantine
from callsheet.plans.feed.erasure import purge_deleted_people
from callsheet.plans.identity.names import alias_clusters, near_duplicate_names
from callsheet.plans.popularity.rankings import (
    full_popularity_ranking,
    top_people_overall,
)
from callsheet.plans.quality.profiling import stratified_review_sample
from callsheet.plans.reporting.publishing import partitioned_scan
from callsheet.plans.reporting.summaries import (
    department_stats,
    top_three_by_department,
)
from callsheet.rules import DEPARTMENT
from callsheet.sources.departments import replace_by_department
from callsheet.sources.tables import read_cleaned
from callsheet.streaming.messages import HourlyActivity, MessageRouter
from callsheet.streaming.tiers import TierChanges
from tests.measuring import track_file_reads, track_shuffle_reads

NUM_ROWS = 60_000


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_row_fraction(df, group_col):
    """Return the fraction of rows in the largest ``group_col`` group, such as a partition or file."""
    return (
        df.withColumn("holder", group_col)
        .toPandas()
        .holder.value_counts(normalize=True)
        .max()
    )


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with 90% of its rows in one department."""
    configure("spark.sql.shuffle.partitions", "32")
    department = F.when(F.col("id") < 0.9 * NUM_ROWS, "Acting").otherwise("Sound")
    return spark.range(0, NUM_ROWS, numPartitions=16).withColumn(DEPARTMENT, department)


def test_cleaning_avoids_shuffles_and_python_udfs(spark, awkward):
    assert not re.search(
        "Exchange|Python", get_query_plan(read_cleaned(spark, awkward))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward):
    plan = get_query_plan(department_stats(spark, awkward))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(name\).*Not\(EqualTo\(known_for_department,\)\)",
        plan,
    )
    assert (
        "ReadSchema: struct<name:string,known_for_department:string,popularity:double>"
        in plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward):
    assert "row_number(), 3, Partial" in get_query_plan(
        top_three_by_department(spark, awkward)
    )
    assert "TakeOrderedAndProject" in get_query_plan(top_people_overall(spark, awkward))


def test_department_filter_prunes_partitions(spark, awkward):
    assert re.search(
        r"PartitionFilters: .*= Acting",
        get_query_plan(partitioned_scan(spark, awkward)),
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10**4, "SortMergeJoin")]
)
def test_lookup_broadcast_depends_on_measured_size(spark, limit, join):
    lookup_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 10_000))
    joined_df = spark.range(100).join(lookup.broadcast_if_small(lookup_df, limit), "id")
    assert join in get_query_plan(joined_df)
    assert joined_df.count() == 10


def test_ordered_operators_spread_skewed_group_across_partitions(skewed):
    totals_df = with_running_totals(skewed, [DEPARTMENT], ["id"], "id")
    lagged_df = with_previous(skewed, [DEPARTMENT], ["id"], F.col("id"), "previous")
    assert get_max_row_fraction(totals_df, F.spark_partition_id()) < 0.25
    assert get_max_row_fraction(lagged_df, F.spark_partition_id()) < 0.25


def test_skewed_department_is_written_by_multiple_tasks(tmp_path, configure, skewed):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32KB")
    table = replace_by_department(skewed, str(tmp_path / "table"))
    assert get_max_row_fraction(table.read(), F.input_file_name()) < 0.25


def test_large_sample_shuffles_only_candidates(spark, large_sample):
    sample_df = stratified_review_sample(spark, large_sample, rows_per_department=5000)
    assert "row_number(), 5000, Partial" in get_query_plan(sample_df)
    with track_shuffle_reads(spark) as stages:
        sample_size = len(sample_df.collect())
    assert sample_size <= sum(map(sum, stages)) < 1.2 * sample_size


def generate_skewed_messages(spark, start, end):
    """Generate one message per second from a fixed base time, with every other one for the same person."""
    return spark.range(start, end, numPartitions=16).selectExpr(
        "id AS update_id",
        "if(id % 2 = 0, 0, id % 1000) AS person_id",
        "'upsert' AS change_type",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-03-01 00:00:00') AS changed_at",
        "changed_at AS received_at",
        *(
            "'Ann' AS name",
            "1 AS gender",
            f"'Acting' AS {DEPARTMENT}",
            "'Ann' AS original_name",
        ),
        "double(pmod(hash(id), 50)) AS popularity",
        "false AS is_late",
    )


@pytest.mark.parametrize("job_type", [MessageRouter, HourlyActivity, TierChanges])
def test_small_batch_does_not_shuffle_stored_log(spark, tmp_path, job_type):
    job = job_type(spark, str(tmp_path))
    job.process(generate_skewed_messages(spark, 10, NUM_ROWS), 0)
    with track_shuffle_reads(spark) as stages:
        job.process(
            generate_skewed_messages(spark, 9, 12)
            .union(generate_skewed_messages(spark, NUM_ROWS, NUM_ROWS + 10))
            .coalesce(1),
            1,
        )
    assert max(map(sum, stages)) < NUM_ROWS / 100


def round_trip_through_files(df, path):
    """Write the DataFrame to Parquet and read it back to simulate a file-backed micro-batch."""
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def test_routing_scans_batch_at_most_twice(spark, tmp_path):
    job = MessageRouter(spark, str(tmp_path / "job"))
    job.process(generate_skewed_messages(spark, 0, 100), 0)
    batch_df = round_trip_through_files(
        generate_skewed_messages(spark, 50, 1050), tmp_path / "batch"
    )
    with track_file_reads(spark) as stages:
        job.process(batch_df, 1)
    assert 1000 < sum(map(sum, stages)) <= 2 * 1000 + 100
    assert job.read().count() == 1050


def test_tier_changes_scan_batch_once_without_rereading_it_from_log(spark, tmp_path):
    job = TierChanges(spark, str(tmp_path / "job"))
    job.process(generate_skewed_messages(spark, 0, 100), 0)
    batch_df = round_trip_through_files(
        generate_skewed_messages(spark, 50, 1050), tmp_path / "batch"
    )
    with track_file_reads(spark) as stages:
        job.process(batch_df, 1)
    # In addition to the batch, the job reads the stored IDs, scores and tier changes.
    assert 1000 < sum(map(sum, stages)) <= 1000 + 3 * 100


def test_tier_changes_split_hot_key_when_lookups_are_too_large_to_broadcast(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32KB")
    job = TierChanges(spark, str(tmp_path))
    job.process(generate_skewed_messages(spark, 1000, NUM_ROWS), 0)

    monkeypatch.setattr(lookup, "FIELD_OVERHEAD_BYTES", 2**40)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32KB")
    with track_shuffle_reads(spark) as stages:
        job.process(generate_skewed_messages(spark, 0, 1000), 1)
    assert max(map(max, stages)) < 0.15 * NUM_ROWS
