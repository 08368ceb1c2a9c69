"""Test that approximate aggregates and samples are within tolerance of exact pandas results."""

import datetime
from collections import Counter

import pytest

from callsheet.plans.archive.history import approx_weekly_reach
from callsheet.plans.archive.monitoring import (
    MONITORED_PERCENTILES,
    approx_popularity_quantiles,
)
from callsheet.plans.archive.snapshots import DAY
from callsheet.plans.quality.profiling import (
    approx_distinct_names,
    stratified_review_sample,
)
from callsheet.rules import DEPARTMENT
from callsheet.sources.tables import read_table
from tests.comparing import read_complete_rows, to_sorted_rows

RANK_ERROR = 0.001


@pytest.fixture(params=["awkward", "empty", "large_sample"])
def tables(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_names(spark, tables):
    assert {
        row[0]: row[1:] for row in approx_distinct_names(spark, tables).collect()
    } == {
        department: (len(group_pdf), approx_count(group_pdf.name.nunique()))
        for department, group_pdf in read_complete_rows(tables).groupby(DEPARTMENT)
    }


def test_weekly_reach(spark, tables):
    expected = {}
    for department, group_pdf in read_complete_rows(tables, "people_daily").groupby(
        DEPARTMENT
    ):
        for window_end in group_pdf[DAY].unique():
            week_pdf = group_pdf[
                group_pdf[DAY].between(
                    window_end - datetime.timedelta(days=6), window_end
                )
            ]
            expected[window_end, department] = week_pdf[DAY].nunique(), approx_count(
                week_pdf.person_id.nunique()
            )
    assert {
        row[:2]: row[2:] for row in approx_weekly_reach(spark, tables).collect()
    } == expected


def test_quantiles(spark, tables):
    scored_pdf = read_complete_rows(tables, "people_daily").dropna(subset="popularity")
    groups = scored_pdf.groupby([DAY, DEPARTMENT]).popularity
    actual = {
        row[:3]: row[3:] for row in approx_popularity_quantiles(spark, tables).collect()
    }
    assert len(actual) == groups.ngroups * len(MONITORED_PERCENTILES)
    for group_key, scores in groups:
        for percentile in MONITORED_PERCENTILES:
            count, estimate = actual[*group_key, percentile]
            assert count == len(scores)
            assert (scores == estimate).any()
            assert (scores < estimate).mean() <= percentile / 100 + RANK_ERROR
            assert (scores <= estimate).mean() >= percentile / 100 - RANK_ERROR


def test_review_sample(spark, tables):
    sample_df = stratified_review_sample(spark, tables)
    people_df = read_table(spark, tables, "people")
    assert Counter(to_sorted_rows(sample_df.drop("department_rows"))) <= Counter(
        to_sorted_rows(people_df)
    )

    samples = dict(list(sample_df.toPandas().groupby(DEPARTMENT)))
    strata = dict(list(read_complete_rows(tables).groupby(DEPARTMENT)))
    assert samples.keys() == strata.keys()
    for department, group_pdf in strata.items():
        assert list(samples[department].department_rows) == [len(group_pdf)] * min(
            len(group_pdf), 100
        )
        for score in group_pdf.popularity.quantile([0.1, 0.25, 0.5, 0.75, 0.9]):
            expected_cdf = (group_pdf.popularity <= score).mean()
            assert (samples[department].popularity <= score).mean() == pytest.approx(
                expected_cdf, abs=0.25
            )
