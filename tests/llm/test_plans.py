"""Tests for the physical plan properties that the operators need in order to scale."""

import re

import pytest

from callsheet.llm import queries
from callsheet.llm.inputs import read_documents
from callsheet.llm.mixing import mix_documents


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query", [queries.token_counts, queries.bpe_round_trip, queries.language_id]
)
def test_per_document_queries_do_not_shuffle(spark, small_sample, query):
    assert "Exchange" not in get_final_plan(query(spark, small_sample))


@pytest.mark.parametrize("query", [queries.suffix_array_dedup, queries.substring_dedup])
def test_three_dedup_passes_share_one_scan_and_one_shuffle(spark, small_sample, query):
    plan = get_final_plan(query(spark, small_sample))
    assert (
        plan.count("FileScan"),
        plan.count("ReusedExchange"),
        plan.count("Broadcast"),
    ) == (1, 2, 0)


def test_quality_rules_and_mixing_avoid_python_udfs_and_text_shuffles(
    spark, small_sample
):
    mixed_df = mix_documents(read_documents(spark, small_sample), queries.MIX_CONFIG)
    for df in (queries.quality_rules(spark, small_sample), mixed_df):
        assert not re.search(
            "Python|Arrow|Pandas|Exchange (hash|range)", get_final_plan(df)
        )
