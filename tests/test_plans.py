"""Tests for query plan properties that affect scalability but are not visible in job results."""

from __future__ import annotations

import re

import pytest

from hiremart import load, lookups, matching, reports
from tests.comparison import explain_plan


def get_executed_plan(df) -> str:
    """Execute ``df`` and return its physical plan, including subqueries."""
    df.collect()
    return explain_plan(df)


def test_report_prunes_unused_columns(spark, small_sample):
    plan = explain_plan(reports.salary_by_country(spark, small_sample))
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert [re.findall(r"(\w+):", schema) for schema in schemas] == [
        ["location_id", "min_salary", "max_salary"],
        ["location_id", "country"],
    ]


def test_salary_filter_is_pushed_down_to_scan(spark, small_sample):
    plan = explain_plan(lookups.postings_in_salary_range(spark, small_sample, 10, 20))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(min_salary,10.00\)", plan)


def test_postings_are_aggregated_before_joining_large_dimension(
    cluster_like, small_sample
):
    plan = explain_plan(reports.salary_by_industry(cluster_like, small_sample, k=10))
    operators = re.findall(
        r"^\(\d+\) (Scan|HashAggregate|Exchange|\w*Join)", plan, re.MULTILINE
    )
    assert operators[:4] == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]


def test_posting_versions_are_partially_deduplicated_before_shuffle(
    spark, small_sample
):
    plan = explain_plan(load.derive_measures(spark, small_sample))
    operators = re.findall(r"^\(\d+\) (WindowGroupLimit|Exchange)", plan, re.MULTILINE)
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_similarity_search_filters_by_role_before_exploding_skills(spark, small_sample):
    plan_tree = explain_plan(matching.similar_postings(spark, small_sample)).split(
        "\n\n"
    )[0]
    assert re.search(
        r"Generate.*\n(.*Project.*\n)?.*BroadcastHashJoin LeftSemi", plan_tree
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.remote_hotspots,
        reports.portal_specialization,
        reports.hiring_trend_by_country,
    ],
)
def test_grand_total_reuses_summary_shuffle_exchange(spark, small_sample, report):
    plan = get_executed_plan(report(spark, small_sample))
    reused_ids = re.findall(r"ReusedExchange \[Reuses operator id: (\d+)\]", plan)
    assert any(f"({operator_id}) Exchange" in plan for operator_id in reused_ids)
