"""Tests that shuffle partition counts scale with table size without changing results."""

from __future__ import annotations

import re

import pytest

from hiremart import maintenance, matching, reports
from hiremart.maintenance import sql as maintenance_sql
from hiremart.matching import groups
from hiremart.matching import sql as matching_sql
from hiremart.operators import joins, partitions
from hiremart.operators.joins import shuffle_partitions
from hiremart.plans.links import colocate_links_by_posting, deduplicate_links_by_name
from hiremart.reports import publish
from hiremart.reports import sql as reports_sql
from hiremart.session import settings_held
from hiremart.sources.snapshots import Draft
from hiremart.sources.warehouse import Warehouse, open_warehouse
from tests.comparison import assert_matches_sql, explain_plan, sql_rows

REQUIRED_PARTITIONS = 5


@pytest.fixture(autouse=True)
def small_tasks(awkward, monkeypatch):
    """Size tasks so skill links need ``REQUIRED_PARTITIONS``, more than the session default."""
    [(num_links,)] = sql_rows("SELECT count(*) FROM bridge_job_skill", awkward)
    monkeypatch.setattr(
        partitions, "ROWS_PER_TASK", num_links / (REQUIRED_PARTITIONS - 0.5)
    )


@pytest.fixture
def written_with(monkeypatch) -> dict[str, int]:
    """Record the shuffle partition count in effect when each table is written."""
    partition_counts, original_write = {}, Draft.write

    def record_write(draft, name, *args, **kwargs):
        partition_counts[name] = shuffle_partitions(draft.spark)
        return original_write(draft, name, *args, **kwargs)

    monkeypatch.setattr(Draft, "write", record_write)
    return partition_counts


def get_min_posting_partitions(df) -> int:
    return min(
        map(
            int,
            re.findall(r"hashpartitioning\(fact_job_id#\w+, (\d+)\)", explain_plan(df)),
        )
    )


def test_index_links_scales_partitions_with_link_count(
    cluster_like, awkward, written_with
):
    totals_df = maintenance.index_links_by_label(cluster_like, awkward)
    assert (
        get_min_posting_partitions(totals_df)
        == written_with["bridge_job_skill"]
        >= REQUIRED_PARTITIONS
    )
    assert shuffle_partitions(cluster_like) == 3
    assert_matches_sql(totals_df, maintenance_sql.INDEX_LINKS_BY_LABEL, awkward)


def test_recommend_markets_scales_partitions_with_link_count(cluster_like, awkward):
    markets_df = matching.recommend_markets(cluster_like, awkward)
    assert not re.search(r"Keys \[\d+\]: .*company_id", explain_plan(markets_df))
    assert_matches_sql(markets_df, matching_sql.RECOMMEND_MARKETS, awkward)
    wh = open_warehouse(cluster_like, awkward)
    assert (
        get_min_posting_partitions(
            colocate_links_by_posting(wh, "skill", wh.bridge("skill"), copies=3)
        )
        == 14
    )


def test_salary_by_benefit_scales_partitions_with_link_count(
    cluster_like, awkward, monkeypatch
):
    [(num_links,)] = sql_rows("SELECT count(*) FROM bridge_job_benefit", awkward)
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", num_links / 6.5)
    report_df = reports.salary_by_benefit(cluster_like, awkward, k=1000)
    assert get_min_posting_partitions(report_df) == 7
    assert_matches_sql(report_df, reports_sql.SALARY_BY_BENEFIT, awkward)


def test_salary_by_skill_scales_partitions_with_link_count(
    cluster_like, awkward, monkeypatch
):
    [(num_links,)] = sql_rows("SELECT count(*) FROM bridge_job_skill", awkward)
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", num_links / 6.5)
    report_df = reports.salary_by_skill(cluster_like, awkward)
    assert get_min_posting_partitions(report_df) == 7
    assert_matches_sql(report_df, reports_sql.SALARY_BY_SKILL, awkward)


@pytest.mark.parametrize("report", [reports.salary_by_skill, reports.salary_by_benefit])
def test_salary_by_label_sorts_links_instead_of_building_hash_table(
    spark, awkward, report
):
    plan = explain_plan(report(spark, awkward))
    assert not re.search(r"Keys \[\d+\]: \[fact_job_id", plan)
    assert len(re.findall(r"\) Sort\n.*\nArguments: \[fact_job_id", plan)) == 2


@pytest.mark.parametrize("hot_from", [1, 10**9])
def test_large_label_dimension_join_scales_partitions(
    cluster_like, awkward, monkeypatch, hot_from
):
    monkeypatch.setattr(joins, "MIN_SAMPLED_ROWS", hot_from)
    plan = explain_plan(
        deduplicate_links_by_name(open_warehouse(cluster_like, awkward), "skill")
    )
    assert (
        re.findall(r"\) Exchange\n.*\nArguments: .*, (\d+)\)", plan)
        == [str(REQUIRED_PARTITIONS)] * 4
    )
    report_df = reports.salary_by_skill(cluster_like, awkward)
    assert_matches_sql(report_df, reports_sql.SALARY_BY_SKILL, awkward)


def test_scan_partitions_scale_with_link_count(cluster_like, awkward):
    single_task_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings_held(cluster_like, single_task_conf):
        conf_before = cluster_like.conf.getAll
        links_df = deduplicate_links_by_name(
            open_warehouse(cluster_like, awkward), "skill"
        )
        assert (
            links_df.sparkSession is cluster_like
            and cluster_like.conf.getAll == conf_before
        )
        leaves = links_df._jdf.queryExecution().sparkPlan().collectLeaves()
        scans = [leaves.apply(i) for i in range(leaves.size())]
        [bridge_scan] = [
            s for s in scans if "bridge_job_skill" in s.relation().inputFiles()[0]
        ]
        assert bridge_scan.inputRDD().getNumPartitions() in (
            REQUIRED_PARTITIONS,
            REQUIRED_PARTITIONS + 1,
        )
        report_df = reports.salary_by_skill(cluster_like, awkward)
        assert_matches_sql(report_df, reports_sql.SALARY_BY_SKILL, awkward)


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_deduplicates_postings_links_and_label_names(request, session):
    spark = request.getfixturevalue(session)
    links = [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 2),
        (2, 9),
        (2, None),
        (3, 1),
        (None, 1),
    ]
    skills = [(1, "SQL"), (1, "SQL"), (2, "SQL"), (3, None), (4, None)]
    wh = Warehouse.empty(spark).with_tables(
        fact_job_posting=spark.createDataFrame(
            [(1,), (1,), (2,), (None,)], "fact_job_id bigint"
        ),
        bridge_job_skill=spark.createDataFrame(
            links, "fact_job_id bigint, skill_id bigint"
        ),
        dim_skill=spark.createDataFrame(
            skills, "skill_id bigint, skill_name string"
        ).limit(5),
    )
    assert sorted(deduplicate_links_by_name(wh, "skill").collect(), key=str) == [
        (1, "SQL"),
        (1, None),
        (2, "SQL"),
    ]


def test_nightly_refresh_scales_partitions_with_link_count(
    cluster_like, awkward, written_with
):
    summary_df = maintenance.nightly_refresh(cluster_like, awkward)
    assert (
        set(written_with.values()) == {REQUIRED_PARTITIONS}
        and shuffle_partitions(cluster_like) == 3
    )
    assert_matches_sql(summary_df, maintenance_sql.NIGHTLY_REFRESH, awkward)


def test_grouping_scales_partitions_with_posting_count(
    cluster_like, awkward, monkeypatch
):
    plans = []
    build_edges = groups._edges_among_short_lists
    monkeypatch.setattr(
        groups,
        "_edges_among_short_lists",
        lambda v: plans.append(explain_plan(build_edges(v))) or build_edges(v),
    )
    groups_df = matching.similar_posting_groups(cluster_like, awkward)
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\)", plans[0])) == {
        str(REQUIRED_PARTITIONS)
    }
    assert_matches_sql(groups_df, matching_sql.SIMILAR_POSTING_GROUPS, awkward)


def test_publish_all_reports_scales_buckets_with_link_count(
    cluster_like, awkward, written_with, monkeypatch
):
    def buckets(spark, wh):
        return spark.range(wh.sources["fact_job_posting"].buckets.number)

    monkeypatch.setattr(publish, "QUESTIONS", (buckets,))
    assert reports.publish_all_reports(cluster_like, awkward).collect() == [
        ("buckets", REQUIRED_PARTITIONS)
    ]
    assert written_with == {"buckets": REQUIRED_PARTITIONS}
