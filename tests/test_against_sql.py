"""Check that every job with a reference SQL statement matches its columns, types and rows.

Plans must not use cross joins or row-at-a-time UDFs, or broadcast above the session's threshold.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from hiremart.cli import JOBS, PACKAGES
from tests.comparison import assert_matches_sql, explain_plan

SQL_STATEMENTS = {
    name: statement
    for package in PACKAGES
    for name in package.__all__
    if (
        statement := getattr(
            import_module(f"{package.__name__}.sql"), name.upper(), None
        )
    )
}

# Fixture name pairs: (Spark session, input folder).
SETUPS = [
    ("spark", "small_sample"),
    ("spark", "awkward"),
    ("cluster_like", "awkward"),
    ("spark", "empty"),
]


@pytest.fixture(scope="module", params=SETUPS, ids="-".join)
def comparisons(request):
    """Run the selected comparisons for one setup concurrently, since each uses little CPU."""
    session, folder = map(request.getfixturevalue, request.param)
    tests = (item for item in request.session.items if item.module is request.module)
    selected_jobs = sorted({test.callspec.params["name"] for test in tests})
    forbidden_operators = "CartesianProduct|NestedLoopJoin|BatchEvalPython"
    if request.param[0] == "cluster_like":
        forbidden_operators += "|Broadcast"

    def compare_with_sql(name: str) -> None:
        result_df = JOBS[name](session, folder)
        assert not re.search(forbidden_operators, explain_plan(result_df))
        assert_matches_sql(result_df, SQL_STATEMENTS[name], folder)

    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(compare_with_sql, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "salary_by_skill",
        "salary_outliers",
        "repair_warehouse",
        "index_links_by_label",
        "consolidate_members",
        "export_for_database",
        "nightly_refresh",
    ],
)
def test_job_matches_reference_sql_with_nulls_and_duplicates(spark, small_sample, name):
    edge_case_path = Path(small_sample).with_name("odd")
    if not edge_case_path.exists():
        pytest.skip("The sample folder has no odd tables.")
    assert_matches_sql(
        JOBS[name](spark, str(edge_case_path)),
        SQL_STATEMENTS[name],
        str(edge_case_path),
    )
