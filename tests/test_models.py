"""Tests for salary model accuracy, data leakage, excluded features and saved model reuse."""

from __future__ import annotations

import math
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from hiremart import models, open_snapshot, open_warehouse
from hiremart.models import salary
from hiremart.models.sql import NEW_POSTING_PAYS, SALARY_FEATURES
from tests.comparison import rows_of, sql_rows
from tests.tables import delivered, make_fact_row, write_tables


def read_stored_salaries(warehouse_dir: str) -> dict[int, float]:
    query = f"SELECT source_job_id, pay FROM ({SALARY_FEATURES}) WHERE pay IS NOT NULL"
    return dict(sql_rows(query, warehouse_dir))


def compute_mean_absolute_errors(
    rows: list[tuple], baseline: float
) -> tuple[float, float]:
    """Return the MAE of the model predictions and of the constant ``baseline`` prediction."""
    pairs = [(pay, predicted) for _, pay, predicted in rows if pay is not None]
    return fmean(abs(a - b) for a, b in pairs), fmean(
        abs(pay - baseline) for pay, _ in pairs
    )


@pytest.fixture(scope="module")
def tested(spark, medium_sample, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    models.predict_salary(spark, medium_sample, model_dir)
    return open_snapshot(spark, model_dir)


def test_holdout_mae_beats_mean_baseline(tested, medium_sample):
    labels = read_stored_salaries(medium_sample)
    rows = rows_of(tested.read("predictions"))
    assert {row[:2] for row in rows} == {
        (key, pay) for key, pay in labels.items() if key % 5 == 0
    }
    mae, baseline_mae = compute_mean_absolute_errors(
        rows, fmean(pay for key, pay in labels.items() if key % 5)
    )
    assert mae <= 0.7 * baseline_mae
    reported = dict(rows_of(tested.read("holdout_error"), "predictor", "mae"))
    assert reported == pytest.approx({"model": mae, "training_mean": baseline_mae})


def test_predictions_are_independent_of_holdout_labels_gender_preference_and_partitioning(
    cluster_like, tested, medium_sample
):
    wh = open_warehouse(cluster_like, medium_sample)
    modified_df = wh.fact.withColumns(
        {
            "max_salary": F.expr("IF(source_job_id % 5 = 0, -max_salary, max_salary)"),
            "preference_id": F.expr("fact_job_id % 3"),
        }
    )
    rerun_df = models.predict_salary(
        cluster_like, wh.with_tables(fact_job_posting=modified_df)
    )
    columns = ("source_job_id", "predicted_salary")
    assert rows_of(rerun_df, *columns) == rows_of(tested.read("predictions"), *columns)


def test_new_posting_predictions_beat_mean_baseline(spark, medium_sample):
    rows = rows_of(models.score_new_postings(spark, medium_sample))
    assert sorted(row[:2] for row in rows) == sorted(
        sql_rows(NEW_POSTING_PAYS, medium_sample)
    )
    mae, baseline_mae = compute_mean_absolute_errors(
        rows, fmean(read_stored_salaries(medium_sample).values())
    )
    assert mae <= 0.8 * baseline_mae


def test_saved_model_scores_unseen_values_without_retraining(
    spark, tested, medium_sample, tmp_path, monkeypatch
):
    unseen = {
        "country": "Nowhere",
        "skills": "Unheard Of",
        "experience_text": "99 years",
    }
    rows = [
        delivered(1, **unseen),
        delivered(2, min_salary="1", max_salary="3", **unseen),
    ]
    monkeypatch.delattr(salary, "fit_salary_model")
    feed = write_tables(tmp_path, posting_feed=rows)
    scored_df = models.score_new_postings(
        spark, medium_sample, feed=feed, model_dir=tested.root
    )
    (_, first_pay, first_pred), (_, second_pay, second_pred) = rows_of(scored_df)
    assert (first_pay, second_pay) == (
        None,
        2,
    ) and 0 < first_pred == second_pred < math.inf


def test_edge_case_postings_get_finite_predictions(spark, awkward):
    rows = rows_of(models.predict_salary(spark, awkward))
    assert sorted(row[0] for row in rows) == sorted(
        k for k in read_stored_salaries(awkward) if k % 5 == 0
    )
    assert all(math.isfinite(predicted) for *_, predicted in rows)


@pytest.mark.parametrize(
    ("pays", "expected"), [([], 0), ([-5, 0], 0), ([70_000], 70_000)]
)
def test_handles_empty_or_minimal_training_data(spark, tmp_path, pays, expected):
    postings = [
        make_fact_row(5, 10),
        *(make_fact_row(n, pay) for n, pay in enumerate(pays, start=1)),
    ]
    metrics_df = models.salary_model_error(
        spark, write_tables(tmp_path, fact_job_posting=postings)
    )
    model_metrics = metrics_df.filter("predictor = 'model'").first()
    assert model_metrics.mae == pytest.approx(abs(expected - 10), rel=0.001)


def test_factors_separate_correlated_skill_and_role_effects(spark, tmp_path):
    # The second role pays double. The skill adds 10% and appears mostly in that role.
    samples = (
        [(1, False)] * 90 + [(1, True)] * 30 + [(2, False)] * 30 + [(2, True)] * 90
    )
    input_dir = write_tables(
        tmp_path,
        dim_job=[(1, "Title", None), (2, "Title", "a=b")],
        dim_label=[(7, "skill", "Spark")],
        fact_job_posting=[
            make_fact_row(n, job * (44_000 if has_skill else 40_000), job_id=job)
            for n, (job, has_skill) in enumerate(samples)
        ],
        bridge_job_skill=[
            (n, 7) for n, (_, has_skill) in enumerate(samples) if has_skill
        ],
    )
    factors = {
        row[:2]: row[2] for row in rows_of(models.salary_factors(spark, input_dir))
    }
    assert factors["skill", "Spark"] == pytest.approx(1.1, rel=0.02)
    assert factors["role", "a=b"] / factors["role", None] == pytest.approx(2, rel=0.02)


def test_fits_every_role_despite_high_cardinality_and_extreme_salaries(spark, tmp_path):
    salaries = {job: 30_000 + 10 * job for job in range(6000)} | {6000: 600_000}
    postings = [
        make_fact_row(10 * job + n, salaries[job], job_id=job)
        for job in salaries
        for n in range(5)
    ]
    # Add a single 100x salary outlier to an otherwise typical role.
    postings.append(make_fact_row(30_006, 100 * salaries[3000], job_id=3000))
    jobs = [(job, "Title", f"role {job}") for job in salaries]
    input_dir = write_tables(tmp_path, dim_job=jobs, fact_job_posting=postings)
    rows = rows_of(
        models.predict_salary(spark, input_dir, model_dir := f"{tmp_path}/model")
    )
    predictions = {key // 10: predicted for key, _, predicted in rows}
    assert predictions.pop(3000) == pytest.approx(salaries.pop(3000), rel=0.2)
    assert predictions == pytest.approx(salaries, rel=0.1)
    factors_df = models.salary_factors(spark, input_dir, model_dir=model_dir)
    assert factors_df.filter("input = 'role'").count() == len(jobs)
