"""Predict pay from experience, qualification, role, work type, country, industry and skills.

The model is a regression on log pay with one weight per feature value, so each value raises or
lowers pay by a percentage. It is stored as a table of terms and weights, and postings are scored
by joining to that table. Stated gender preference is not a feature.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import pay
from hiremart.load.keys import get_stored_keys
from hiremart.operators.joins import lookup
from hiremart.operators.regression import fit_weights, quantize
from hiremart.plans.feed import current_versions
from hiremart.plans.links import with_name_list
from hiremart.plans.star import star_join
from hiremart.sources.feed import FeedLike, resolve_feed
from hiremart.sources.scratch import materialize
from hiremart.sources.snapshots import Draft, Snapshot, open_snapshot
from hiremart.sources.warehouse import WarehouseLike, open_warehouse

log = logging.getLogger(__name__)

ATTRIBUTES = (
    "min_years",
    "max_years",
    "qualification_name",
    "role",
    "work_type_name",
    "country",
    "industry",
)

# Huber threshold: log-pay residuals beyond this are down-weighted. Outliers such as hourly rates
# and misplaced zeros don't distort the weights, while consistently high-paying roles still count.
OUTLIER_KNEE = 0.5

# Ridge (L2) penalty, equivalent to adding this many zero-effect postings for each weight.
PENALTY = 0.1

# Postings whose source_job_id is divisible by this are held out to test the model.
HOLDOUT_EVERY = 5

_LOG_PAY = quantize("log1p(greatest(pay, 0))")

# The intercept term, shared by every posting. Its weight is the mean log pay.
_BASE = "base"

_MODEL = "salary_model"


def salary_features(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return the features and ``pay`` of every posting. Missing values are not imputed."""
    wh = open_warehouse(spark, warehouse)
    # The company and job joins may each shuffle, so run them before the skills widen the rows.
    postings = with_name_list(wh, star_join(wh, ["industry", "role"], "left"), "skill")
    postings = star_join(
        wh, [a for a in ATTRIBUTES if a not in postings.columns], "left", postings
    )
    return postings.select("source_job_id", *ATTRIBUTES, "skills", pay())


def _with_terms(features: DataFrame) -> DataFrame:
    """Encode the features as an array of ``terms`` like "country=Norway". Nulls get a term too."""
    attributes = ", ".join(
        f"concat_ws('=', '{name}', string({name}))" for name in ATTRIBUTES
    )
    skills = "transform(skills, name -> concat('skill=', name))"
    return features.selectExpr("*", f"concat(array({attributes}), {skills}) AS terms")


def fit_salary_model(features: DataFrame) -> DataFrame:
    """Fit a ``weight`` per ``term`` on the rows of the materialized ``features`` that have pay."""
    training = _with_terms(features.filter("pay IS NOT NULL"))
    (mean,) = training.selectExpr(quantize(f"avg({_LOG_PAY})")).first()
    intercept = features.sparkSession.sql(
        f"SELECT '{_BASE}' AS term, {mean or 0}D AS weight"
    )
    if mean is None:
        log.warning("No posting has a pay to learn from; every prediction will be 0.")
        return intercept
    examples = training.selectExpr("terms", f"{_LOG_PAY} - {mean}D AS label")
    return fit_weights(examples, OUTLIER_KNEE, PENALTY).unionByName(intercept)


def score_postings(model: DataFrame, features: DataFrame) -> DataFrame:
    """Return the pay, if any, and ``predicted_salary`` for each row of ``features``.

    ``features`` must be materialized. Feature values unseen in training have no effect.
    """
    group_cols = ["source_job_id", "pay", "inputs"]
    entries = _with_terms(features).withColumn("inputs", F.xxhash64("terms"))
    entries = entries.select(
        *group_cols, F.explode(F.array_append("terms", _BASE)).alias("term")
    )
    return (
        lookup(entries, model, "term", "left", spread_by=["source_job_id"])
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("total"),
            F.count_if(F.col("term") == _BASE).alias("copies"),
        )
        .withColumn("copy", F.expr("explode(sequence(1, copies))"))
        .selectExpr(
            *group_cols[:2],
            "rint(expm1(total / copies) * 100) / 100 AS predicted_salary",
        )
    )


def load_salary_model(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the latest salary model published under ``model_dir``."""
    snapshot = open_snapshot(spark, model_dir)
    if snapshot is None or _MODEL not in snapshot.tables:
        raise FileNotFoundError(f"No salary model is published under {model_dir}")
    return snapshot.read(_MODEL)


def _evaluate_holdout(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compute error metrics for the model and a baseline that predicts the mean training pay."""
    predictors = "stack(2, 'model', predicted_salary, 'training_mean', mean) AS (predictor, guess)"
    return (
        predictions.withColumn("mean", training.agg(F.avg("pay")).scalar())
        .selectExpr("pay", predictors)
        .groupBy("predictor")
        .agg(
            F.count("*").alias("postings"),
            F.expr("avg(abs(guess - pay)) AS mae"),
            F.expr("sqrt(avg(pow(guess - pay, 2))) AS rmse"),
            F.expr("1 - try_divide(avg(pow(guess - pay, 2)), var_pop(pay)) AS r2"),
        )
    )


def _train_on_all(
    spark: SparkSession, warehouse: WarehouseLike, output_dir: str | None
) -> str:
    """Train on all postings with pay, publish the model and return its directory."""
    features = materialize(salary_features(spark, warehouse).filter("pay IS NOT NULL"))
    draft = Draft.continuing(spark, output_dir)
    draft.write(_MODEL, fit_salary_model(features))
    return draft.commit().root


def _train_and_test(
    spark: SparkSession, warehouse: WarehouseLike, output_dir: str | None
) -> Snapshot:
    features = materialize(salary_features(spark, warehouse).filter("pay IS NOT NULL"))
    is_held_out = F.col("source_job_id") % HOLDOUT_EVERY == 0
    training = features.filter(~is_held_out)
    draft = Draft.continuing(spark, output_dir)
    model = draft.write(_MODEL, fit_salary_model(training))
    predictions = draft.write(
        "predictions", score_postings(model, features.filter(is_held_out))
    )
    draft.write("holdout_error", _evaluate_holdout(predictions, training))
    return draft.commit()


def predict_salary(
    spark: SparkSession, warehouse: WarehouseLike, output_dir: str | None = None
) -> DataFrame:
    """Train on 80% of the postings with pay and return predictions for the held-out 20%.

    Publishes the model, the returned predictions, and holdout_error, the table that
    ``salary_model_error`` returns.
    """
    return _train_and_test(spark, warehouse, output_dir).read("predictions")


def salary_model_error(
    spark: SparkSession, warehouse: WarehouseLike, output_dir: str | None = None
) -> DataFrame:
    """Return the holdout MAE, RMSE and R² of the model and of a training-mean baseline."""
    return _train_and_test(spark, warehouse, output_dir).read("holdout_error")


def score_new_postings(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    feed: FeedLike | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict pay for feed postings not yet in the warehouse, whether or not they state it.

    Scores with the model published under ``model_dir``. If that is not given, a model is first
    trained on all stored postings with pay and published under ``output_dir``.
    """
    wh = open_warehouse(spark, warehouse)
    model = load_salary_model(spark, model_dir or _train_on_all(spark, wh, output_dir))
    feed_rows = resolve_feed(wh, feed)
    stored_keys = get_stored_keys(wh, feed_rows).hint("merge")
    new_postings = current_versions(feed_rows).join(
        stored_keys, "source_job_id", "left_anti"
    )
    features = new_postings.select("source_job_id", *ATTRIBUTES, "skills", pay())
    return score_postings(model, materialize(features))


def salary_factors(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the pay multiplier of each skill, country, role and so on, all else being equal.

    A ``pay_factor`` of 1.1 means that this ``value`` of the ``input`` raises predicted pay by
    10%. Unlike a plain mean, it doesn't confound a skill with the roles that use it.
    The model is loaded or trained as in ``score_new_postings``.
    """
    model = load_salary_model(
        spark, model_dir or _train_on_all(spark, warehouse, output_dir)
    )
    return model.filter(F.col("term") != _BASE).selectExpr(
        "split(term, '=', 2)[0] AS input",
        "get(split(term, '=', 2), 1) AS value",
        "exp(weight) AS pay_factor",
    )
