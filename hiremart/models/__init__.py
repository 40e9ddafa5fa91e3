"""Salary prediction and skill demand forecasting."""

from hiremart.models.forecast import backtest_skill_forecast, forecast_hot_skills
from hiremart.models.salary import (
    predict_salary,
    salary_factors,
    salary_features,
    salary_model_error,
    score_new_postings,
)

__all__ = [
    "backtest_skill_forecast",
    "forecast_hot_skills",
    "predict_salary",
    "salary_factors",
    "salary_features",
    "salary_model_error",
    "score_new_postings",
]
