"""Forecast skill demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiremart.functions.measures import Measure
from hiremart.operators.ranking import round_for_ranking, rank_by
from hiremart.plans.links import recent_skill_counts
from hiremart.plans.star import DateLike
from hiremart.sources.warehouse import Warehouse, WarehouseLike, open_warehouse

# Forecasts are rounded to this many decimal places for ranking.
FORECAST_DECIMALS = 6


def _fit_trend_lines(
    wh: Warehouse,
    history: int,
    horizon: int,
    as_of: DateLike | None,
    held_back: int = 0,
) -> DataFrame:
    """Fit a linear trend per skill over the ``history`` months before the holdout period.

    The holdout is the last ``held_back`` complete months. ``actual`` is the skill's count in the
    last complete month.
    """
    if history < 2 or horizon < 1:
        raise ValueError(
            "A forecast needs at least two months of history and one of horizon."
        )
    months_ago = (
        "12 * (year(last_period) - year(period)) + month(last_period) - month(period)"
    )
    counts = recent_skill_counts(wh, history + held_back, "month", as_of)
    counts = counts.selectExpr("*", f"{months_ago} - {held_back} AS age")
    # With time measured in half-months from the midpoint of the history, the fit needs only two
    # integer sums. Empty months contribute zero to both, so no gap filling is needed.
    measures = [
        Measure("postings", "IF(age >= 0, postings, 0)"),
        Measure("moment", f"IF(age >= 0, ({history - 1} - 2 * age) * postings, 0)"),
        Measure("actual", f"IF(age = -{held_back}, postings, 0)"),
    ]
    slope = f"6 * moment / {history * (history**2 - 1)}"
    months_ahead = (history - 1) / 2 + horizon
    totals = counts.groupBy("skill_name").agg(
        *(measure.of_rows() for measure in measures)
    )
    return totals.selectExpr(
        "skill_name",
        "postings",
        f"{slope} AS slope",
        f"greatest(postings / {history} + {slope} * {months_ahead}D, 0) AS forecast",
        "actual",
    )


def forecast_hot_skills(
    spark: SparkSession,
    warehouse: WarehouseLike,
    history: int = 12,
    horizon: int = 3,
    as_of: DateLike | None = None,
    k: int | None = 10,
) -> DataFrame:
    """Rank skills by forecast posting count ``horizon`` months after the last complete month.

    A least-squares line is fitted to each skill's counts in the last ``history`` months that end
    by ``as_of``, including empty months. ``slope`` is its change per month, ``forecast`` its value
    at the horizon floored at 0, and ``postings`` the sum of the counts.
    """
    trends = _fit_trend_lines(
        open_warehouse(spark, warehouse), history, horizon, as_of
    ).drop("actual")
    return rank_by(
        trends, round_for_ranking("forecast", FORECAST_DECIMALS), ["skill_name"], k
    )


def backtest_skill_forecast(
    spark: SparkSession,
    warehouse: WarehouseLike,
    history: int = 12,
    horizon: int = 3,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Backtest the skill forecast against the last complete month.

    Each skill's ``forecast`` uses only the data available ``horizon`` months earlier. ``error`` is
    the forecast minus the ``actual`` count, and ``flat_error`` is the error of a no-trend baseline.
    """
    wh = open_warehouse(spark, warehouse)
    return _fit_trend_lines(wh, history, horizon, as_of, held_back=horizon).selectExpr(
        "skill_name",
        "forecast",
        "actual",
        "forecast - actual AS error",
        f"postings / {history} - actual AS flat_error",
    )
