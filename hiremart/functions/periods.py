"""Calendar period expressions. A period is identified by its start date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}

GRAINS = tuple(_MONTHS_PER_GRAIN)

# Expected values of the dim_time columns, as SQL expressions over full_date.
CALENDAR_FIELDS = {field: f"{field}(full_date)" for field in ("day", *GRAINS)}


def _validate_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return grain


def months_in(grain: str) -> int:
    return _MONTHS_PER_GRAIN[_validate_grain(grain)]


def truncate_to_period(date_expr: str, grain: str) -> str:
    """Return SQL that truncates ``date_expr`` to the start of its period."""
    return f"trunc({date_expr}, '{_validate_grain(grain)}')"


def shift_period(period: Column | str, grain: str, n_periods: int) -> Column:
    """Shift ``period`` forward by ``n_periods``, or backward if negative."""
    return F.add_months(period, n_periods * months_in(grain))


def last_complete_period(as_of: Column, grain: str) -> Column:
    """Return the latest period that ends on or before the ``as_of`` date."""
    return shift_period(F.trunc(F.date_add(as_of, 1), grain), grain, -1)


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    micros_per_day = 24 * 3600 * 1_000_000
    return F.expr(
        f"date_from_unix_date(CAST(({micros} - pmod({micros}, {micros_per_day})) DIV {micros_per_day} AS int))"
    )
