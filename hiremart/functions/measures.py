"""Measure definitions shared by the reports.

* A posting's **pay** is the midpoint of its salary bounds, or null if either is missing.
* **jobs** counts openings: the sum of job_count, with null defaulting to 1.
* **postings** counts rows, regardless of job_count.
* **avg_salary** is the unweighted mean pay of the **n_salaried** postings with non-null pay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremart.schema import DEFAULT_JOB_COUNT

SALARY_MIDPOINT = "CAST(min_salary + max_salary AS double) / 2"
OPENINGS = f"coalesce(job_count, {DEFAULT_JOB_COUNT})"

# Pay in half-cents is an integer. Doubles sum integers exactly up to 2^53, so means don't depend
# on partitioning and equal means compare equal. Beyond that, doubles only lose low-order
# precision, whereas a bigint sum would overflow.
HALF_CENTS = "rint(CAST(min_salary + max_salary AS double) * 100)"


@dataclass(frozen=True)
class Measure:
    """A per-posting SQL expression and an aggregate (sum, min or max) that supports rollups."""

    name: str
    value: str
    function: str = "sum"

    def of_rows(self) -> Column:
        return F.expr(f"{self.function}({self.value}) AS {self.name}")

    def of_subtotals(self) -> Column:
        return F.expr(f"{self.function}({self.name}) AS {self.name}")


POSTINGS = Measure("postings", "1")
JOBS = Measure("jobs", OPENINGS)
N_SALARIED = Measure("n_salaried", "IF(min_salary IS NULL OR max_salary IS NULL, 0, 1)")
SALARY = (Measure("half_cents", HALF_CENTS), N_SALARIED)


def pay() -> Column:
    return F.expr(f"{SALARY_MIDPOINT} AS pay")


def avg_salary_from_totals(
    half_cents: Column | str = "half_cents", n_salaried: Column | str = "n_salaried"
) -> Column:
    """Compute mean pay from the two ``SALARY`` totals; null if there are no salaried postings."""
    count = F.col(n_salaried) if isinstance(n_salaried, str) else n_salaried
    return F.try_divide(half_cents, count * 200)


def salary_columns() -> list[Column]:
    """Return the avg_salary and n_salaried columns, derived from the two ``SALARY`` totals."""
    return [avg_salary_from_totals().alias("avg_salary"), F.col("n_salaried")]


def growth(current: str, previous: str) -> Column:
    """Compute the relative change; null if either value is null or ``previous`` is 0."""
    return F.expr(f"try_divide({current} - {previous}, {previous}) AS growth")
