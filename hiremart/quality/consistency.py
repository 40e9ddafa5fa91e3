"""Checks for inconsistencies that the declared constraints don't catch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hiremart.functions.periods import CALENDAR_FIELDS
from hiremart.functions.rules import matching_rule_names
from hiremart.operators.frames import union_all
from hiremart.operators.joins import lookup
from hiremart.plans.links import with_bridge_row_counts
from hiremart.schema import DIM_EXPERIENCE, DIM_JOB, DIM_TIME, FACT, LINK_KINDS, Table
from hiremart.sources.warehouse import WarehouseLike, open_warehouse

INCONSISTENT_DATE_FIELDS = " OR ".join(
    f"{name} != {expr}" for name, expr in CALENDAR_FIELDS.items()
)


def _findings(table: Table, df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.id} AS row_id",
        f"explode({matching_rule_names(conditions)}) AS finding",
    )


def audit_consistency(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Report rows that satisfy the constraints but are inconsistent. The ``finding`` is one of:

    * date_fields: a stored day, month, quarter or year differs from full_date.
    * repeated_null_role: a title is stored more than once with a null role, which a unique key
      allows because nulls never conflict.
    * negative_maximum: a maximum is below 0 but passes its range check as the minimum is null.
    * skill_count, benefit_count: the stored count differs from the posting's bridge row count.
    """
    wh = open_warehouse(spark, warehouse)
    null_role_jobs = wh.table(DIM_JOB).filter("role IS NULL")
    duplicate_titles = null_role_jobs.groupBy("job_title").count().filter("count > 1")
    duplicate_jobs = lookup(
        null_role_jobs, duplicate_titles, "job_title", "left_semi", spread_by=["job_id"]
    )
    negative_max_expr = "min_{0} IS NULL AND max_{0} < 0".format
    count_rules = {
        f"{kind}_count": f"{kind}_count != {kind}_links" for kind in LINK_KINDS
    }
    postings = with_bridge_row_counts(wh, wh.fact, *LINK_KINDS)
    experience = wh.table(DIM_EXPERIENCE)
    return union_all(
        [
            _findings(
                DIM_TIME, wh.table(DIM_TIME), {"date_fields": INCONSISTENT_DATE_FIELDS}
            ),
            _findings(DIM_JOB, duplicate_jobs, {"repeated_null_role": "true"}),
            _findings(
                DIM_EXPERIENCE,
                experience,
                {"negative_maximum": negative_max_expr("years")},
            ),
            _findings(
                FACT,
                postings,
                {"negative_maximum": negative_max_expr("salary"), **count_rules},
            ),
        ]
    )
