"""Data quality checks for feeds and stored warehouses, using the rules in ``hiremart.schema``."""

from hiremart.quality.consistency import audit_consistency
from hiremart.quality.constraints import (
    check_references,
    check_warehouse_ranges,
    validate_warehouse,
)
from hiremart.quality.feed import (
    check_feed_required,
    check_feed_types,
    check_feed_unique_keys,
    quarantine_feed_rows,
)
from hiremart.quality.plausibility import member_name_variants, salary_outliers

__all__ = [
    "audit_consistency",
    "check_feed_required",
    "check_feed_types",
    "check_feed_unique_keys",
    "check_references",
    "check_warehouse_ranges",
    "member_name_variants",
    "quarantine_feed_rows",
    "salary_outliers",
    "validate_warehouse",
]
