"""Warehouse maintenance jobs: deletes, merges, table layout optimization and exports.

Each job publishes a new snapshot under ``output_dir`` and leaves its input files unchanged.
"""

from hiremart.maintenance.consolidate import consolidate_members
from hiremart.maintenance.deletes import (
    delete_members_restrict,
    delete_postings_cascade,
    unused_members,
)
from hiremart.maintenance.export import export_for_database
from hiremart.maintenance.layout import (
    bucket_warehouse,
    cluster_warehouse,
    index_links_by_label,
    publish_warehouse_snapshot,
)
from hiremart.maintenance.nightly import nightly_refresh
from hiremart.maintenance.repair import repair_warehouse

__all__ = [
    "bucket_warehouse",
    "cluster_warehouse",
    "consolidate_members",
    "delete_members_restrict",
    "delete_postings_cascade",
    "export_for_database",
    "index_links_by_label",
    "nightly_refresh",
    "publish_warehouse_snapshot",
    "repair_warehouse",
    "unused_members",
]
