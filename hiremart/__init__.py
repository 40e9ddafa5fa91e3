"""A Spark data warehouse for job postings: loading, validation, maintenance and reporting."""

from hiremart.session import get_session
from hiremart.sources.feed import read_postings, write_postings
from hiremart.sources.scratch import release_scratch
from hiremart.sources.snapshots import expired_paths, open_snapshot
from hiremart.sources.warehouse import Warehouse, open_warehouse

__all__ = [
    "Warehouse",
    "expired_paths",
    "get_session",
    "open_snapshot",
    "open_warehouse",
    "read_postings",
    "release_scratch",
    "write_postings",
]
