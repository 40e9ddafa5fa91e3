"""Atomic publication of multiple Parquet tables as versioned snapshots.

A job writes its tables to a new directory, then commits a small manifest that lists them::

    <root>/_manifests/00000002.json        readers open the latest manifest
    <root>/v00000002-<attempt>/<table>/    immutable Parquet files

An interrupted job commits no manifest, so its output is invisible and it is safe to rerun. A
manifest may reference directories and files from earlier jobs, so unchanged data is never copied.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from hiremart.operators.frames import union_all
from hiremart.session import run_concurrently
from hiremart.sources import files
from hiremart.sources.buckets import Buckets
from hiremart.sources.scratch import resolve_output_folder

log = logging.getLogger(__name__)

MANIFESTS = "_manifests"
ATTACHMENTS = "attachments"

_ATTEMPT_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{12}")
_FILE_PATH_COLUMN = "_metadata.file_path"


@dataclass(frozen=True)
class StoredTable:
    """A table's Parquet files or directories (``parts``), schema and storage layout."""

    parts: tuple[str, ...]
    schema: str
    partition_by: tuple[str, ...] = ()
    buckets: Buckets | None = None
    order: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def scans(self, spark: SparkSession) -> list[DataFrame]:
        if self.buckets:
            return [self.buckets.read(spark, self.parts, self.schema)]
        reader = spark.read.schema(self.schema)
        if not self.partition_by:
            return [reader.parquet(*self.parts)]
        # Partition discovery supports only one base path per read.
        parts_by_base = groupby(
            self.parts, lambda part: part.split(f"/{self.partition_by[0]}=")[0]
        )
        return [
            reader.option("basePath", base).parquet(*parts)
            for base, parts in parts_by_base
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        return union_all(self.scans(spark))

    def only(self, parts: Sequence[str]) -> StoredTable:
        """Return a copy of this table that references only ``parts``."""
        return replace(self, parts=tuple(parts))

    def split_by(self, keys: DataFrame) -> tuple[list[str], list[str]]:
        """Return the files containing rows that match ``keys``, and the remaining parts."""
        spark = keys.sparkSession
        rows = union_all(
            scan.select(*keys.columns, _FILE_PATH_COLUMN) for scan in self.scans(spark)
        )
        paths_df = (
            rows.join(keys, keys.columns, "left_semi").select("file_path").distinct()
        )
        matched = {unquote(path) for (path,) in paths_df.collect()}
        unmatched = []
        for part in self.parts:
            if any(path.startswith(f"{part}/") for path in matched):
                unmatched += [
                    path
                    for path in files.data_files(spark, part)
                    if path not in matched
                ]
            elif part not in matched:
                unmatched.append(part)
        return sorted(matched), unmatched


@dataclass(frozen=True)
class Snapshot:
    """A published, immutable set of tables, with metadata (``notes``) for subsequent jobs."""

    spark: SparkSession
    root: str
    version: int
    tables: Mapping[str, StoredTable]
    notes: Mapping[str, Any]

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read(self.spark)

    def attachment(self, name: str) -> str:
        """Return the path registered under ``name`` by ``Draft.attach``."""
        return _to_absolute_path(self.root, self.notes[ATTACHMENTS][name])


def _to_absolute_path(root: str, path: str) -> str:
    return f"{root}/{path[2:]}" if path.startswith("./") else path


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in rows.dtypes)


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/{MANIFESTS}/{version:08d}.json"


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """List the published versions under ``root``, oldest first."""
    names = files.list_names(spark, f"{root}/{MANIFESTS}")
    return [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]


def open_snapshot(
    spark: SparkSession, root: str, version: int | None = None
) -> Snapshot | None:
    """Open the given or latest snapshot under ``root``. Return None if nothing is published."""
    if version is None:
        version = max(list_versions(spark, root), default=None)
        if version is None:
            return None
    root = files.qualify_path(spark, root)
    manifest = json.loads(files.read_text(spark, _manifest_path(root, version)))
    tables = {
        name: StoredTable(
            tuple(_to_absolute_path(root, part) for part in table["parts"]),
            table["schema"],
            tuple(table["partition_by"]),
            table["buckets"] and Buckets(*table["buckets"]),
            tuple(table.get("order", ())),
            table.get("options", {}),
        )
        for name, table in manifest["tables"].items()
    }
    return Snapshot(spark, root, version, tables, manifest["notes"])


def expired_paths(spark: SparkSession, root: str, keep: int = 1) -> list[str]:
    """List the paths under ``root`` that can be deleted to retain the latest ``keep`` versions.

    This includes older manifests, files referenced only by them, and orphan files from interrupted
    jobs. Drafts of the next version are never listed. Snapshots in other directories derived from
    this one share its files, but their references are not checked.
    """
    if keep < 1:
        raise ValueError("At least the latest version has to be kept.")
    root = files.qualify_path(spark, root)
    versions = list_versions(spark, root)
    referenced = set()
    for snapshot in (
        open_snapshot(spark, root, version) for version in versions[-keep:]
    ):
        referenced.update(
            part for table in snapshot.tables.values() for part in table.parts
        )
        referenced.update(
            snapshot.attachment(name) for name in snapshot.notes.get(ATTACHMENTS, {})
        )
    candidate_paths = [
        f"{root}/{attempt}/{name}"
        for attempt in files.list_names(spark, root)
        if (match := _ATTEMPT_PATTERN.fullmatch(attempt))
        and int(match[1]) <= max(versions, default=0)
        for name in files.list_names(spark, f"{root}/{attempt}")
    ]
    expired_manifests = [_manifest_path(root, version) for version in versions[:-keep]]
    expanded_paths = []
    for path in candidate_paths:
        has_referenced_files = any(part.startswith(f"{path}/") for part in referenced)
        expanded_paths += (
            files.data_files(spark, path) if has_referenced_files else [path]
        )
    return expired_manifests + [
        path for path in expanded_paths if path not in referenced
    ]


class Draft:
    """An in-progress snapshot, invisible to readers until ``commit`` is called."""

    def __init__(
        self, spark: SparkSession, root: str | None, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, resolve_output_folder(spark, root))
        self.version = version or max(list_versions(spark, self.root), default=0) + 1
        self.tables: dict[str, StoredTable] = {}
        self.notes: dict[str, Any] = {}
        self._unwritten: dict[str, DataFrame] = {}
        self._writes: Counter[str] = Counter()
        self._folder = f"{self.root}/v{self.version:08d}-{uuid.uuid4().hex[:12]}"

    @classmethod
    def continuing(cls, spark: SparkSession, root: str | None) -> Draft:
        """Create a draft that inherits the tables and metadata of the latest snapshot, if any."""
        draft = cls(spark, root)
        if draft.version > 1:
            latest = open_snapshot(spark, draft.root, draft.version - 1)
            draft.tables |= latest.tables
            draft.notes |= latest.notes
        return draft

    def keep(self, name: str, table: StoredTable | DataFrame) -> None:
        """Register a table as is. A DataFrame is written at commit, unless replaced first."""
        if isinstance(table, StoredTable):
            self.tables[name] = table
            self._unwritten.pop(name, None)
        else:
            self._unwritten[name] = table

    def read(self, name: str) -> DataFrame:
        if name in self._unwritten:
            return self._unwritten[name]
        return self.tables[name].read(self.spark)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Create or overwrite table ``name`` with ``rows``, and return a scan of the written data.

        If ``order`` is given, the data is range-partitioned and sorted by those columns. It should
        end with a unique key so that skewed values are split across partitions.
        """
        path = self._new_path(name)
        options = dict(options or {})
        if order:
            rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        rows.write.options(**options).partitionBy(*partition_by).parquet(path)
        layout = tuple(partition_by), None, tuple(order), options
        self.keep(name, StoredTable((path,), _schema_ddl(rows), *layout))
        return self.read(name)

    def write_bucketed(self, name: str, rows: DataFrame, buckets: Buckets) -> DataFrame:
        """Create or overwrite a bucketed table, and return a scan of the written data."""
        path = self._new_path(name)
        buckets.write(rows, path)
        self.keep(name, StoredTable((path,), _schema_ddl(rows), buckets=buckets))
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, *table) for table in tables.items()]
        )

    def rewrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table, preserving its storage layout."""
        existing = self.tables.get(name) or StoredTable((), "")
        if existing.buckets:
            return self.write_bucketed(name, rows, existing.buckets)
        return self.write(
            name, rows, existing.partition_by, existing.options, existing.order
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` without rewriting existing files, and return a scan of the new part."""
        if name in self._unwritten:
            return self.write(name, self._unwritten[name].unionByName(rows))
        existing_parts = self.tables[name].parts if name in self.tables else ()
        appended_df = self.rewrite(name, rows)
        self.keep(
            name, self.tables[name].only(existing_parts + self.tables[name].parts)
        )
        return appended_df

    def replace(
        self, name: str, keys: DataFrame, rows: DataFrame | None = None
    ) -> None:
        """Delete the rows matching ``keys`` from a table, and insert ``rows`` if given.

        Uses copy-on-write: only files with matching rows are rewritten, so the cost scales with
        the affected files.
        """
        unmatched_parts: list[str] = []
        if name not in self._unwritten:
            matched_files, unmatched_parts = self.tables[name].split_by(keys)
            if not matched_files:
                if rows is not None:
                    self.append(name, rows)
                return
            self.keep(name, self.tables[name].only(matched_files))
        retained_df = self.read(name).join(keys, keys.columns, "left_anti")
        self.rewrite(
            name, retained_df if rows is None else retained_df.unionByName(rows)
        )
        self.keep(
            name, self.tables[name].only([*unmatched_parts, *self.tables[name].parts])
        )

    def attach(self, name: str) -> str:
        """Register and return a path for a non-table artifact, such as a fitted model."""
        path = f"{self._folder}/{name}"
        self.notes.setdefault(ATTACHMENTS, {})[name] = self._relative(path)
        return path

    def keep_attachments(self, snapshot: Snapshot) -> None:
        for name in snapshot.notes.get(ATTACHMENTS, {}):
            self.notes.setdefault(ATTACHMENTS, {})[name] = self._relative(
                snapshot.attachment(name)
            )

    def drop(self, name: str) -> None:
        self.tables.pop(name, None)
        self._unwritten.pop(name, None)

    def commit(self) -> Snapshot:
        """Publish the draft. Raises FileExistsError if another job committed this version first."""
        self.write_all(dict(self._unwritten))
        tables = {
            name: {
                "parts": [self._relative(part) for part in table.parts],
                "schema": table.schema,
                "partition_by": table.partition_by,
                "buckets": table.buckets,
                "order": table.order,
                "options": table.options,
            }
            for name, table in sorted(self.tables.items())
        }
        manifest = json.dumps({"tables": tables, "notes": self.notes}, indent=1)
        files.publish_text(
            self.spark, _manifest_path(self.root, self.version), manifest
        )
        log.info("Published version %d of %s", self.version, self.root)
        return Snapshot(
            self.spark, self.root, self.version, dict(self.tables), dict(self.notes)
        )

    def _new_path(self, name: str) -> str:
        """Each write gets a folder of its own, as one job may change a table several times."""
        self._writes[name] += 1
        suffix = f"-{self._writes[name]}" if self._writes[name] > 1 else ""
        return f"{self._folder}/{name}{suffix}"

    def _relative(self, part: str) -> str:
        """Make a path under the root relative to it, so that the root can be relocated."""
        return (
            f".{part.removeprefix(self.root)}"
            if part.startswith(f"{self.root}/")
            else part
        )


def publish_table(name: str, rows: DataFrame, output_dir: str | None) -> DataFrame:
    """Publish ``rows`` as the table ``name`` in a new snapshot, and return a scan of it."""
    draft = Draft.continuing(rows.sparkSession, output_dir)
    written_df = draft.write(name, rows)
    draft.commit()
    return written_df
