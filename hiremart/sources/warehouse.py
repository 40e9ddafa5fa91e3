"""Read a warehouse from published snapshots or a plain directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from hiremart.operators.frames import empty_frame, union_all, conform_to_schema
from hiremart.schema import (
    BRIDGES,
    COMPACT_LAYOUT,
    DIM_LABEL,
    DIMENSIONS,
    FACT,
    KIND_BY_TABLE,
    NAME_DIMENSIONS,
    STAR_LAYOUT,
    Table,
)
from hiremart.sources import files
from hiremart.sources.snapshots import Draft, Snapshot, StoredTable, open_snapshot

HIGHEST_IDS = "highest_ids"


@dataclass(frozen=True)
class Warehouse:
    """A warehouse in the star or compact layout. Tables are opened lazily on first access.

    ``highest_ids`` holds each table's high-water mark, where known: an upper bound on all assigned
    or referenced ids. It is stored in every snapshot so that ids of deleted rows are never reused.
    """

    spark: SparkSession
    sources: Mapping[str, StoredTable | DataFrame]
    folder: str | None = None
    version: int | None = None
    highest_ids: Mapping[str, int] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def of(cls, snapshot: Snapshot) -> Warehouse:
        highest_ids = snapshot.notes.get(HIGHEST_IDS, {})
        return cls(
            snapshot.spark,
            snapshot.tables,
            snapshot.root,
            snapshot.version,
            highest_ids,
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> Warehouse:
        """Create a star schema warehouse with fourteen empty tables and no assigned ids."""
        tables = {
            table.name: empty_frame(spark, table.columns) for table in STAR_LAYOUT
        }
        highest_ids = {table.name: 0 for table in COMPACT_LAYOUT if table.natural_key}
        return cls(spark, tables, highest_ids=highest_ids)

    def has(self, table: Table) -> bool:
        return table.name in self.sources

    @property
    def is_compact(self) -> bool:
        return self.has(DIM_LABEL)

    @property
    def layout(self) -> tuple[Table, ...]:
        return COMPACT_LAYOUT if self.is_compact else STAR_LAYOUT

    def table(self, table: Table) -> DataFrame:
        """Return any declared table as a DataFrame, regardless of the warehouse layout.

        In the compact layout, label ids match regardless of kind, so each name-only dimension is
        all of dim_label with the columns renamed for that dimension.
        """
        if table in KIND_BY_TABLE and self.is_compact:
            return (
                self.table(DIM_LABEL)
                .select("label_id", "label_name")
                .toDF(*table.columns)
            )
        if table is DIM_LABEL and not self.is_compact:
            return union_all(
                self.members(kind).selectExpr(
                    f"{kind}_id AS label_id",
                    f"'{kind}' AS kind",
                    f"{kind}_name AS label_name",
                )
                for kind in NAME_DIMENSIONS
            )
        if table.name not in self._opened:
            source = self.sources[table.name]
            is_stored = isinstance(source, StoredTable)
            self._opened[table.name] = source.read(self.spark) if is_stored else source
        return self._opened[table.name]

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT)

    def bridge(self, kind: str) -> DataFrame:
        """Return the bridge table that links postings to skills or benefits."""
        return self.table(BRIDGES[kind])

    def members(self, dimension: str) -> DataFrame:
        """Return one of the eleven dimension tables, such as "company" or "skill"."""
        return self.table(DIMENSIONS[dimension])

    def with_tables(self, **tables: DataFrame) -> Warehouse:
        """Return a copy of this warehouse with the named tables replaced."""
        return replace(self, sources={**self.sources, **tables})

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for table in self.layout:
            self.table(table).createOrReplaceTempView(table.name)

    def in_own_layout(self, table: Table, rows: DataFrame) -> dict[str, DataFrame]:
        """Map ``rows`` of ``table`` to this layout's tables. A star schema splits labels by kind."""
        if table is DIM_LABEL and not self.is_compact:
            return split_labels(rows)
        return {table.name: rows}

    def next_snapshot(self, output_dir: str | None) -> Draft:
        """Create a draft as a shallow clone of this warehouse, sharing its data files.

        Auxiliary tables and attachments, such as the quarantine or a model, are carried over.
        For in-place updates, the draft targets the version after the one that was read, so the
        commit fails instead of overwriting concurrent changes (optimistic concurrency control).
        """
        in_place = self.version and output_dir
        in_place = (
            in_place and files.qualify_path(self.spark, output_dir) == self.folder
        )
        draft = Draft(self.spark, output_dir, self.version + 1 if in_place else None)
        draft.notes[HIGHEST_IDS] = dict(self.highest_ids)
        for name, source in self.sources.items():
            draft.keep(name, source)
        if self.version:
            draft.keep_attachments(open_snapshot(self.spark, self.folder, self.version))
        return draft


WarehouseLike = str | Warehouse


def table_path(folder: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory in an unversioned warehouse."""
    return f"{folder}/{table.name}.parquet"


def open_warehouse(
    spark: SparkSession, warehouse: WarehouseLike, version: int | None = None
) -> Warehouse:
    """Open the given or latest snapshot in a directory, falling back to ``<table>.parquet`` paths.

    Every table is read with its declared schema. A ``Warehouse`` instance is returned unchanged.
    """
    if isinstance(warehouse, Warehouse):
        return warehouse
    folder = files.qualify_path(spark, str(warehouse))
    snapshot = open_snapshot(spark, folder, version)
    if snapshot and FACT.name in snapshot.tables:
        return Warehouse.of(snapshot)
    is_star = files.exists(spark, table_path(folder, DIMENSIONS["skill"]))
    layout = STAR_LAYOUT if is_star else COMPACT_LAYOUT
    tables = {
        table.name: StoredTable((table_path(folder, table),), table.ddl)
        for table in layout
    }
    return Warehouse(spark, tables, folder)


def read_requests(
    wh: Warehouse, table: Table, requests: DataFrame | str | None
) -> DataFrame:
    """Read requests from a DataFrame or Parquet path, defaulting to the warehouse directory."""
    if isinstance(requests, DataFrame):
        return conform_to_schema(requests, table.columns)
    if not (requests or wh.folder):
        raise ValueError(
            f"This warehouse has no folder to find {table.name} in; pass requests."
        )
    return wh.spark.read.schema(table.ddl).parquet(
        requests or table_path(wh.folder, table)
    )


def labels_of_kind(labels: DataFrame, kind: str) -> DataFrame:
    """Filter dim_label to exactly this ``kind`` and select that name-only dimension's columns."""
    filtered_df = labels.filter(f"kind = '{kind}'")
    return filtered_df.selectExpr(
        f"label_id AS {kind}_id", f"label_name AS {kind}_name"
    )


def split_labels(labels: DataFrame) -> dict[str, DataFrame]:
    """Split dim_label into the six name-only dimensions, dropping rows of any other kind."""
    return {
        table.name: labels_of_kind(labels, kind)
        for kind, table in NAME_DIMENSIONS.items()
    }
