"""The load pipeline, from incoming feed rows to a published snapshot.

1. **Stage.** Reject invalid rows and write each posting's current version to scratch storage.
2. **Resolve.** Look up or assign surrogate keys for postings and their dimension members.
3. **Write.** Write the dimension, fact and bridge tables, then publish them atomically.

Tables are processed concurrently within each step. Only the first step shuffles full feed rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.load.facts import build_fact_rows, build_bridge_rows
from hiremart.load.keys import highest_ids, get_known_keys
from hiremart.load.members import (
    select_new_members,
    overwrite_member_attributes,
    resolve_member_ids,
    extract_members,
)
from hiremart.operators.frames import union_all
from hiremart.operators.joins import is_broadcastable, materialize_for_size_estimate
from hiremart.operators.numbering import number_rows
from hiremart.plans.feed import (
    validate_and_deduplicate,
    split_valid_and_rejected,
    with_link_counts,
)
from hiremart.schema import (
    BRIDGES,
    ATTRIBUTE_DIMENSIONS,
    DIM_COMPANY,
    DIM_LABEL,
    DIM_LOCATION,
    FACT,
    LABEL_KINDS,
    MEMBER_TABLES,
    RESERVED_KEYS,
    Table,
)
from hiremart.session import run_concurrently
from hiremart.sources.scratch import materialize
from hiremart.sources.snapshots import Draft
from hiremart.sources.warehouse import HIGHEST_IDS, Warehouse, labels_of_kind

CONFLICT_POLICIES = ("skip", "replace", "error")


class PostingConflictError(ValueError):
    """Raised when a feed contains an already stored posting and ``on_conflict`` is "error"."""


@dataclass(frozen=True)
class LoadResult:
    """The published warehouse, plus each ``delivered`` posting's fact_job_id and ``was_stored``."""

    warehouse: Warehouse
    delivered: DataFrame


def load_feed(
    wh: Warehouse, feed: DataFrame, output_dir: str | None, on_conflict: str = "skip"
) -> LoadResult:
    """Load the current version of each posting in ``feed`` into ``wh`` and publish a snapshot.

    ``on_conflict`` controls what happens when a source_job_id already exists. "skip" leaves the
    stored posting unchanged and inserts only new rows. "replace" keeps its id, overwrites its
    values and links, and updates company and location attributes from the feed. "error" raises
    ``PostingConflictError``.

    Invalid rows go to the snapshot's rejected_rows table. Publishing is atomic and ids are
    deterministic, so an interrupted load is safe to rerun.
    """
    draft = wh.next_snapshot(output_dir)
    delivered = load_into(draft, wh, feed, on_conflict)
    return LoadResult(Warehouse.of(draft.commit()), delivered)


def load_into(
    draft: Draft, wh: Warehouse, feed: DataFrame, on_conflict: str = "skip"
) -> DataFrame:
    """Load ``feed`` into a new ``draft`` of ``wh`` like ``load_feed``, but without committing.

    Returns the DataFrame for ``LoadResult.delivered``.
    """
    if on_conflict not in CONFLICT_POLICIES:
        raise ValueError(
            f"on_conflict must be one of {CONFLICT_POLICIES}, not {on_conflict!r}"
        )
    (staged, rejected), max_ids = run_concurrently(
        wh.spark,
        [
            lambda: _stage_feed(wh, feed),
            lambda: highest_ids(wh, [*MEMBER_TABLES, FACT]),
        ],
    )
    if on_conflict == "error" and (conflict := staged.filter("was_stored").first()):
        raise PostingConflictError(
            f"source_job_id {conflict.source_job_id} is already stored."
        )

    replace = on_conflict == "replace"
    incoming = staged if replace else staged.filter("NOT was_stored")
    _, is_empty, keys, *members = run_concurrently(
        wh.spark,
        [
            partial(draft.write, "rejected_rows", rejected),
            incoming.isEmpty,
            partial(_resolve_posting_ids, staged, max_ids[FACT.name]),
            *(
                partial(_resolve_members, wh, t, incoming, max_ids[t.name])
                for t in MEMBER_TABLES
            ),
        ],
    )

    draft.notes[HIGHEST_IDS] = max_ids
    if not is_empty:
        _write_tables(
            wh,
            draft,
            incoming,
            {FACT: keys, **dict(zip(MEMBER_TABLES, members))},
            replace,
        )
    return keys.drop("source_job_id")


def _stage_feed(wh: Warehouse, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return current versions (with ``known_id`` and ``was_stored``) and the rejected rows."""
    known_keys = get_known_keys(wh, feed).selectExpr(
        "source_job_id AS row_key", "fact_job_id AS known_id", "was_stored"
    )
    # Join on both partitioning columns to avoid a second shuffle of the feed rows.
    known_keys = known_keys.withColumn("is_valid", F.col("known_id").isNotNull()).hint(
        "merge"
    )
    df = with_link_counts(validate_and_deduplicate(feed)).join(
        known_keys, ["row_key", "is_valid"], "left"
    )
    staged, rejected = split_valid_and_rejected(
        materialize(df.fillna(False, "was_stored"))
    )
    return staged.withColumn("posting_year", F.year("posting_date")), rejected


def _resolve_posting_ids(staged: DataFrame, after: int) -> DataFrame:
    """Resolve each posting's fact_job_id; new ids follow ``after`` in source_job_id order."""
    keys = staged.select("source_job_id", "known_id", "was_stored")
    numbered = number_rows(keys, ["known_id", "source_job_id"], "new_id", after)
    id_expr = "coalesce(known_id, new_id) AS fact_job_id"
    return numbered.selectExpr("source_job_id", id_expr, "was_stored")


def _resolve_members(
    wh: Warehouse, table: Table, postings: DataFrame, after: int
) -> DataFrame:
    return resolve_member_ids(
        table, extract_members(postings, table), wh.table(table), after
    )


def _write_tables(
    wh: Warehouse,
    draft: Draft,
    postings: DataFrame,
    resolved: Mapping[Table, DataFrame],
    replace: bool,
) -> None:
    """Write fact, bridge and dimension rows for ``postings`` to ``draft`` with the resolved ids."""
    members = {name: resolved[table] for name, table in ATTRIBUTE_DIMENSIONS.items()}
    members |= {
        kind: materialize_for_size_estimate(labels_of_kind(resolved[DIM_LABEL], kind))
        for kind in LABEL_KINDS
    }
    keys = resolved[FACT].select("source_job_id", "fact_job_id")
    replaced_ids = (
        materialize_for_size_estimate(
            resolved[FACT].filter("was_stored").select("fact_job_id")
        )
        if replace
        else None
    )

    def write_table(table: Table, df: DataFrame) -> None:
        df = df.join(keys, "source_job_id").select(*wh.table(table).columns)
        if replace:
            draft.replace(table.name, replaced_ids, df)
        else:
            draft.append(table.name, df)

    run_concurrently(
        wh.spark,
        [
            lambda: write_table(FACT, build_fact_rows(postings, members)),
            lambda: write_table(
                BRIDGES["skill"], build_bridge_rows(postings, "skill", members["skill"])
            ),
            lambda: write_table(
                BRIDGES["benefit"],
                build_bridge_rows(postings, "benefit", members["benefit"]),
            ),
            *(
                partial(_write_dimension, wh, draft, t, resolved[t], replace)
                for t in MEMBER_TABLES
            ),
            partial(_record_highest_ids, draft, resolved),
        ],
    )
    if wh.has(RESERVED_KEYS):
        draft.replace(RESERVED_KEYS.name, keys.select("fact_job_id"))


def _write_dimension(
    wh: Warehouse, draft: Draft, table: Table, resolved: DataFrame, replace: bool
) -> None:
    """Merge the ``resolved`` members into one dimension table of ``draft``."""
    stored = wh.table(table)
    new_members = select_new_members(table, resolved)
    if replace and table in (DIM_COMPANY, DIM_LOCATION):
        updated = overwrite_member_attributes(table, resolved, stored).drop(
            "is_changed"
        )
        write, df = draft.rewrite, updated.unionByName(new_members)
    elif is_broadcastable(stored):
        # Rewriting a small dimension is cheap and avoids adding a small file on every load.
        write, df = draft.rewrite, stored.unionByName(new_members)
    else:
        write, df = draft.append, new_members
    tables = wh.in_own_layout(table, df)
    run_concurrently(
        wh.spark, [partial(write, name, table_df) for name, table_df in tables.items()]
    )


def _record_highest_ids(draft: Draft, resolved: Mapping[Table, DataFrame]) -> None:
    ids = union_all(df.selectExpr(f"{t.id} AS {t.name}") for t, df in resolved.items())
    prev_max_ids = draft.notes[HIGHEST_IDS]
    max_id_exprs = [
        f"greatest(max({name}), {prev_max_ids[name]}L) AS {name}"
        for name in prev_max_ids
    ]
    draft.notes[HIGHEST_IDS] = ids.selectExpr(*max_id_exprs).first().asDict()
