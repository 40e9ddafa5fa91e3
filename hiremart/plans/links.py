"""Join postings to their skills and benefits; ``kind`` is "skill" or "benefit" throughout.

A bridge join fans out, repeating a posting's full measures on each link. The two bridges are
therefore never joined to each other, and posting-level measures are never computed from link rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremart.functions.measures import POSTINGS, Measure
from hiremart.functions.periods import (
    last_complete_period,
    truncate_to_period,
    shift_period,
)
from hiremart.operators.joins import (
    is_broadcastable,
    lookup,
    materialize_for_size_estimate,
    push_down_id_filter,
)
from hiremart.operators.partitions import estimate_partitions, read_split_by_row_count
from hiremart.plans.star import (
    DateLike,
    last_complete_periods,
    latest_posting_date,
    roll_up,
    star_join,
)
from hiremart.schema import BRIDGES, FACT, LINK_KINDS, Table
from hiremart.sources.snapshots import StoredTable
from hiremart.sources.warehouse import Warehouse

# Source name under which a warehouse view may hold monthly ``skill_counts`` for reports to reuse.
SKILL_MONTHS = "skill_months"


def join_by_posting(
    postings: DataFrame, other: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join on fact_job_id. Both sides grow with the data, so neither is broadcast."""
    return postings.join(other.hint("merge"), "fact_job_id", how)


def _posting_partitions(wh: Warehouse, kind: str, copies: float = 1) -> int | None:
    """Return the partition count for a bridge, or None if it is small enough to leave to Spark."""
    if buckets := getattr(wh.sources[BRIDGES[kind].name], "buckets", None):
        return buckets.number
    return (
        None
        if is_broadcastable(wh.bridge(kind))
        else estimate_partitions(wh.bridge(kind), copies)
    )


def _repartition_by_posting(df: DataFrame, num_partitions: int | None) -> DataFrame:
    if num_partitions is None:
        return df.repartition("fact_job_id")
    return df.repartition(num_partitions, "fact_job_id")


def colocate_links_by_posting(
    wh: Warehouse, kind: str, links: DataFrame, copies: float = 1
) -> DataFrame:
    """Repartition ``links`` by posting, scaling the partition count with the size of the bridge.

    Partitions are sized for ``copies`` rows per link. A bucketed bridge keeps its bucketing.
    """
    return _repartition_by_posting(links, _posting_partitions(wh, kind, copies))


def named_links(
    wh: Warehouse, kind: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Inner join links to their labels to add ``<kind>_name``, optionally filtered to ``names``."""
    links = wh.bridge(kind)
    labels = wh.members(kind)
    label_id = f"{kind}_id"
    if names is not None:
        labels = materialize_for_size_estimate(
            labels.filter(F.col(f"{kind}_name").isin(list(names)))
        )
        links = push_down_id_filter(links, labels, label_id)
    return lookup(links, labels, label_id, spread_by=["fact_job_id"])


def _scan_for_shuffle(wh: Warehouse, table: Table) -> DataFrame:
    """Read ``table``, scaling the number of scan tasks with its row count unless it is bucketed."""
    source = wh.sources[table.name]
    if isinstance(source, StoredTable) and not source.buckets:
        return read_split_by_row_count(wh.spark, source.read)
    return wh.table(table)


def _deduplicate_by_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys`` using a sort that a sort-merge join can reuse."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def deduplicate_links_by_name(wh: Warehouse, kind: str) -> DataFrame:
    """Return one row per posting and ``<kind>_name``, even if several links resolve to that name.

    Each side is deduplicated as it streams into the join, so a task holds only the join's two
    sorts and needs no hash table of previously seen links.
    """
    links = _scan_for_shuffle(wh, BRIDGES[kind])
    labels = wh.members(kind)
    label_id = f"{kind}_id"
    num_partitions = _posting_partitions(wh, kind)
    if is_broadcastable(labels):
        # Shuffle only the ids, then add the names with a broadcast join.
        labeled_links = _repartition_by_posting(links, num_partitions).join(
            F.broadcast(labels), label_id
        )
    else:
        labeled_links = lookup(
            links,
            labels,
            label_id,
            spread_by=["fact_job_id"],
            partitions=num_partitions,
        )
        labeled_links = _repartition_by_posting(labeled_links, num_partitions)
    postings = _deduplicate_by_sort(
        _repartition_by_posting(_scan_for_shuffle(wh, FACT), num_partitions),
        "fact_job_id",
    )
    return join_by_posting(
        postings,
        _deduplicate_by_sort(
            labeled_links.drop(label_id), "fact_job_id", f"{kind}_name"
        ),
    )


def summarize_links(
    wh: Warehouse,
    kind: str,
    postings: DataFrame | None = None,
    group_cols: Sequence[str] = (),
    measures: Sequence[Measure] = (POSTINGS,),
) -> DataFrame:
    """Aggregate ``measures`` by ``<kind>_name`` and the ``group_cols`` of ``postings``.

    Without ``postings``, all links are included and the fact table isn't read. Links are
    pre-aggregated by label id before names are joined, so a popular label can't skew the join.
    """
    label_id = f"{kind}_id"
    links = (
        wh.bridge(kind)
        if postings is None
        else join_by_posting(postings, wh.bridge(kind))
    )
    subtotals = links.groupBy(label_id, *group_cols).agg(
        *(measure.of_rows() for measure in measures)
    )
    return roll_up(
        subtotals.join(wh.members(kind), label_id),
        [*group_cols, f"{kind}_name"],
        measures,
    )


def _roll_up_skill_months(wh: Warehouse, grain: str) -> DataFrame:
    period = F.expr(f"{truncate_to_period('period', grain)} AS period")
    return roll_up(wh.sources[SKILL_MONTHS], ["skill_name", period], [POSTINGS])


def skill_counts(wh: Warehouse, grain: str) -> DataFrame:
    """Count ``postings`` per skill_name and ``period``."""
    if SKILL_MONTHS in wh.sources:
        return _roll_up_skill_months(wh, grain)
    postings = star_join(wh, [f"{grain}_start"]).withColumnRenamed(
        f"{grain}_start", "period"
    )
    counts = summarize_links(wh, "skill", postings, ["period"])
    return counts.select("skill_name", "period", "postings")


def recent_skill_counts(
    wh: Warehouse, num_periods: int, grain: str, as_of: DateLike | None
) -> DataFrame:
    """Return ``skill_counts`` for the ``last_complete_periods``, with a ``last_period`` column."""
    if SKILL_MONTHS not in wh.sources:
        postings = last_complete_periods(wh, num_periods, grain, as_of)
        return summarize_links(wh, "skill", postings, ["period", "last_period"])
    last_period = last_complete_period(
        F.lit(as_of or latest_posting_date(wh)).cast("date"), grain
    )
    is_recent = F.col("period").between(
        shift_period(last_period, grain, 1 - num_periods), last_period
    )
    return (
        _roll_up_skill_months(wh, grain)
        .filter(is_recent)
        .withColumn("last_period", last_period)
    )


def with_name_list(
    wh: Warehouse, postings: DataFrame, kind: str, distinct: bool = True
) -> DataFrame:
    """Add ``skills`` or ``benefits``: each posting's sorted label names, empty if it has none."""
    column = f"{kind}s"
    collect_fn = F.collect_set if distinct else F.collect_list
    names = F.sort_array(collect_fn(f"{kind}_name")).alias(column)
    names_by_posting = named_links(wh, kind).groupBy("fact_job_id").agg(names)
    return join_by_posting(postings, names_by_posting, "left").withColumn(
        column, F.coalesce(column, F.array())
    )


def with_bridge_row_counts(
    wh: Warehouse, postings: DataFrame, *kinds: str
) -> DataFrame:
    """Add ``<kind>_links``: each posting's bridge row count, including rows with no label."""
    for kind in kinds:
        column = f"{kind}_links"
        counts = wh.bridge(kind).groupBy("fact_job_id").agg(F.count("*").alias(column))
        postings = join_by_posting(postings, counts, "left")
        postings = postings.withColumn(column, F.coalesce(column, F.lit(0)))
    return postings


def with_link_ids(wh: Warehouse, postings: DataFrame) -> DataFrame:
    """Add ``skill_ids`` and ``benefit_ids``, sorted ascending and empty if there are no links."""
    for kind in LINK_KINDS:
        column = f"{kind}_ids"
        ids = F.sort_array(F.collect_list(f"{kind}_id")).alias(column)
        ids_by_posting = wh.bridge(kind).groupBy("fact_job_id").agg(ids)
        postings = join_by_posting(postings, ids_by_posting, "left")
        postings = postings.withColumn(column, F.coalesce(column, F.array()))
    return postings
