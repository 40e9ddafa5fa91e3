"""Apply micro-batches to published tables with exactly-once semantics.

State is stored in Parquet tables rather than Spark's state store, because it never expires and so
grows to the size of the feed. All tables changed by a micro-batch are committed in one snapshot
along with the batch number. If Spark replays a batch after a restart, it is detected by that
number and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators.frames import empty_frame, union_all
from hiremart.operators.joins import lookup
from hiremart.schema import POSTING_FEED
from hiremart.sources.feed import stream_feed
from hiremart.sources.scratch import brief_scratch, resolve_output_folder
from hiremart.sources.snapshots import Draft, Snapshot, open_snapshot

Transform = Callable[[DataFrame], DataFrame]

# Tiered compaction: this many parts in one tier are merged into a single part in the next.
FAN_IN = 4

# Approximate maximum number of ranges used to cover the keys of a micro-batch.
KEY_RANGES = 64

_BATCHES_APPLIED_KEY = "batches_applied"


def _num_parts_to_compact(batch_number: int) -> int:
    """Return how many of a table's most recent parts to compact with this batch's increment."""
    if batch_number == 0 or batch_number % FAN_IN:
        return 0
    return FAN_IN - 1 + _num_parts_to_compact(batch_number // FAN_IN)


def key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a pushdown filter of ranges that cover all integer ``key`` values in ``rows``."""
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    width = 1 if min_key is None else (max_key - min_key) // KEY_RANGES + 1
    ranges = (
        rows.groupBy(F.expr(f"{key} DIV {width}")).agg(F.min(key), F.max(key)).collect()
    )
    return reduce(
        or_, (F.col(key).between(start, end) for _, start, end in ranges), F.lit(False)
    )


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table that appends each micro-batch as an increment, avoiding full rewrites.

    ``increment`` transforms feed rows into one row per key, and ``merge`` reduces multiple
    increments to one row per key. Tiered compaction rewrites each row only a logarithmic number of
    times, and the few remaining parts are merged at read time.
    """

    name: str
    increment: Transform
    merge: Transform

    def add(self, draft: Draft, increment: DataFrame) -> None:
        if num_to_compact := _num_parts_to_compact(draft.notes[_BATCHES_APPLIED_KEY]):
            table = draft.tables[self.name]
            recent_df = table.only(table.parts[-num_to_compact:]).read(draft.spark)
            draft.keep(self.name, table.only(table.parts[:-num_to_compact]))
            increment = self.merge(recent_df.unionByName(increment))
        draft.append(self.name, increment)

    def read(self, snapshot: Snapshot) -> DataFrame:
        rows = snapshot.read(self.name)
        return self.merge(rows) if len(snapshot.tables[self.name].parts) > 1 else rows


@dataclass(frozen=True)
class IncrementalAggregate:
    """An incrementally maintained result of applying ``summarize`` to a state table (``ledger``).

    ``summarize`` returns sums grouped by ``groups``, to which each ``key`` contributes
    independently. For the keys in a micro-batch, the previous contribution is retracted and the new
    one is added; other keys aren't recomputed. Groups whose ``count`` column drops to 0 are
    removed.

    ``reach`` gives a date column of the state table and the maximum number of days between rows
    that affect each other, so a micro-batch can skip state files outside that date range. If it is
    unset, the state table is sorted by its numeric key and only the affected key ranges are read.
    """

    name: str
    ledger: IncrementalTable
    key: str
    groups: Sequence[str]
    summarize: Transform
    count: str
    reach: tuple[str, int] | None = None

    def apply(self, draft: Draft, batch: DataFrame) -> None:
        with brief_scratch(draft.spark) as materialize:
            increment = materialize(self.ledger.increment(batch))
            if self.name not in draft.tables:
                order = () if self.reach else [self.key]
                initial_state = draft.write(self.ledger.name, increment, order=order)
                draft.write(self.name, self.summarize(initial_state))
                return
            history = self._within_reach(draft.read(self.ledger.name), increment)
            keys = increment.select(self.key).distinct()
            old_state = lookup(
                history, keys, self.key, "left_semi", spread_by=history.columns
            )
            totals = self._updated(
                draft.read(self.name), materialize(old_state), increment
            )
            draft.write(self.name, totals)
            self.ledger.add(draft, increment)

    def _within_reach(self, history: DataFrame, increment: DataFrame) -> DataFrame:
        if self.reach is None:
            return history.filter(key_range_filter(increment, self.key))
        date_col, max_days = self.reach
        start, end = increment.agg(
            F.min(date_col) - max_days, F.max(date_col) + max_days
        ).first()
        return history.filter(F.col(date_col).between(F.lit(start), F.lit(end)))

    def _updated(
        self, totals: DataFrame, old_state: DataFrame, increment: DataFrame
    ) -> DataFrame:
        """Apply ``increment`` to ``totals``, given the existing ``old_state`` rows for its keys."""
        old_totals = self.summarize(self.ledger.merge(old_state))
        new_totals = self.summarize(self.ledger.merge(old_state.unionByName(increment)))
        sums = {
            name: sql_type
            for name, sql_type in new_totals.dtypes
            if name not in self.groups
        }
        retractions = old_totals.selectExpr(
            *self.groups, *(f"-{name} AS {name}" for name in sums)
        )
        return (
            union_all([totals, retractions, new_totals])
            .groupBy(*self.groups)
            .agg(
                *(
                    F.sum(name).cast(sql_type).alias(name)
                    for name, sql_type in sums.items()
                )
            )
            .filter(F.col(self.count) > 0)
        )


def run_stream(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None,
    apply_batch: Callable[[Draft, DataFrame], None],
    files_per_batch: int | None = None,
    every: str | None = None,
) -> Snapshot:
    """Update the tables under ``output_dir`` by calling ``apply_batch`` on each new micro-batch.

    The directory also holds the streaming checkpoint, so it must be dedicated to one job and feed.
    """
    root = resolve_output_folder(spark, output_dir)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = Draft.continuing(batch.sparkSession, root)
        batches_applied = draft.notes.get(_BATCHES_APPLIED_KEY, 0)
        if batches_applied == batch_id + 1 and draft.tables:
            return
        if batches_applied != max(batch_id, 0):
            raise RuntimeError(
                f"The stream's progress under {root} doesn't match its tables."
            )
        draft.notes[_BATCHES_APPLIED_KEY] = batch_id + 1
        apply_batch(draft, batch)
        draft.commit()

    # Each micro-batch reads existing state, so a backlog is cheapest to process in a single batch.
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    trigger = {"processingTime": every} if every else {"availableNow": True}
    (
        stream_feed(spark, feed_dir, **options)
        .writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{root}/_progress")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    if (snapshot := open_snapshot(spark, root)) is None:
        # No files have arrived yet, so publish empty tables for readers.
        commit_batch(empty_frame(spark, POSTING_FEED.columns), -1)
    return snapshot or open_snapshot(spark, root)
