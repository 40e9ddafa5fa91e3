"""First-come, first-served conflict resolution: a claimant acquires all of its keys or none.

Each claimant's verdict depends on earlier claimants, so the rule is inherently sequential. Here
the claims are range-partitioned and the partitions are scanned in parallel. A claimant stays OPEN
if its verdict depends on an earlier partition, and the next pass processes only open claimants.
Every pass resolves at least its entire first partition, and no claimant or key has to fit in one
task. Partitions have a fixed size, so a larger cluster doesn't need more passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.operators.frames import union_all
from hiremart.operators.joins import lookup
from hiremart.sources.scratch import materialize

# Verdicts, ordered so that a claimant's verdict is the maximum over its claims.
SERVED, OPEN, REFUSED = 0, 1, 2

# Target number of claims per range partition, which bounds each task's memory use.
RANGE_CLAIMS = 1_000_000


def _find_conflicts(claims: DataFrame) -> DataFrame:
    """Return one ``key`` and the ``first`` claimant for each distinct set of competing claimants.

    Two deliveries that share a million postings therefore produce a single conflict. Each set is
    identified by the XOR of its members' 128-bit hashes.
    """
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "claimant")) for seed in (0, 1))
    )
    key_stats = claims.groupBy("key").agg(
        F.min("claimant").alias("first"),
        F.count("*").alias("n"),
        fingerprint.alias("members"),
    )
    conflict_groups = key_stats.filter("n > 1").groupBy("first", "members")
    return conflict_groups.agg(F.min("key").alias("key")).drop("members")


def _verdicts(claims: DataFrame) -> DataFrame:
    """Run one pass and return a verdict per claimant. Claims need their key's ``first`` claimant."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        key_state: dict[int, int] = {}  # key -> verdict for its next claimant
        verdicts: dict[int, int] = {}
        # A partition's first claimant may have more claims in the previous partition.
        has_all_claims = TaskContext.get().partitionId() == 0
        for claimant, claimant_rows in groupby(rows, itemgetter(0)):
            claim_verdicts = {
                key: key_state.setdefault(
                    key, SERVED if first_claimant == claimant else OPEN
                )
                for _, key, first_claimant in claimant_rows
            }
            verdict = verdicts[claimant] = max(claim_verdicts.values())
            if verdict != REFUSED:
                keys_acquired = verdict == SERVED and has_all_claims
                key_state.update(
                    dict.fromkeys(claim_verdicts, REFUSED if keys_acquired else OPEN)
                )
            has_all_claims = True
        if verdicts:
            yield pa.record_batch(
                {"claimant": list(verdicts), "verdict": list(verdicts.values())}
            )

    return (
        claims.select("claimant", "key", "first")
        .repartitionByRange(claims.count() // RANGE_CLAIMS + 1, "claimant", "key")
        .sortWithinPartitions("claimant")
        .mapInArrow(resolve_partition, "claimant bigint, verdict bigint")
        .groupBy("claimant")
        .agg(F.max("verdict").alias("verdict"))
    )


def find_rejected_claimants(claims: DataFrame) -> DataFrame:
    """Return the claimants that need an already acquired key when processed in ascending order.

    ``claims`` has distinct rows of two bigint columns, ``claimant`` and ``key``. A rejected
    claimant acquires no keys, so it doesn't block later claimants.
    """
    rejected = []
    while True:
        claims = materialize(
            lookup(claims, _find_conflicts(claims), "key", spread_by=["claimant"])
        )
        verdicts = materialize(_verdicts(claims))
        rejected.append(verdicts.filter(f"verdict = {REFUSED}").select("claimant"))
        if verdicts.filter(f"verdict = {OPEN}").isEmpty():
            return union_all(rejected)

        with_verdicts = lookup(claims, verdicts, "claimant", spread_by=["key"])
        acquired_keys = materialize(
            with_verdicts.filter(f"verdict = {SERVED}").select("key")
        )
        pending = with_verdicts.filter(f"verdict = {OPEN}").select("claimant", "key")
        blocked = lookup(
            pending, acquired_keys, "key", "left_semi", spread_by=["claimant"]
        )
        rejected.append(materialize(blocked.select("claimant").distinct()))
        claims = lookup(
            pending, rejected[-1], "claimant", "left_anti", spread_by=["key"]
        )
