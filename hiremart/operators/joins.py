"""Join helpers with size-checked broadcasts and salting for skewed keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.sources.scratch import materialize

# Hot keys are detected from a sample. The sample only affects how rows are partitioned, never the
# join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 5

# Maximum number of ids to push down to a scan as an IN filter.
MAX_PUSHED_IDS = 1000

# Number of 64-bit words in the key bitmap, which caps its size at 4 MB.
SIEVE_WORDS = 2**18


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether ``rows`` fits the session's ``spark.sql.autoBroadcastJoinThreshold``.

    The size is Spark's estimate from the files behind ``rows``; an unknown size is not small.
    """
    limit = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= limit
    )


def order_large_first(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Order ``tables`` with broadcastable ones last, for joins that widen the rows."""
    return dict(sorted(tables.items(), key=lambda entry: is_broadcastable(entry[1])))


def order_small_first(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Order ``tables`` with broadcastable ones first, for joins that filter or narrow the rows."""
    return dict(
        sorted(tables.items(), key=lambda entry: not is_broadcastable(entry[1]))
    )


def materialize_for_size_estimate(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if needed, so that ``is_broadcastable`` sees an accurate size.

    Spark estimates a filtered table at its unfiltered size. Unless that is already broadcastable,
    the rows are materialized, so that a few members of a huge dimension can still be broadcast.
    """
    return rows if is_broadcastable(rows) else materialize(rows)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` if those can be broadcast; otherwise return ``rows`` as is.

    Use before a join to keep a small increment from shuffling an entire stored table.
    """
    return (
        rows.join(F.broadcast(keys), keys.columns, "left_semi")
        if is_broadcastable(keys)
        else rows
    )


def push_down_id_filter(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Push the ids of ``members`` down to the scan if there are few. The caller must still join.

    Parquet statistics and bloom filters only apply to ids that are literals in the query.
    """
    ids = [row[key] for row in members.select(key).take(MAX_PUSHED_IDS + 1)]
    return rows.filter(F.col(key).isin(ids)) if len(ids) <= MAX_PUSHED_IDS else rows


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into possible matches of ``keys`` and definite misses.

    Uses a fixed-size bitmap with one bit set per key (a single-hash Bloom filter). The false
    positive rate grows with the number of keys, so an exact join must follow.
    """
    _check_key_types(rows, keys, keys.columns)
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {SIEVE_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_hit = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_hit).drop("_word", "_bits"), joined.filter(~is_hit).drop(
        "_word", "_bits"
    )


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample ``rows`` for hot key detection."""
    return rows.sample(SAMPLE_FRACTION, seed=0)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt_counts(
    sample: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> Column | None:
    """Return an expression for the number of salts per key, or None if no key is hot.

    A key is hot if it has more rows than half an average shuffle partition, so there are at most
    twice as many hot keys as partitions. Each is split into a power-of-two number of salt buckets,
    none larger than a quarter of a partition.
    """
    key_hash = F.xxhash64(*keys)
    partitions = partitions or shuffle_partitions(sample.sparkSession)
    counts = sample.select(key_hash.alias("key_hash")).rollup("key_hash").count()
    top_counts = dict(counts.orderBy(F.desc("count")).take(2 * partitions + 1))
    avg_partition_rows = top_counts.pop(None, 0) / partitions
    keys_by_salts = defaultdict(list)
    for key, count in top_counts.items():
        if count >= max(avg_partition_rows / 2, MIN_SAMPLED_ROWS):
            n_buckets = 2 ** math.ceil(math.log2(4 * count / avg_partition_rows))
            keys_by_salts[min(n_buckets, partitions)].append(key)
    cases = [
        F.when(key_hash.isin(hot_keys), n) for n, hot_keys in keys_by_salts.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def _repartition_with_offset(
    rows: DataFrame, keys: Sequence[str], salt: Column, partitions: int
) -> DataFrame:
    """Repartition ``rows`` by key hash offset by ``salt``, adding the partition id as ``_shard``."""
    partition_id = (F.pmod(F.hash(*keys), partitions) + F.col("_shard")) % partitions
    salted = rows.withColumn("_shard", salt).withColumn("_shard", partition_id)
    return salted.repartitionById(partitions, "_shard")


def _repartition_salted(
    rows: DataFrame,
    keys: Sequence[str],
    salts: Column,
    spread_by: Sequence[str],
    partitions: int,
) -> DataFrame:
    """Repartition by salted key. The salt hashes ``spread_by``, so task retries reproduce it."""
    return _repartition_with_offset(
        rows, keys, F.pmod(F.hash(*spread_by), salts), partitions
    )


def _replicate_for_salts(
    table: DataFrame, keys: Sequence[str], salts: Column, partitions: int
) -> DataFrame:
    """Replicate each row to every partition that ``_repartition_salted`` uses for its key."""
    return _repartition_with_offset(
        table, keys, F.explode(F.sequence(F.lit(0), salts - 1)), partitions
    )


def _check_key_types(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> None:
    """Reject mismatched or collated join key types, as salting needs equal keys to hash alike."""
    left, right = ([dict(side.dtypes)[key] for key in keys] for side in (rows, table))
    if left != right or any("collate" in sql_type for sql_type in left):
        raise TypeError(
            f"The keys {keys} need the same plain types, not {left} and {right}."
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
    sample: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on keys that may be heavily skewed in ``rows``.

    ``table`` is broadcast if it is small enough. Otherwise each hot key is salted across
    partitions in proportion to its row count, and the matching ``table`` rows are replicated.
    ``sample_from`` is a materialized DataFrame with the same keys to sample for hot keys, so that
    ``rows`` is computed only once. If no such table exists, pass ``sample``: the equivalent of
    ``rows`` computed from a ``sample_for_skew`` input. ``how`` is inner, left, left_semi or
    left_anti. ``partitions`` is the shuffle partition count and defaults to the session's.
    """
    keys = [on] if isinstance(on, str) else list(on)
    _check_key_types(rows, table, keys)
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), keys, how)
    if sample is None:
        sample = sample_for_skew(
            (rows if sample_from is None else sample_from).select(*keys)
        )
    if partitions is None:
        salts, unsalted = salt_counts(sample, keys), rows
        partitions = shuffle_partitions(rows.sparkSession)
    else:
        salts = salt_counts(sample, keys, partitions)
        unsalted = rows.repartition(partitions, *keys)
    if salts is None:
        return unsalted.join(table, keys, how)
    rows = _repartition_salted(rows, keys, salts, spread_by, partitions)
    salted_keys = [*keys, "_shard"]
    if how in ("inner", "left"):
        replicated = _replicate_for_salts(table, keys, salts, partitions)
        return rows.join(replicated, salted_keys, how).drop("_shard")
    # Catalyst would push a semi or anti join below the salting, so emulate it with a left join.
    match_flags = _replicate_for_salts(
        table.selectExpr(*keys, "true AS _found").distinct(), keys, salts, partitions
    )
    predicate = "_found" if how == "left_semi" else "_found IS NULL"
    return (
        rows.join(match_flags, salted_keys, "left")
        .filter(predicate)
        .drop("_shard", "_found")
    )
