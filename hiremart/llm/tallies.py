"""Sum counters by key across corpus blocks and return to each block the totals for its keys.

This is a group-by followed by a join back, with the rows shuffled between each block and shard
packed into one. Replies can then omit the keys, and a counter takes about one byte rather than
thirty for a row. Each block emits a key only once, so even the most frequent word is not a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from hiremart.llm.arrays import lengths_to_offsets

COUNTER_SCHEMA = "block bigint, shard bigint, keys binary, counters array<binary>"
REPLY_SCHEMA = "block bigint, shard bigint, sums array<binary>, leads binary"


def pack_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle non-negative integers and compress them with Zstandard."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return sum(
        plane.astype(np.int64) << 8 * byte_idx for byte_idx, plane in enumerate(planes)
    )


def _argsort_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` by shard, and each shard's offset into them."""
    shard = (keys % n_shards).astype(np.min_scalar_type(n_shards))
    return np.argsort(shard, kind="stable"), lengths_to_offsets(np.bincount(shard))


def partition_counters(
    block: int, keys: np.ndarray, counters: Sequence[np.ndarray], n_shards: int
) -> pa.Table:
    """Shard a block's distinct ``keys`` and their ``counters`` into ``COUNTER_SCHEMA`` rows."""
    order, offsets = _argsort_by_shard(keys, n_shards)
    shards = np.flatnonzero(np.diff(offsets))
    parts = [order[offsets[shard] : offsets[shard + 1]] for shard in shards]
    return pa.table(
        {
            "block": np.full(len(shards), block),
            "shard": shards,
            "keys": [keys[part].tobytes() for part in parts],
            "counters": [
                [pack_ints(counter[part]) for counter in counters] for part in parts
            ],
        }
    )


def _sum_shard(posted: pa.Table) -> pa.Table:
    posted = posted.sort_by("block")
    keys = [np.frombuffer(packed.as_buffer(), np.uint64) for packed in posted["keys"]]
    block_offsets = lengths_to_offsets([len(block_keys) for block_keys in keys])[1:-1]
    # IDs are assigned in order of appearance, so the running max rises exactly at each new key.
    key_ids, _ = pd.factorize(np.concatenate(keys))
    is_owner = np.diff(np.maximum.accumulate(key_ids), prepend=-1)
    sums = []
    for counter in zip(*posted["counters"].to_pylist()):
        totals = np.bincount(
            key_ids, np.concatenate([unpack_ints(packed) for packed in counter])
        )
        sums.append(
            [pack_ints(part) for part in np.split(totals[key_ids], block_offsets)]
        )
    replies = posted.select(["block", "shard"]).append_column(
        "sums", [list(zip(*sums))]
    )
    return replies.append_column(
        "leads", [[pack_ints(part) for part in np.split(is_owner, block_offsets)]]
    )


def aggregate_counters(posted: DataFrame) -> DataFrame:
    """Sum the counters from all blocks by key and return ``REPLY_SCHEMA`` rows."""
    return posted.groupBy("shard").applyInArrow(_sum_shard, REPLY_SCHEMA)


def unpack_replies(replies: pa.Table, keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return one row of totals per counter, aligned with a block's ``keys``, plus ownership flags.

    The last row (``leads``) is 1 where this block owns the key. Exactly one block owns each key.
    """
    replies = replies.sort_by("shard")
    columns = [*zip(*replies["sums"].to_pylist()), replies["leads"].to_pylist()]
    order = _argsort_by_shard(keys, n_shards)[0]
    unpacked = np.empty((len(columns), len(keys)), np.int64)
    for row, column in zip(unpacked, columns):
        row[order] = np.concatenate([unpack_ints(packed) for packed in column])
    return unpacked
