"""Hashing and ragged array helpers for NumPy code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys with the bijective SplitMix64 finalizer."""
    keys = (keys ^ (keys >> 30)) * _MIX_MULTIPLIERS[0]
    keys = (keys ^ (keys >> 27)) * _MIX_MULTIPLIERS[1]
    return keys ^ (keys >> 31)


def chain(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each pair of keys into one order-sensitive hash."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique ``values`` in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def find_duplicates(values: np.ndarray) -> np.ndarray:
    """Return the distinct ``values`` that occur more than once, in ascending order."""
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    is_duplicate[1:] &= ~is_duplicate[:-1]
    return values[1:][is_duplicate]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists), np.int64
    )


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Build a list column from flat values and list lengths; the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
