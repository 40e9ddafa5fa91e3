"""Tokenization and 64-bit word hashing over Arrow bytes, without a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremart.llm.arrays import chain, mix64, lengths_to_offsets, ranges

# Two lookup tables of the bytes allowed in a word. All non-ASCII bytes count as letters.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Texts are processed in chunks of about this size, so that their arrays fit in the CPU cache.
CHUNK_BYTES = 2**18

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def fold_case(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [split_words(texts[chunk]).counts for chunk in iter_chunk_slices(texts)]
            )
        )

    return count(text)


def hash_spans(
    data: bytes, start: np.ndarray, end: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each span of ``data``, which must have eight bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    length = end - start
    hashes = mix64(
        (uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(length, 8)]) ^ seed
    ) + length.view(np.uint64)
    long_idx = np.flatnonzero(length > 8)
    n_extra_blocks = (length[long_idx] - 1) // 8
    offsets = 8 * ranges(1, n_extra_blocks)
    block_sizes = np.minimum(np.repeat(length[long_idx], n_extra_blocks) - offsets, 8)
    blocks = (
        uint64_view[np.repeat(start[long_idx], n_extra_blocks) + offsets]
        & _LOW_BYTE_MASKS[block_sizes]
    )
    block_hashes = chain(mix64(blocks ^ seed), offsets.view(np.uint64))
    hashes[long_idx] += np.add.reduceat(
        block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
    )
    return mix64(hashes)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as offsets into one buffer.

    ``data`` holds the texts with a space around each; text i begins at ``text_start[i]``. Word j
    is ``data[start[j]:end[j]]``, and text i has the words from ``first[i]`` up to ``first[i + 1]``.
    """

    data: bytes
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def keys(self, seed: int = 0) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end, seed)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word sliding window, and the count per text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.first[:-1], window_counts), window_counts


def split_words(
    texts: pa.Array, word_chars: bytes = NON_SPACE, fold: bool = False
) -> TokenizedTexts:
    """Tokenize ``texts``, lowercasing A-Z if ``fold`` is set. A null text has no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8])
    is_word_char = np.frombuffer(data.translate(word_chars), np.bool_)
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
    start = boundaries[0::2] + 1
    end = boundaries[1::2] + 1
    text_start = 1 + lengths_to_offsets([len(text) + 1 for text in encoded])
    first_word_idx = np.searchsorted(start, text_start)
    return TokenizedTexts(
        data.lower() if fold else data, text_start, start, end, first_word_idx
    )


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable = chain
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of about ``chunk_bytes``, never splitting a text."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), np.int64) + 8
    chunk_ids = lengths_to_offsets(sizes)[:-1] // chunk_bytes
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        yield slice(int(start), int(stop))


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks by applying ``iter_chunk_slices`` to their ``text`` column."""
    for batch in batches:
        yield from (batch[chunk] for chunk in iter_chunk_slices(batch["text"]))
