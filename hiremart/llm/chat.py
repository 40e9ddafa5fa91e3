"""Encode conversations as token ids with a loss mask, and decode them again.

Each text is tokenized separately, and the template's markers are inserted between texts as special
token ids that no text can produce. Tokens therefore never span two turns, and the mask is derived
from prefix sums of the segment lengths. Markers that occur inside a text are also escaped, so the
decoded string is as unambiguous as the ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hiremart.llm.arrays import (
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    list_parent_indices,
)
from hiremart.llm.documents import text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in word length, so very long runs are encoded in chunks.
_LONG_RUN_PATTERN = re.compile(r"(\S{4096}|\s{4096})")

MAX_TURNS = 256
# Sequences are batched until their combined text reaches this many characters.
BUNDLE_CHARS = 2**18

_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_PART_TYPE = pa.struct({"section": pa.int64(), "piece": pa.int64()})
_FORMATTED_FIELDS = {
    "n_turns": pa.int64(),
    "input_ids": pa.list_(pa.int32()),
    "loss_mask": pa.list_(pa.bool_()),
    "text": pa.string(),
}
_DECODED_FIELDS = {
    "turns": pa.list_(_TURN_TYPE),
    "loss_text": pa.string(),
    "n_chars": pa.int64(),
}

Batches = Iterator[pa.RecordBatch]
Turn = tuple[str, str]


@dataclass(frozen=True)
class Template:
    """Chat template defining the start marker and each role's opening and closing markers.

    Unlisted roles are encoded by name: ``other`` holds the markers before the name, between the
    name and the text, and after the text. Loss is computed on turns of the ``trained`` role.
    """

    start: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    trained: str = "assistant"

    def __post_init__(self) -> None:
        reserved_chars = {marker[:1] for marker in self.markers} | {"\\"}
        is_valid = all(
            len(m) > 1 and m[0] != "\\" and reserved_chars.isdisjoint(m[1:])
            for m in self.markers
        )
        if not is_valid or len(set(self.markers)) < len(self.markers):
            raise ValueError(
                "Markers must differ, and hold no backslash or start of a marker."
            )

    @property
    def markers(self) -> list[str]:
        """All markers in token id order. Their ids come after the vocabulary's."""
        return [
            self.start,
            *(marker for pair in self.roles.values() for marker in pair),
            *self.other,
        ]


class ChatCodec:
    """Encodes and decodes sequences for a given template and vocabulary.

    A marker inside a text is escaped by inserting a backslash after its first character, in
    addition to any already there. Other backslashes are unchanged, preserving code and formulas.
    """

    def __init__(self, template: Template, ranks: dict[bytes, int]) -> None:
        self.template = template
        self.first_reserved = max(ranks.values()) + 1
        self.ids = {
            marker: id_
            for id_, marker in enumerate(template.markers, self.first_reserved)
        }
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.ids,
        )
        id_to_token = dict(zip(ranks.values(), ranks))
        token_bytes = [
            *map(id_to_token.get, range(self.first_reserved)),
            *map(str.encode, self.ids),
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        marker_pattern = "|".join(
            rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in template.markers
        )
        self._plain = re.compile(f"({marker_pattern})")
        self._escaped = re.compile(rf"({marker_pattern})\\")

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def _encode(self, text: str) -> list[int]:
        ids = []
        for chunk in _LONG_RUN_PATTERN.split(self.escape(text)):
            ids += self.encoding.encode_ordinary(chunk)
        return ids

    def _decoded(self, ids: np.ndarray) -> Callable[[int, int], str]:
        """Look up the bytes of all ``ids`` once and return a function that decodes a token span."""
        _, offsets, data = self._spellings.take(ids).buffers()
        offsets, data = np.frombuffer(offsets, np.int64), data.to_pybytes()
        return lambda start, stop: data[offsets[start] : offsets[stop]].decode(
            errors="replace"
        )

    def _segments(
        self, turns: Sequence[Turn], learn_to_stop: bool
    ) -> Iterator[tuple[list, bool]]:
        """Yield each segment's token ids and whether it contributes to the loss."""
        yield [self.ids[self.template.start]], False
        for role, text in turns:
            marker_ids = [
                self.ids[marker]
                for marker in self.template.roles.get(role, self.template.other)
            ]
            role_ids = (
                []
                if role in self.template.roles
                else [*self._encode(role), marker_ids[1]]
            )
            is_trained = role == self.template.trained
            yield [marker_ids[0], *role_ids], False
            yield self._encode(text), is_trained
            yield marker_ids[-1:], is_trained and learn_to_stop

    def assemble(
        self, sequences: Sequence[Sequence[Turn]], learn_to_stop: bool
    ) -> pa.RecordBatch:
        """Encode each sequence of turns as a row with its token ids, loss mask and text."""
        segments_by_sequence = [
            list(self._segments(turns, learn_to_stop)) for turns in sequences
        ]
        segments, loss_flags = zip(*chain.from_iterable(segments_by_sequence))
        offsets = lengths_to_offsets(list(map(len, segments)))
        ids = np.fromiter(chain.from_iterable(segments), np.int32, offsets[-1])
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        np.add.at(mask_deltas, offsets, np.diff(loss_flags, prepend=0, append=0))
        mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

        sequence_offsets = offsets[
            lengths_to_offsets(list(map(len, segments_by_sequence)))
        ]
        decode_span = self._decoded(ids)
        list_columns = (
            build_list_array(values, np.diff(sequence_offsets))
            for values in (ids, mask)
        )
        texts = [decode_span(*span) for span in pairwise(sequence_offsets)]
        return pa.record_batch(
            [list(map(len, sequences)), *list_columns, texts],
            pa.schema(_FORMATTED_FIELDS),
        )

    def take_apart(self, input_ids: pa.Array, loss_mask: pa.Array) -> pa.RecordBatch:
        """Decode each sequence from ``assemble`` into its turns, loss text and character count."""
        (ids, lengths), (mask, _) = flatten_lists(input_ids), flatten_lists(loss_mask)
        sequence_indices = list_parent_indices(lengths)
        decode_span = self._decoded(ids)
        turns = [[] for _ in lengths]
        loss_texts = [[] for _ in lengths]

        marker_positions = np.flatnonzero(ids >= self.first_reserved)
        roles = {
            self.ids[opening]: role
            for role, (opening, _) in self.template.roles.items()
        }
        role_start_id, role_end_id, _ = (
            self.ids[marker] for marker in self.template.other
        )
        for marker_id, (pos, stop) in zip(
            ids[marker_positions].tolist(),
            pairwise([*marker_positions.tolist(), len(ids)]),
        ):
            if marker_id == role_start_id:
                roles[role_end_id] = self.unescape(decode_span(pos + 1, stop))
            elif marker_id in roles:
                turns[sequence_indices[pos]].append(
                    (roles[marker_id], self.unescape(decode_span(pos + 1, stop)))
                )

        loss_spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        for start, stop in loss_spans.tolist():
            loss_texts[sequence_indices[start]].append(
                self.unescape(decode_span(start, stop))
            )
        n_chars = [
            len(decode_span(*span)) for span in pairwise(lengths_to_offsets(lengths))
        ]
        return pa.record_batch(
            [turns, list(map("".join, loss_texts)), n_chars], pa.schema(_DECODED_FIELDS)
        )


def load_ranks(vocab_path: str | None = None) -> dict[bytes, int]:
    """Load byte-level BPE ranks from a local file, defaulting to the one in TOKENIZER_DIR."""
    path = vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def _broadcast_ranks(spark: SparkSession, vocab_path: str | None) -> Broadcast:
    return spark.sparkContext.broadcast(load_ranks(vocab_path))


def _build_schema(columns: Mapping[str, pa.DataType]) -> pa.Schema:
    return pa.schema({"conv_id": pa.int64(), "part": _PART_TYPE, **columns})


def iter_records(batches: Batches) -> Iterator[dict]:
    """Iterate lazily over a partition's rows, so a whole conversation needn't fit in memory."""
    return (row for batch in batches for row in batch.to_pylist())


def to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema) for chunk in batched(rows, 128)
    )


def _turn_number() -> Column:
    return F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn")


def section(max_turns: int = MAX_TURNS) -> Column:
    """Return a turn's section index. A single task builds each section's sequences, in order."""
    return F.call_function("div", _turn_number(), F.lit(max_turns)).alias("section")


def _bundle_sequences(batches: Batches, max_turns: int) -> Iterator[list[tuple]]:
    """Group sorted rows into (conv_id, part, turns), yielding about ``BUNDLE_CHARS`` at a time."""
    bundle, n_chars = [], 0
    for key, rows in groupby(
        iter_records(batches), lambda row: (row["conv_id"], row["section"])
    ):
        for chunk_index, chunk in enumerate(batched(rows, max_turns)):
            turns = [(row["role"], row["text"]) for row in chunk]
            bundle.append((key[0], (key[1], chunk_index), turns))
            n_chars += sum(len(role) + len(text) + 1 for role, text in turns)
            if n_chars >= BUNDLE_CHARS:
                yield bundle
                bundle, n_chars = [], 0
    if bundle:
        yield bundle


def format_conversations(
    turns: DataFrame,
    template: Template | None = None,
    vocabulary: str | None = None,
    learn_to_stop: bool = True,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Encode ``turns`` (conv_id, turn, role, text) as training sequences.

    Each sequence has ``conv_id``, ``n_turns``, ``input_ids``, ``loss_mask`` and the decoded
    ``text``. The mask covers the trained role's texts and, with ``learn_to_stop``, their closing
    markers. Conversations are split wherever the turn number reaches a multiple of ``max_turns``,
    so that very long ones are distributed across tasks. The ``part`` column gives the order of a
    conversation's sequences.

    A null role or text is treated as empty. Ties on turn number are broken by role and then text,
    null turn numbers sort last, and duplicate rows are kept. Rows with a null conv_id form one
    conversation. Other columns are ignored.
    """
    template, ranks = template or Template(), _broadcast_ranks(
        turns.sparkSession, vocabulary
    )
    schema = _build_schema(_FORMATTED_FIELDS)

    def encode_partition(batches: Batches) -> Batches:
        codec = None
        for bundle in _bundle_sequences(batches, max_turns):
            codec = codec or ChatCodec(template, ranks.value)
            conv_ids, parts, sequences = zip(*bundle)
            encoded = codec.assemble(sequences, learn_to_stop)
            yield pa.record_batch([conv_ids, parts, *encoded.columns], schema)

    text_columns = (text_or_empty(name).alias(name) for name in ("role", "text"))
    return (
        turns.select(
            F.col("conv_id").cast("bigint"),
            section(max_turns),
            _turn_number(),
            *text_columns,
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(encode_partition, from_arrow_schema(schema))
    )


def _slice_batches(batches: Batches) -> Batches:
    """Split ``batches`` of sequences into slices of about ``BUNDLE_CHARS`` token ids."""
    for batch in batches:
        slice_ids = (
            lengths_to_offsets(np.asarray(batch["input_ids"].value_lengths()))[:-1]
            // BUNDLE_CHARS
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


def read_conversations(
    sequences: DataFrame,
    template: Template | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Decode ``sequences`` using only their token ids and loss masks, as a model would see them.

    For each conv_id and part, return the ``turns`` (role, text) and the ``loss_text`` selected by
    the mask, both unescaped, plus ``n_chars``, the decoded length including markers.
    """
    template, ranks = template or Template(), _broadcast_ranks(
        sequences.sparkSession, vocabulary
    )
    schema = _build_schema(_DECODED_FIELDS)

    def decode_partition(batches: Batches) -> Batches:
        codec = None
        for batch in _slice_batches(batches):
            codec = codec or ChatCodec(template, ranks.value)
            decoded = codec.take_apart(batch["input_ids"], batch["loss_mask"])
            yield pa.record_batch(
                [batch["conv_id"], batch["part"], *decoded.columns], schema
            )

    input_df = sequences.select("conv_id", "part", "input_ids", "loss_mask")
    return input_df.mapInArrow(decode_partition, from_arrow_schema(schema))
