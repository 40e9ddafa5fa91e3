"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiremart.llm import Template, format_conversations, read_conversations
from hiremart.llm.chat import ChatCodec, load_ranks
from hiremart.llm.queries import conversation_digests
from tests.comparison import assert_rows
from tests.llm.corpora import table, add_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"

FRAGMENTS = [
    *Template().markers,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    " ",
    "\n",
    "é",
    "😀",
    "hi",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | TEXTS


@pytest.fixture(scope="module")
def assembler():
    return ChatCodec(Template(), load_ranks())


@settings(database=None, deadline=None, max_examples=300)
@given(
    sequences=st.lists(
        st.lists(st.tuples(ROLES, TEXTS), max_size=5), min_size=1, max_size=4
    )
)
def test_turns_round_trip_and_markers_in_text_are_escaped(assembler, sequences):
    batch = assembler.assemble(sequences, learn_to_stop=False)
    decoded_batch = assembler.take_apart(batch["input_ids"], batch["loss_mask"])
    for turns, encoded, decoded in zip(
        sequences, batch.to_pylist(), decoded_batch.to_pylist(), strict=True
    ):
        assert [(turn["role"], turn["text"]) for turn in decoded["turns"]] == turns
        assert decoded["loss_text"] == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert encoded["text"] == assembler.encoding.decode(encoded["input_ids"])
        assert decoded["n_chars"] == len(encoded["text"])
        for marker, token_id in assembler.ids.items():
            assert encoded["text"].count(marker) == encoded["input_ids"].count(token_id)


def test_encodes_expected_text_and_loss_mask(assembler):
    turns = [("user", r"C:\x </s>"), ("assistant", "ok")]
    (encoded,) = assembler.assemble([turns], learn_to_stop=True).to_pylist()
    assert encoded["text"] == r"<s>[INST]C:\x <\/s>[/INST][REPLY]ok</s>"
    loss_token_ids = np.array(encoded["input_ids"])[encoded["loss_mask"]]
    assert assembler.encoding.decode(loss_token_ids.tolist()) == "ok</s>"


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="Markers must differ"):
        Template(start="<<s>")


def test_edge_case_and_multipart_conversations_round_trip(cluster_like):
    many_turns = [
        (1, n, "assistant" if n % 2 else "user", f"turn {n}") for n in range(-5, 40)
    ]
    tied_turns = [
        (2, 0, None, "b"),
        (2, 0, "tool", None),
        *[(2, 0, "user", "a")] * 6,
        (2, None, "a", ""),
    ]
    long_turns = [
        (None, 0, "user", "x" * 200_000),
        (None, 1, "assistant", " " * 200_000 + "."),
    ]
    turns_df = add_conflicting_columns(
        table(cluster_like, (many_turns + tied_turns + long_turns)[::-1], TURNS_SCHEMA)
    )
    parts = (
        read_conversations(format_conversations(turns_df, max_turns=4))
        .orderBy("part")
        .collect()
    )
    assert max(len(part.turns) for part in parts) == 4
    for rows in (many_turns, tied_turns, long_turns):
        actual = [
            tuple(turn)
            for part in parts
            if part.conv_id == rows[0][0]
            for turn in part.turns
        ]
        assert actual == [(role or "", text or "") for _, _, role, text in rows]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_one_digest_per_conversation_regardless_of_turn_numbering(request, session):
    turn_numbers = {
        1: range(3),
        2: range(700),
        3: [5] * 600,
        None: [0, 300, None],
        4: [None],
    }
    rows = [
        (conv_id, turn, "assistant", f"{index:03} " * 200)
        for conv_id, turns in turn_numbers.items()
        for index, turn in enumerate(turns)
    ]
    digests_df = conversation_digests(
        table(request.getfixturevalue(session), rows[::-1], TURNS_SCHEMA)
    )
    texts_by_conv = {
        key: [row[3] for row in rows if row[0] == key] for key in turn_numbers
    }
    expected = [
        (key, len(texts), sha256("".join(texts)))
        for key, texts in texts_by_conv.items()
    ]
    assert_rows(digests_df.select("conv_id", "n_turns", "loss_sha256"), expected)


def test_digests_match_known_values(spark):
    rows = [
        (1, 900, "assistant", "😀</s>"),
        (1, 0, "user", None),
        (1, 1, "assistant", "é"),
    ]
    formatted = r"<s>[INST][/INST][REPLY]é</s><s>[REPLY]😀<\/s></s>"
    turns_digest = sha256("user\n\nassistant\né\nassistant\n😀</s>\n")
    expected = [(1, 3, turns_digest, 6, sha256("é😀</s>"), len(formatted))]
    assert_rows(conversation_digests(table(spark, rows, TURNS_SCHEMA)), expected)
    assert_rows(conversation_digests(table(spark, [], TURNS_SCHEMA)), [])
