"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "origin",
        "whole",
        "node",
        "key",
        "digest",
        "locator",
        "spans",
        "block",
        "learned",
    ),
    *(
        "score",
        "secrets",
        "size",
        "pattern",
        "section",
        "label",
        "kept",
        "_shard",
        "_word",
    ),
)

_UPPER_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdfklmnprstvz" for vowel in "aeiouéü"]


def table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(ddl)))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, struct_type))
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Create a documents DataFrame that also has every column in ``CONFLICTING_COLUMN_NAMES``."""
    return add_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words: about a third stop words, the rest from a large vocabulary."""
    return [
        (
            rng.choice(["the", "of", "and", "a"])
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        )
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def make_edge_case_rows() -> list[Row]:
    """Build null, empty, blank and very long texts, plus duplicate rows and ids.

    All non-null ids are negative.
    """
    rng = random.Random(0)
    duplicate_text = " ".join(generate_words(rng, 60))
    long_text = " ".join(generate_words(rng, 70_000))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "One"),
        (-5, "ONE"),
        (-6, "É \u00a0 \x00 😀"),
        (-7, "é \u00a0 \x00 😀"),
        (-8, long_text),
        (-9, "x" * 300_000),
        (-10, "again " * 200),
        (-11, duplicate_text),
        (-11, duplicate_text),
        (-12, " ".join(generate_words(rng, 60))),
        (-12, " ".join(generate_words(rng, 60))),
        (None, " ".join(generate_words(rng, 60))),
        (None, long_text[-1000:]),
        (None, None),
    ]


def normalize_case(text: str | None) -> str:
    return (text or "").translate(_UPPER_TO_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
