"""Tests for all-or-nothing batch loads against a sequential reference implementation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from hiremart import load, open_snapshot
from hiremart.load.sql import CHECKED_VERSIONS
from tests.comparison import assert_rows, rows_of, sql_rows
from tests.tables import delivered, make_fact_row, write_tables


def compute_expected_verdicts(input_dir: str) -> list[tuple]:
    existing_keys = {
        key
        for (key,) in sql_rows("SELECT source_job_id FROM fact_job_posting", input_dir)
    }
    batches = defaultdict(list)
    for batch_id, key, is_valid in sql_rows(CHECKED_VERSIONS, input_dir):
        batches[batch_id].append((key, is_valid))
    verdicts = []
    for batch_id, rows in sorted(batches.items()):
        key_counts = Counter(key for key, _ in rows if key is not None)
        num_invalid = sum(not is_valid for _, is_valid in rows)
        num_conflicts = sum(
            n for key, n in key_counts.items() if n > 1 or key in existing_keys
        )
        status = "refused" if num_invalid or num_conflicts else "loaded"
        if status == "loaded":
            existing_keys |= key_counts.keys()
        verdicts.append((batch_id, len(rows), num_invalid, num_conflicts, status))
    return verdicts


@pytest.fixture(scope="module")
def contested(tmp_path_factory):
    """Write a feed with chained key conflicts between consecutive batches, plus one hot key."""
    rng = random.Random(3)
    batch_keys = [(batch, key) for batch in range(60) for key in (batch, batch + 1)]
    batch_keys += [
        (batch, key) for batch in range(60, 150) for key in (-1, rng.randrange(40, 90))
    ]
    rows = [
        delivered(n, batch_id=b, source_job_id=key)
        for n, (b, key) in enumerate(batch_keys)
    ]
    return write_tables(tmp_path_factory.mktemp("contested"), posting_feed=rows)


@pytest.mark.parametrize(
    ("session", "tables"),
    [
        ("spark", "medium_sample"),
        ("spark", "empty"),
        ("cluster_like", "awkward"),
        ("cluster_like", "contested"),
    ],
)
def test_verdicts_match_sequential_load(request, session, tables):
    session, input_dir = map(request.getfixturevalue, (session, tables))
    assert_rows(
        load.load_batches_strict(session, input_dir),
        compute_expected_verdicts(input_dir),
    )


def test_batches_are_loaded_or_rejected_atomically(spark, tmp_path):
    batches = {1: [10, 11], 2: [11, 12], 3: [12], 4: [13, 13], 5: [99]}
    batch_keys = [(batch, key) for batch, keys in batches.items() for key in keys]
    rows = [
        delivered(n, batch_id=b, source_job_id=key)
        for n, (b, key) in enumerate(batch_keys)
    ]
    rows += [rows[0], delivered(8, batch_id=5, source_job_id=None, job_count=0)]
    input_dir = write_tables(
        tmp_path, posting_feed=rows, fact_job_posting=[make_fact_row(99)]
    )
    load.load_batches_strict(spark, input_dir, f"{tmp_path}/out")

    snapshot = open_snapshot(spark, f"{tmp_path}/out")
    loaded_df = snapshot.read("loaded_rows")
    assert rows_of(loaded_df, "batch_id", "source_job_id") == [
        (1, 10),
        (1, 11),
        (3, 12),
    ]
    assert dict(loaded_df.dtypes)["posting_date"] == "date"
    assert dict(rows_of(snapshot.read("refused_rows"), "feed_id", "reasons")) == {
        2: ["key_in_earlier_batch"],
        3: [],
        5: ["key_repeated_in_batch"],
        6: ["key_repeated_in_batch"],
        7: ["key_stored"],
        8: ["missing_source_job_id", "range_job_count"],
    }
