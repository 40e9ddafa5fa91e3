"""Tests for flat posting files in CSV, JSON Lines and Parquet. All edge-case strings are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from hiremart import open_snapshot, quality, read_postings, write_postings
from hiremart.sources.feed import FILE_FORMATS, open_feed
from tests.comparison import rows_of
from tests.tables import delivered, write_tables

TEXTS = [
    None,
    "",
    "  padded\t",
    "a, b",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nkinds\r\n",
    "\n\n",
    "#hash",
    "null",
    "﻿mark",
    "zero\x00byte",
    "Hà Nội 在庫 \U0001f600  ",
    "long " * 20_000,
]


@pytest.fixture(scope="module")
def postings(spark, tmp_path_factory):
    latitudes = [None, float("nan"), float("-inf"), 1e-7]
    rows = [
        delivered(
            index,
            company_name=text,
            skills=text,
            benefits=[None, [], [text, None, text]][min(index, 2)],
            latitude=latitudes[index % 4],
            job_count=index or None,
        )
        for index, text in enumerate(TEXTS)
    ]
    return open_feed(
        spark, write_tables(tmp_path_factory.mktemp("texts"), posting_feed=rows * 2)
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_round_trip_preserves_types_and_values(spark, postings, tmp_path, file_format):
    write_postings(postings, f"{tmp_path}/feed", file_format)
    actual_df = read_postings(spark, f"{tmp_path}/feed", file_format)
    assert actual_df.dtypes == postings.dtypes
    assert list(map(repr, rows_of(actual_df))) == list(map(repr, rows_of(postings)))


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_missing_job_count_column_defaults_to_one(
    spark, postings, tmp_path, file_format
):
    projected_df = postings.filter("feed_id = 3").select(
        "city", F.lit("x").alias("extra"), "feed_id"
    )
    write_postings(projected_df.distinct(), f"{tmp_path}/feed", file_format)
    actual_df = read_postings(spark, f"{tmp_path}/feed", file_format)
    assert rows_of(actual_df, "feed_id", "city", "job_count", "benefits") == [
        (3, "Hanoi", 1, None)
    ]


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(
        b'feed_id,city,job_count\r\n1,"Ha\r\nNoi",2\r\n2,Hue,\r\n'
    )
    actual_df = read_postings(spark, f"{tmp_path}/feed.csv", "csv")
    assert rows_of(actual_df, "feed_id", "city", "job_count") == [
        (1, "Ha\r\nNoi", 2),
        (2, "Hue", None),
    ]


@pytest.mark.parametrize(
    ("file_format", "text"),
    [("csv", "feed_id,city\none,Hue\n"), ("json", '{"feed_id": 1, "ci\n')],
)
def test_read_fails_on_malformed_record(spark, tmp_path, file_format, text):
    (tmp_path / "feed").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_postings(spark, f"{tmp_path}/feed", file_format).collect()


def test_rejects_unknown_file_format(spark, postings, tmp_path):
    with pytest.raises(ValueError, match="file_format"):
        read_postings(spark, str(tmp_path), "xml")
    with pytest.raises(ValueError, match="file_format"):
        write_postings(postings, str(tmp_path), "xml")


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_reads_files_with_native_types_and_no_feed_id(
    spark, postings, tmp_path, file_format
):
    column_exprs = {
        "posting_date": "DATE '2024-03-01'",
        "min_salary": "CAST(1234.5 AS decimal(12,2))",
        "skills": "array('Reading, Writing', ' SQL ')",
    }
    typed_df = postings.filter("feed_id IN (1, 3)").drop(
        "feed_id", "batch_id", "received_at"
    )
    typed_df = typed_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    write_postings(typed_df, f"{tmp_path}/feed", file_format)
    feed_df = read_postings(spark, f"{tmp_path}/feed", file_format)
    rejected_df = quality.quarantine_feed_rows(spark, feed_df, f"{tmp_path}/out")
    violated_rules = ["missing_company_name", "range_latitude"]
    assert rows_of(rejected_df, "source_job_id", "rules") == [(1, violated_rules)]
    valid_df = open_snapshot(spark, f"{tmp_path}/out").read("valid_rows")
    assert rows_of(valid_df, *column_exprs) == [
        (date(2024, 3, 1), 1234.5, ["Reading, Writing", "SQL"])
    ]


@pytest.mark.parametrize("n_before", [0, 1500])
def test_reads_json_with_mixed_array_and_string_skills(spark, tmp_path, n_before):
    skills = [None] * n_before + [
        "Python,SQL",
        ["Reading, Writing", "SQL"],
        '["Go"]',
        [],
        None,
    ]
    records = (
        json.dumps({"feed_id": n, "skills": value}) for n, value in enumerate(skills)
    )
    (tmp_path / "feed.json").write_text("\n".join(records))
    rows = (
        read_postings(spark, f"{tmp_path}/feed.json", "json")
        .orderBy("feed_id")
        .collect()
    )
    expected = [["Python", "SQL"], ["Reading, Writing", "SQL"], ['["Go"]'], [], None]
    assert [row.skills for row in rows] == [None] * n_before + expected
    assert {row.job_count for row in rows} == {1}
