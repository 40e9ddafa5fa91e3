"""Edge cases for the feed validation rules. All invalid values are synthetic test data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from hiremart import load, open_snapshot, quality
from hiremart.schema import POSTING_FEED
from hiremart.sources.feed import open_feed
from tests.comparison import assert_rows, rows_of
from tests.tables import delivered, write_tables

# Each case is (overrides applied to a valid row, expected rule violations).
CASES = [
    ({}, []),
    ({"posting_date": "2000-01-01"}, []),
    ({"posting_date": "\t2024-02-29\r\n"}, []),
    ({"posting_date": "1999-12-31"}, ["range_year"]),
    ({"posting_date": "0001-01-01"}, ["range_year"]),
    ({"posting_date": " "}, ["missing_posting_date"]),
    *(
        ({"posting_date": text}, ["type_posting_date"])
        for text in (
            "0000-01-01",
            "2023-02-29",
            "2024-3-1",
            "2024",
            "2024-03-01T",
            "２０２４-03-01",
        )
    ),
    ({"latitude": 90.0, "longitude": -180.0}, []),
    ({"latitude": 90.1, "longitude": -180.1}, ["range_latitude", "range_longitude"]),
    ({"latitude": float("nan")}, ["range_latitude"]),
    ({"longitude": float("-inf")}, ["range_longitude"]),
    ({"experience_text": "Any"}, []),
    ({"experience_text": "-3 to 00000000003, or 99999999999"}, []),
    ({"experience_text": "5 to 3 Years"}, ["range_max_years"]),
    ({"experience_text": "2.1 Years"}, ["range_max_years"]),
    ({"experience_text": "0 to 2147483647"}, []),
    ({"experience_text": "2147483648 to 1"}, ["type_experience_text"]),
    ({"min_salary": "-1", "max_salary": "10"}, ["range_min_salary"]),
    ({"min_salary": "20", "max_salary": "10"}, ["range_max_salary"]),
    ({"min_salary": "10.004", "max_salary": "+9.995"}, []),
    ({"min_salary": "-0.004", "max_salary": "9999999999.994"}, []),
    ({"min_salary": "0" * 50 + "1." + "4" * 60}, []),
    ({"min_salary": "-0.005"}, ["range_min_salary"]),
    ({"max_salary": "-5"}, []),
    ({"min_salary": "abc", "max_salary": "-5"}, ["type_min_salary"]),
    *(
        ({"max_salary": text}, ["type_max_salary"])
        for text in (
            "9999999999.995",
            "9" * 60,
            "1e3",
            "1,000",
            "$5",
            ".5",
            "5.",
            "5 ",
            "NaN",
        )
    ),
    ({"job_count": 0}, ["range_job_count"]),
    ({"city": " "}, []),
    ({"city": " \t\r\n", "job_count": -1}, ["missing_city", "range_job_count"]),
    *(({name: None}, [f"missing_{name}"]) for name in POSTING_FEED.required),
]


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    rows = [
        delivered(number, **overrides) for number, (overrides, _) in enumerate(CASES)
    ]
    return write_tables(tmp_path_factory.mktemp("cases"), posting_feed=rows * 2)


@pytest.fixture(scope="module")
def quarantine(spark, feed, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("quarantine"))
    quality.quarantine_feed_rows(spark, feed, output_dir)
    return open_snapshot(spark, output_dir)


@pytest.fixture(scope="module")
def broken_rules(quarantine):
    return dict(rows_of(quarantine.read("rejected_rows"), "feed_id", "rules"))


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[str(case) for case, _ in CASES]
)
def test_row_violates_exactly_the_expected_rules(broken_rules, number):
    assert broken_rules.get(number, []) == CASES[number][1]


def test_each_row_appears_once_in_valid_or_rejected_rows(quarantine):
    tables = (quarantine.read(name) for name in ("valid_rows", "rejected_rows"))
    feed_ids = [row.feed_id for table in tables for row in table.collect()]
    assert sorted(feed_ids) == list(range(len(CASES)))


def test_rejected_rows_preserve_raw_values(spark, feed, quarantine):
    rejected_df = quarantine.read("rejected_rows").drop("rules")
    assert rejected_df.exceptAll(open_feed(spark, feed)).isEmpty()


def test_valid_rows_are_cleaned_and_typed(spark, tmp_path):
    row = delivered(
        1,
        posting_date=" 2024-02-29",
        city="\tHa  Noi\r\n",
        role=" ",
        min_salary="1.005",
        skills='SQL, SQL ,,sql,"a, b"',
        benefits=["Tea, free ", None, "", "Tea, free"],
    )
    quality.quarantine_feed_rows(
        spark, write_tables(tmp_path, posting_feed=[row]), f"{tmp_path}/q"
    )
    (valid,) = open_snapshot(spark, f"{tmp_path}/q").read("valid_rows").collect()
    assert (valid.posting_date, valid.city, valid.role) == (
        date(2024, 2, 29),
        "Ha  Noi",
        None,
    )
    assert (valid.min_salary, valid.min_years, valid.max_years) == (
        Decimal("1.01"),
        1,
        3,
    )
    assert (valid.skills, valid.benefits) == (["SQL", "sql", '"a', 'b"'], ["Tea, free"])


def test_deduplication_keeps_latest_valid_version(spark, tmp_path):
    rows = [
        delivered(n, source_job_id=7, job_count=jobs)
        for n, jobs in [(2, 20), (3, 0), (1, 10)]
    ]
    measures_df = load.derive_measures(spark, write_tables(tmp_path, posting_feed=rows))
    assert_rows(measures_df, [(7, None, None, 0, 0, 20)])


def test_missing_columns_get_defaults_but_null_job_count_is_preserved(spark, tmp_path):
    rows = [delivered(1, skills="SQL", benefits=["Tea"], job_count=None)]
    full_df = open_feed(spark, write_tables(tmp_path, posting_feed=rows))
    count_columns = ("skill_count", "benefit_count", "job_count")
    assert rows_of(load.build_fact(spark, full_df), *count_columns) == [(1, 1, None)]
    partial_df = full_df.drop("skills", "benefits", "job_count")
    assert rows_of(load.build_fact(spark, partial_df), *count_columns) == [(0, 0, 1)]


def test_accepts_postings_dataframe_without_feed_metadata(spark, tmp_path):
    rows = [delivered(1), delivered(2, city=None), delivered(3, city=None)]
    feed_df = open_feed(spark, write_tables(tmp_path, posting_feed=rows * 2))
    postings_df = feed_df.selectExpr(
        "* EXCEPT (feed_id, batch_id, posting_date, max_salary, skills, benefits)",
        "DATE '2024-03-01' AS posting_date",
        "12.5 AS max_salary",
        "array('SQL', NULL, 'Go') AS skills",
        "'Tea, Gym, Tea' AS benefits",
    )
    assert_rows(
        load.derive_measures(spark, postings_df),
        [(1, None, Decimal("12.5"), 2, 2, None)],
    )
    assert rows_of(
        quality.quarantine_feed_rows(spark, postings_df), "source_job_id"
    ) == [(2,), (3,)]
    with pytest.raises(Exception, match="needs a feed_id"):
        quality.quarantine_feed_rows(
            spark, postings_df.selectExpr("*", "NULL AS feed_id")
        )


def test_experience_bands_are_configurable(spark, tmp_path):
    rows = [
        delivered(n, experience_text=text) for n, text in enumerate(["Any", "2", "3-5"])
    ]
    feed = write_tables(tmp_path, posting_feed=rows)
    experience_df = load.build_dim_experience(spark, feed, bands={"Old": 3, "New": 0})
    bands = dict(rows_of(experience_df, "experience_text", "experience_band"))
    assert bands == {"Any": None, "2": "New", "3-5": "Old"}
