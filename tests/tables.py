"""Builders for small test tables. All names, salaries and malformed strings are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hiremart.schema import (
    COMPACT_LAYOUT,
    DELETE_REQUESTS,
    MONEY,
    POSTING_DIMENSIONS,
    POSTING_FEED,
    RECRUIT_REQUESTS,
    Table,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}


def write_rows(path: Path, table: Table, rows: list) -> None:
    """Write ``rows`` (dicts, or tuples in column order) to a single Parquet file."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows: list) -> str:
    """Write the compact warehouse, feed and request tables. Omitted tables are written empty."""
    for table in (*COMPACT_LAYOUT, POSTING_FEED, RECRUIT_REQUESTS, DELETE_REQUESTS):
        write_rows(folder / f"{table.name}.parquet", table, rows.pop(table.name, []))
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def delivered(feed_id: int, **values) -> dict:
    """Build a valid feed row, overridden by ``values``. ``source_job_id`` defaults to ``feed_id``."""
    return {
        "feed_id": feed_id,
        "batch_id": 1,
        "received_at": datetime(2024, 3, 10, 12, tzinfo=UTC),
        "source_job_id": feed_id,
        "posting_date": "2024-03-01",
        "country": "Vietnam",
        "city": "Hanoi",
        "company_name": "Acme",
        "job_title": "Engineer",
        "experience_text": "1 to 3 Years",
        "qualification_name": "Bachelor",
        "work_type_name": "Remote",
        "preference_name": "Both",
        "portal_name": "BoardA",
    } | values


def make_fact_row(
    fact_job_id: int, raw_salary: int | str | None = None, **values
) -> dict:
    """Build a fact row. ``source_job_id`` defaults to ``fact_job_id`` and foreign keys to 1."""
    salary = None if raw_salary is None else Decimal(raw_salary)
    return {
        "fact_job_id": fact_job_id,
        "source_job_id": fact_job_id,
        **{f"{dimension}_id": 1 for dimension in POSTING_DIMENSIONS},
        "min_salary": salary,
        "max_salary": salary,
    } | values


_SAMPLE_POSTINGS = {
    "posting_date": "2022-01-01|2022-06-01|2022-11-30|2023-02-10|2023-07-04|2023-12-31",
    "country": "Vietnam|Vietnam|UK|Canada|UK|Vietnam",
    "city": "Hanoi|Hue|London|London|London|Hanoi",
    "company_name": "Acme|Acme|Birch|Acme|Birch|Cedar",
    "company_size": "Large|Large|Small|Large|Small|",
    "industry": "Software|Software|Banking|Software|Banking|",
    "sector": "Tech|Tech|Finance|Tech|Finance|",
    "job_title": "Engineer|Engineer|Analyst|Engineer|Analyst|Analyst",
    "role": "Backend|Backend|Data|Backend||",
    "experience_text": "1 to 3 Years|3 to 5 Years|1 to 3 Years|8+ Years|3 to 5 Years|Any",
    "qualification_name": "Bachelor|Master|Bachelor|PhD|Master|Bachelor",
    "work_type_name": "Remote|Full-Time|Full-Time|Remote|Contract|Remote",
    "preference_name": "Both|Female|Male|Both|Both|Female",
    "portal_name": "BoardA|BoardA|BoardB|BoardB|BoardA|BoardB",
    "min_salary": "40000|60000|80000|100000|70000|",
    "max_salary": "60000|80000|100000|140000||",
    "skills": "Python,SQL|Python,SQL,Spark|SQL|Python,Spark|SQL,Excel|",
}


def make_sample_postings() -> list[dict]:
    """Build a feed of postings 101 to 106, small enough to compute every report by hand."""
    columns = {name: text.split("|") for name, text in _SAMPLE_POSTINGS.items()}
    columns["job_count"] = [1, 1, 1, 3, 1, None]
    columns["benefits"] = [
        ["Health"],
        ["Health", "Bonus"],
        [],
        ["Bonus"],
        ["Health"],
        None,
    ]
    return [
        delivered(
            101 + index, **{name: values[index] for name, values in columns.items()}
        )
        for index in range(6)
    ]


# Names that differ in case, whitespace or Unicode form, plus two that sort differently in UTF-16.
_EDGE_CASE_STRINGS = [
    "Café",
    "Café",
    "café",
    " Café",
    "",
    "Ａ",
    "\U0001f600",
    'a "b", c',
]

_LABELS = {
    "qualification": ["Bachelor", "Master"],
    "work_type": ["Full-Time", "Remote", "REMOTE"],
    "preference": ["Both", "Female"],
    "portal": ["BoardA", "BoardB", "boarda"],
    "skill": ["Teamwork", "Communication", "Planning", *_EDGE_CASE_STRINGS],
    "benefit": ["Paid Leave", "Health Cover", "Pension Plan", "Remote", "Teamwork"],
    "language": ["Teamwork", "Paid Leave"],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate random tables covering edge cases found in real data.

    These include nulls, ties, zero and negative measures, orphaned foreign keys, labels of the
    wrong kind, duplicate bridge rows, date gaps, and skew (one company has a third of the postings).
    """
    rng = random.Random(seed)
    choice = rng.choice

    def add_noise(value, *edge_cases):
        return choice(edge_cases) if rng.random() < 0.05 else value

    label_pairs = [(kind, name) for kind, names in _LABELS.items() for name in names]
    labels = [(index + 1, *label) for index, label in enumerate(label_pairs)]

    def sample_label_id(kind: str) -> int:
        ids = [label_id for label_id, label_kind, _ in labels if label_kind == kind]
        return add_noise(
            min(choice(ids), choice(ids)),
            choice(labels)[0],
            len(labels),
            len(labels) + 1,
        )

    dates = {date(2021, 11, 1) + timedelta(rng.randrange(790)) for _ in range(25)}
    dates |= {
        date(2022, 11, 14),
        date(2022, 11, 15),
        date(2023, 6, 30),
        date(2023, 12, 31),
    }
    dates = rng.sample(sorted(dates), len(dates))
    coords = [None, 0.0, -0.0, 90.0, 90.5, -180.0, 181.0, float("nan")]
    years = [None, -1, 0, 2, 2, 7]
    roles = [None, None, "Backend", "Backend", "backend", "Data"]
    sectors = [None, "Technology", "Finance", "Services"]
    locations = [
        (country, city)
        for country in ["Orvenna", *_EDGE_CASE_STRINGS[4:7]]
        for city in ("Hanoi", "Hue")
    ]
    tables = {
        "dim_label": labels,
        "dim_time": [
            (
                i + 1,
                d,
                add_noise(d.day, 0, 32),
                add_noise(d.month, 13),
                (d.month + 2) // 3,
                d.year,
            )
            for i, d in enumerate(dates)
        ]
        + [
            (90, date(1999, 12, 31), 31, 12, 5, 1999),
            (91, date(2030, 1, 1), 1, 1, 1, 2029),
        ],
        "dim_location": [
            (i + 1, *location, choice(coords), choice(coords))
            for i, location in enumerate(locations)
        ],
        "dim_company": [
            (
                i,
                f"Firm {i}",
                choice([None, "1-10", "2"]),
                choice([None, *_EDGE_CASE_STRINGS]),
                sectors[i % 4],
            )
            for i in range(1, 21)
        ],
        "dim_job": [
            (i, choice(["Software Engineer", "Clerk"]), roles[i % 6])
            for i in range(1, 13)
        ],
        "dim_experience": [
            (
                i,
                f"level {i}",
                choice(years),
                choice(years),
                choice([None, "Entry", "Mid"]),
            )
            for i in range(1, 13)
        ],
        "fact_job_posting": [],
    }

    salaries = [
        None,
        "-5",
        "0",
        "0",
        "50000",
        "60000.01",
        "72000",
        "80000",
        "80000",
        "120000",
    ]
    salaries = [salary and Decimal(salary) for salary in salaries]
    for fact_job_id in range(1, 601):
        tables["fact_job_posting"].append(
            {
                "fact_job_id": fact_job_id,
                "source_job_id": fact_job_id * 7919 % 1009 - 100,
                "time_id": add_noise(rng.randint(1, len(dates)), 92),
                "location_id": add_noise(choice([1, 2, rng.randint(1, 7)]), 9),
                "company_id": (
                    1 if fact_job_id % 3 == 0 else add_noise(rng.randint(2, 18), 21)
                ),
                "job_id": add_noise(rng.randint(1, 11), 13),
                "experience_id": add_noise(rng.randint(1, 11), 13),
                **{
                    f"{kind}_id": sample_label_id(kind)
                    for kind in POSTING_DIMENSIONS[5:]
                },
                "min_salary": choice(salaries),
                "max_salary": choice(salaries),
                "skill_count": choice([None, -1, 0, 3]),
                "benefit_count": choice([None, -1, 0, 2]),
                "job_count": choice([None, -1, 0, 1, 1, 2]),
            }
        )
    for kind, link_limit in (("skill", 9), ("benefit", 4)):
        tables[f"bridge_job_{kind}"] = [
            (fact_job_id, sample_label_id(kind))
            for fact_job_id in range(1, 606)
            for _ in range(rng.randrange(link_limit))
        ]

    invalid_dates = ["", "2023-02-29", "1999-12-31"]
    feed_rows = [
        delivered(
            feed_id,
            batch_id=rng.randrange(150),
            received_at=datetime(2024, 3, 25, tzinfo=UTC)
            + timedelta(hours=rng.randrange(400)),
            source_job_id=add_noise(
                5 if feed_id % 3 == 0 else rng.randrange(820, 1100), None
            ),
            posting_date=add_noise(
                choice(["2024-03-01", " 2023-12-31\t"]), *invalid_dates
            ),
            country=choice(["Orvenna", "Orvenna\r\n", "orvenna", "\U0001f600"]),
            city=add_noise(choice(["Hanoi", "Hue", "Line\nBreak"]), None, " "),
            latitude=add_noise(choice(coords[:4]), *coords),
            longitude=add_noise(choice(coords[:6]), *coords),
            company_name=f"Firm {rng.randint(1, 24)}" + choice(["", " "]),
            industry=choice([None, *_EDGE_CASE_STRINGS]),
            job_title=choice(["Software Engineer", "Clerk", "back\\slash"]),
            role=choice([*roles, " "]),
            experience_text=add_noise(
                choice(["level 3", "Any", "10+"]), "5 to 3", "1 to 2147483648"
            ),
            portal_name=add_noise(choice(["BoardA", " BoardC"]), None, "\t"),
            min_salary=add_noise(
                choice([None, "", "-0.004", "+1200.505"]), "-0.005", "4e4", "1."
            ),
            max_salary=add_noise(
                choice([None, "90000", " 1200.51 "]), "-5", "9999999999.995"
            ),
            job_count=add_noise(choice([None, 1, 4]), 0),
            skills=add_noise(
                ",".join(rng.choices([*_LABELS["skill"], " New\t"], k=4)), None, " , "
            ),
            benefits=add_noise(
                rng.choices([None, " ", "Paid Leave", "Tea, free\n"], k=3), None, []
            ),
        )
        for feed_id in range(1, 401)
    ]
    tables["posting_feed"] = rng.sample(feed_rows + feed_rows[:40] * 2, 480)
    tables["recruit_requests"] = [
        (
            request_id,
            choice(salaries),
            choice(roles),
            add_noise(
                rng.choices([None, "Unknown", *_LABELS["skill"]], k=request_id % 5),
                None,
            ),
            choice([None, 5000, rng.randrange(60)]),
        )
        for request_id in range(60)
    ]
    key_columns = DELETE_REQUESTS.columns.keys() - {"request_id"}
    tables["delete_requests"] = [
        {
            "request_id": rng.randrange(150),
            choice(sorted(key_columns)): add_noise(rng.randrange(32), None),
        }
        for _ in range(300)
    ]
    return tables
