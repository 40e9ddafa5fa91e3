"""Clean, cast, validate and deduplicate raw feed rows.

A row is **valid** if, after cleaning, it has every required value, every value casts to its type,
and it satisfies the warehouse's range constraints. A posting's **current version** is its valid
row with the highest feed_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions import text
from hiremart.functions.rules import any_rule_matches, matching_rule_names
from hiremart.schema import DIM_EXPERIENCE, DIM_LOCATION, DIM_TIME, FACT, POSTING_FEED

# SQL expressions for the string columns that are cast to another type.
_CAST_EXPRS = {
    "posting_date": text.parse_date("posting_date"),
    "min_salary": text.parse_money("min_salary"),
    "max_salary": text.parse_money("max_salary"),
}

# Parsed from the first and second numbers in experience_text.
_YEAR_COLUMNS = ("min_years", "max_years")

# SQL expressions that clean the remaining string and list columns.
_CLEAN_EXPRS = {
    name: text.cleaned(name)
    for name, sql_type in POSTING_FEED.columns.items()
    if sql_type == "string" and name not in _CAST_EXPRS
} | {
    "skills": text.parse_comma_list("skills"),
    "benefits": text.clean_array_entries("benefits"),
}

# Maps each feed column to the column in which ``cast_rows`` preserves its raw value.
RAW_COLUMN_NAMES = {
    name: f"raw_{name}" if name in _CAST_EXPRS else name
    for name in POSTING_FEED.columns
}

# A type error is a raw value that is present but casts to null.
TYPE_ERROR_CONDITIONS = {
    **{
        name: f"{name} IS NULL AND NOT {text.is_blank(RAW_COLUMN_NAMES[name])}"
        for name in _CAST_EXPRS
    },
    "experience_text": " OR ".join(
        f"{name} IS NULL AND size(numbers) > {index}"
        for index, name in enumerate(_YEAR_COLUMNS)
    ),
}

# The warehouse range constraints that a feed row can violate; the loader guarantees the others.
_RANGES = {
    "year": DIM_TIME.ranges["year"],
    **DIM_LOCATION.ranges,
    "max_years": DIM_EXPERIENCE.ranges["max_years"],
    **{name: FACT.ranges[name] for name in ("min_salary", "max_salary", "job_count")},
}


def _is_missing(name: str) -> str:
    raw_col = RAW_COLUMN_NAMES[name]
    is_string = POSTING_FEED.columns[name] == "string"
    return (
        f"{raw_col} IS NULL OR {text.is_blank(raw_col)}"
        if is_string
        else f"{raw_col} IS NULL"
    )


# Maps each rule name to the SQL condition that is true when a row from ``cast_rows`` violates it.
VALIDATION_RULES = {
    **{f"missing_{name}": _is_missing(name) for name in POSTING_FEED.required},
    **{f"type_{name}": condition for name, condition in TYPE_ERROR_CONDITIONS.items()},
    **{f"range_{name}": f"NOT ({predicate})" for name, predicate in _RANGES.items()},
}

_RAW_ROW_EXPRS = (
    *(f"{raw_col} AS {name}" for name, raw_col in RAW_COLUMN_NAMES.items()),
    f"{matching_rule_names(VALIDATION_RULES)} AS rules",
)

_FEED_ID = "coalesce(feed_id, raise_error('Every feed row needs a feed_id.'))"


def cast_rows(feed: DataFrame) -> DataFrame:
    """Cast each row's date, salaries and years. Values that can't be cast become null."""
    parsed = feed.selectExpr(
        *(f"{name} AS {raw_col}" for name, raw_col in RAW_COLUMN_NAMES.items()),
        *(f"{expr} AS {name}" for name, expr in _CAST_EXPRS.items()),
        f"{text.extract_digit_runs('experience_text')} AS numbers",
    )
    year_exprs = (
        f"try_cast(get(numbers, {i}) AS int) AS {name}"
        for i, name in enumerate(_YEAR_COLUMNS)
    )
    return parsed.selectExpr("*", *year_exprs, "year(posting_date) AS year")


def validate_rows(feed: DataFrame) -> DataFrame:
    """Apply ``cast_rows`` and add ``is_valid``, ready for ``clean`` or ``restore_raw_rows``."""
    # The flag is produced by a generator so that Catalyst can't push a filter on it below the
    # casts, where each rule would parse its operands again.
    return cast_rows(feed).selectExpr(
        "*", f"explode(array(NOT {any_rule_matches(VALIDATION_RULES)})) AS is_valid"
    )


def clean(rows: DataFrame, *extra_exprs: str) -> DataFrame:
    """Clean the strings in typed ``rows`` and convert their lists to deduplicated arrays."""
    skills_is_array = dict(rows.dtypes)["skills"] != "string"
    clean_exprs = _CLEAN_EXPRS | (
        {"skills": text.clean_array_entries("skills")} if skills_is_array else {}
    )
    select_exprs = (
        f"{clean_exprs.get(name, name)} AS {name}" for name in POSTING_FEED.columns
    )
    return rows.selectExpr(*select_exprs, *_YEAR_COLUMNS, *extra_exprs)


def restore_raw_rows(rows: DataFrame) -> DataFrame:
    """Restore typed ``rows`` to their raw values and add the sorted ``rules`` that they violate."""
    return rows.selectExpr(*_RAW_ROW_EXPRS)


def _get_latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the row with the highest feed_id for each ``key``.

    Spark applies the limit of one row per key in every map task before the shuffle, so a key
    with any number of versions or duplicates reaches its reducer as one row per task.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY feed_id DESC) AS nth"
    )
    return rows.selectExpr("*", row_number_expr).filter("nth = 1").drop("nth")


def without_repeats(rows: DataFrame) -> DataFrame:
    """Deduplicate by feed_id. Null ids raise an error, as they would be treated as duplicates."""
    return _get_latest_per_key(rows.withColumn("feed_id", F.expr(_FEED_ID)), "feed_id")


def validate_and_deduplicate(feed: DataFrame, key: str = "source_job_id") -> DataFrame:
    """Return the latest valid row per ``key``, plus the invalid rows deduplicated by feed_id.

    Takes one pass and one shuffle. Rows flagged ``is_valid`` are cleaned. The others carry their
    raw values and violated ``rules`` in the ``rejected`` struct. The result is partitioned by
    ``row_key`` and ``is_valid``.
    """
    row_key = _FEED_ID if key == "feed_id" else f"IF(is_valid, {key}, {_FEED_ID})"
    rows = validate_rows(feed).withColumn("row_key", F.expr(row_key))
    rejected_expr = (
        f"IF(is_valid, NULL, struct({', '.join(_RAW_ROW_EXPRS)})) AS rejected"
    )
    return clean(
        _get_latest_per_key(rows, "row_key, is_valid"),
        "row_key",
        "is_valid",
        rejected_expr,
    )


def split_valid_and_rejected(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``validate_and_deduplicate`` output into valid and rejected rows."""
    valid_df = rows.filter("is_valid").drop("row_key", "is_valid", "rejected")
    return valid_df, rows.filter("NOT is_valid").select("rejected.*")


def newest_versions(rows: DataFrame) -> DataFrame:
    """Return the latest version of each posting from the given valid rows."""
    return _get_latest_per_key(rows, "source_job_id")


def valid_rows(feed: DataFrame) -> DataFrame:
    """Return all valid rows, cleaned, including duplicates and superseded versions."""
    return clean(validate_rows(feed).filter("is_valid"))


def current_versions(feed: DataFrame) -> DataFrame:
    """Return the cleaned current version of each posting. Cleaning runs after deduplication."""
    return clean(newest_versions(validate_rows(feed).filter("is_valid")))


def with_link_counts(versions: DataFrame) -> DataFrame:
    """Add skill_count and benefit_count, the numbers of distinct entries, to cleaned rows."""
    return versions.selectExpr(
        "*", "size(skills) AS skill_count", "size(benefits) AS benefit_count"
    )
