"""Read and write flat postings in Parquet, JSON Lines or CSV, with a single read schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hiremart.operators.frames import conform_to_schema
from hiremart.schema import DEFAULT_JOB_COUNT, POSTING_FEED, TYPED_FEED_COLUMNS
from hiremart.sources import files
from hiremart.sources.warehouse import Warehouse, table_path

FeedLike = str | DataFrame

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# RFC 4180 quoting, preserving surrounding whitespace and line breaks inside values.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Fail fast on malformed records instead of silently converting them to nulls.
_READ_OPTIONS = {
    # A null sentinel that never occurs in the data makes an empty field null but keeps "" empty.
    "csv": {
        **_CSV_DIALECT,
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": "\0null\0",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}

_WRITE_OPTIONS = {
    # Multiline CSV files are not splittable (one task reads a whole file), so keep them small.
    "csv": {
        **_CSV_DIALECT,
        "timestampFormat": _TIMESTAMP_FORMAT,
        "maxRecordsPerFile": "250000",
    },
    # A missing job_count defaults to 1 on read, so nulls must be written explicitly.
    "json": {"timestampFormat": _TIMESTAMP_FORMAT, "ignoreNullFields": "false"},
    "parquet": {},
}

FILE_FORMATS = tuple(_READ_OPTIONS)

_ROW_HASH = "xxhash64(to_json(struct(*)))"


def _feed_schema(columns: Mapping[str, str] = POSTING_FEED.columns) -> StructType:
    """Build the feed schema, with a default job_count for files or records that lack the column."""
    schema = StructType.fromDDL(", ".join(map(" ".join, columns.items())))
    schema["job_count"].metadata = {"EXISTS_DEFAULT": str(DEFAULT_JOB_COUNT)}
    return schema


def conform(postings: DataFrame) -> DataFrame:
    """Conform ``postings`` to the feed schema's exact columns and types.

    Skills and benefits may each be a comma-separated string or an array, whose elements are not
    split. A missing job_count column defaults to 1, but explicit nulls are preserved. A missing
    feed_id defaults to a row hash, so exact duplicates count once, but which version of a posting
    is treated as the latest is arbitrary. Other missing columns are filled with nulls.
    """
    dtypes = dict(postings.dtypes)
    defaults = {"job_count": str(DEFAULT_JOB_COUNT), "feed_id": _ROW_HASH}
    column_exprs = {name: expr for name, expr in defaults.items() if name not in dtypes}
    type_overrides = (
        {"skills": "array<string>"} if dtypes.get("skills") == "array<string>" else {}
    )
    if dtypes.get("benefits") == "string":
        column_exprs["benefits"] = "split(benefits, ',')"
    postings = postings.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    return conform_to_schema(postings, POSTING_FEED.columns | type_overrides)


def _validate_format(file_format: str) -> str:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    return file_format


def _cast_csv_column(name: str) -> Column:
    """Cast a CSV string column to its declared type. Malformed values fail the read."""
    raw = F.col(name)
    sql_type = POSTING_FEED.columns[name]
    if sql_type == "string":
        return raw
    parsed = (
        F.from_json(raw, sql_type) if name == "benefits" else raw.try_cast(sql_type)
    )
    error = F.raise_error(
        F.concat(F.lit(f"MALFORMED_RECORD: {name} is not {sql_type}: "), raw)
    )
    return F.when(raw != "", F.coalesce(parsed, error)).alias(name)


def _read_csv(reader: DataFrameReader, path: str) -> DataFrame:
    header = reader.load(path).columns
    string_schema = StructType([StructField(name, StringType()) for name in header])
    df = reader.schema(string_schema).load(path)
    if header[-1].endswith("\r"):
        # Strip the CR here: setting lineSep to CRLF would also alter line breaks inside values.
        last_col = F.nullif(
            F.regexp_replace(df[len(header) - 1], r"\r\z", ""), F.lit("")
        )
        df = df.withColumn(header[-1].removesuffix("\r"), last_col)
    return conform(
        df.select(
            *(_cast_csv_column(c) for c in df.columns if c in POSTING_FEED.columns)
        )
    )


def _read_parquet(reader: DataFrameReader, path: str) -> DataFrame:
    file_dtypes = dict(reader.load(path).dtypes)
    columns = {
        name: file_dtypes.get(name, dtype)
        for name, dtype in POSTING_FEED.columns.items()
    }
    df = reader.schema(_feed_schema(columns)).load(path)
    return conform(df if "feed_id" in file_dtypes else df.drop("feed_id"))


def _read_json(
    reader: DataFrameReader, path: str, skill_lists: bool | None
) -> DataFrame:
    def read_with_skills_type(sql_type: str) -> DataFrame:
        return reader.schema(
            _feed_schema(POSTING_FEED.columns | {"skills": sql_type})
        ).load(path)

    array_type = TYPED_FEED_COLUMNS["skills"]
    df = read_with_skills_type(array_type if skill_lists else "string")
    if skill_lists is None:
        # Read as VARIANT to distinguish a JSON array from a string that looks like one.
        variant_df = read_with_skills_type("variant")
        skills_array = F.col("skills").try_cast(array_type)
        if variant_df.select(F.bool_or(skills_array.isNotNull())).first()[0]:
            split_skills = F.split(F.col("skills").cast("string"), ",")
            df = variant_df.withColumn("skills", F.coalesce(skills_array, split_skills))
    return conform(df.withColumn("feed_id", F.expr(f"coalesce(feed_id, {_ROW_HASH})")))


def read_postings(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    skill_lists: bool | None = None,
    **options: str,
) -> DataFrame:
    """Read and ``conform`` a file or directory of flat postings, passing ``options`` to the reader.

    Dates, salaries and skills may be strings or have the types in ``TYPED_FEED_COLUMNS``. If
    ``skill_lists`` is None, JSON records may mix array and string skills: if any record has an
    array, the string values are split on commas. Detecting this requires an extra scan.
    CSV columns are matched by header name, in any order, with benefits encoded as a JSON array.
    """
    reader = spark.read.format(_validate_format(file_format))
    reader = reader.options(**(_READ_OPTIONS[file_format] | options))
    if file_format == "json":
        return _read_json(reader, path, skill_lists)
    return (
        _read_csv(reader, path) if file_format == "csv" else _read_parquet(reader, path)
    )


def write_postings(
    postings: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write flat postings to a new directory, in a format compatible with ``read_postings``."""
    if _validate_format(file_format) == "csv" and "benefits" in postings.columns:
        postings = postings.withColumn("benefits", F.to_json("benefits"))
    postings.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def open_feed(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """The feed that a job was given: a DataFrame, or a folder holding posting_feed.parquet."""
    if isinstance(feed, DataFrame):
        return conform(feed)
    return spark.read.schema(_feed_schema()).parquet(table_path(feed, POSTING_FEED))


def resolve_feed(wh: Warehouse, feed: FeedLike | None) -> DataFrame:
    """Open ``feed``, defaulting to the feed in the warehouse directory."""
    if feed is None and wh.folder is None:
        raise ValueError("This warehouse has no folder to find a feed in; pass feed.")
    return open_feed(wh.spark, wh.folder if feed is None else feed)


def stream_feed(spark: SparkSession, feed_dir: str, **options: str) -> DataFrame:
    """The posting_feed.parquet of a folder as a stream; ``options`` go to Spark's file source."""
    path = files.to_stream_path(spark, table_path(feed_dir, POSTING_FEED))
    return spark.readStream.schema(_feed_schema()).options(**options).parquet(path)
