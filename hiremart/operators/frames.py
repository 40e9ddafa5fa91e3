"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union ``frames`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def empty_frame(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a typed DataFrame that Catalyst knows is empty, so joins to it are optimized away."""
    nulls = (f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items())
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


def conform_to_schema(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing columns with nulls."""
    existing_cols = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({name if name in existing_cols else 'NULL'} AS {sql_type}) AS {name}"
            for name, sql_type in schema.items()
        )
    )


def stack_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``tables``, tagging each row with its ``table_name`` and a ``row_count`` of 1.

    Every table also gets a placeholder row of nulls with a row_count of 0. Grouping by table_name
    then covers all tables, even empty ones, in a single stage.
    """
    spark = next(iter(tables.values())).sparkSession
    values = ", ".join(f"('{name}', 0)" for name in tables)
    placeholders = spark.sql(
        f"SELECT * FROM VALUES {values} AS tables(table_name, row_count)"
    )
    tagged = (
        rows.selectExpr(f"'{name}' AS table_name", "1 AS row_count", "*")
        for name, rows in tables.items()
    )
    return union_all([*tagged, placeholders])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    rows = stack_tables({name: table.select() for name, table in tables.items()})
    return rows.groupBy("table_name").agg(F.sum("row_count").alias("row_count"))
