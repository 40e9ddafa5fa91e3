"""Parquet directories hash-bucketed by a column, so joins on that column avoid a shuffle.

Spark supports bucketing only through its catalog, so a directory is temporarily registered as an
external table while it is written or opened. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"hiremart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class Buckets(NamedTuple):
    """A table's bucketing spec: the bucket column and the number of buckets."""

    column: str
    number: int

    def write(self, rows: DataFrame, path: str) -> None:
        """Write ``rows`` to a new directory, with one sorted file per bucket."""
        writer = rows.repartition(self.number, self.column).write
        writer = writer.bucketBy(self.number, self.column).sortBy(self.column)
        with _temporary_table(rows.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=path)

    def read(self, spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
        """Read files or directories on one file system as a bucketed table with a glob location."""
        common_dir = posixpath.commonprefix(paths).rpartition("/")[0] + "/"
        relative_paths = ",".join(p.removeprefix(common_dir) for p in paths)
        path_glob = paths[0] if len(paths) == 1 else f"{common_dir}{{{relative_paths}}}"
        location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet LOCATION '{location}' "
                f"CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.number} BUCKETS"
            )
            return spark.table(table_name)
