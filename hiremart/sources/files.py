"""File utilities for any file system that Spark can read (HDFS, object stores, local)."""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams only accept directories or globs."""
    folder, name = posixpath.split(path)
    return f"{folder}/{{{name}}}" if is_file(spark, path) else path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """List the files that a scan of ``folder`` would read, in ``qualify_path`` format."""
    input_files = spark.read.schema("unread int").parquet(folder).inputFiles()
    return sorted(unquote(path).replace(":///", ":/", 1) for path in input_files)


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that detects a rewritten file, or a directory's added/removed files."""
    fs, hadoop_path = _resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}|{summary.getFileCount()}|{summary.getLength()}|{mtime}"


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes_atomic(spark, path, text.encode())


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raises FileExistsError rather than overwriting an existing one."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


class ManagedFolder:
    """A new, uniquely named directory. These are the only directories this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
