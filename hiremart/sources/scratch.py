"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage and outlives any executor. Unlike a cached DataFrame it also has a
known size, on which later joins base their choice to broadcast, and it is read column by column.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hiremart.session import settings_held
from hiremart.sources.files import ManagedFolder

Materialize = Callable[[DataFrame], DataFrame]

# Shuffle files aren't needed once a table is written, but Spark retains them until the next garbage
# collection. Without eager cleanup, a multi-step job needs disk space for all its shuffles at once.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_lock = threading.RLock()
_folders: dict[tuple[str, str], ManagedFolder] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the executors' shared checkpoint directory. Only local mode may leave it unset."""
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if folder:
            return folder.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hiremart-"))
        return sc.getCheckpointDir()


def _folder_cache_key(spark: SparkSession) -> tuple[str, str]:
    return spark.sparkContext.applicationId, shared_folder(spark)


def _new_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(spark, shared_folder(spark), "hiremart-scratch")


def _write_and_read_back(folder: ManagedFolder, rows: DataFrame) -> DataFrame:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    with settings_held(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_or_create_app_folder(spark: SparkSession) -> ManagedFolder:
    with _lock:
        if (key := _folder_cache_key(spark)) not in _folders:
            _folders[key] = _new_folder(spark)
            _folders[key].remove_at_exit()
        return _folders[key]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    The table is retained until ``release_scratch`` is called or the application exits.
    """
    return _write_and_read_back(_get_or_create_app_folder(rows.sparkSession), rows)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path with the same lifetime as tables from ``materialize``."""
    return f"{_get_or_create_app_folder(spark).path}/{uuid.uuid4().hex}"


@contextmanager
def brief_scratch(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a ``materialize`` that cleans up on block exit, since a stream may run for months."""
    folder = _new_folder(spark)
    try:
        yield partial(_write_and_read_back, folder)
    finally:
        folder.remove()


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch tables. Call this only after results are saved."""
    with _lock:
        folder = _folders.pop(_folder_cache_key(spark), None)
    if folder:
        folder.remove()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path in the shared directory for trial runs."""
    return output_dir or f"{shared_folder(spark)}/hiremart-output-{uuid.uuid4().hex}"
