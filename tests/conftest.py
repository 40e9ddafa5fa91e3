"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hiremart import get_session, load
from hiremart.operators import joins
from hiremart.sources import files
from tests.tables import generate_edge_case_tables, make_sample_postings, write_tables

# Make tiny tables behave like large ones by disabling broadcast joins and partition coalescing.
# The time zone and ANSI mode are changed as well, since no result may depend on them.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Query planning dominates on tiny tables, and it runs fastest with the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("hiremart tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> Iterator[SparkSession]:
    session = spark.newSession()
    for name, value in CLUSTER_LIKE_SETTINGS.items():
        session.conf.set(name, value)
    # The default sample fraction is too small to detect hot keys in a tiny table.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        yield session


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def six(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Build the fourteen-table warehouse from the six sample postings and return its path."""
    feed_dir = write_tables(
        tmp_path_factory.mktemp("feed"), posting_feed=make_sample_postings()
    )
    warehouse_dir = str(tmp_path_factory.mktemp("six"))
    load.build_warehouse(spark, feed_dir, warehouse_dir)
    return warehouse_dir


class SimulatedJobKill(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stopped_before_publishing(monkeypatch: pytest.MonkeyPatch):
    """Return a context manager that injects and expects a failure when a job publishes tables."""

    def kill_job(*_) -> None:
        raise SimulatedJobKill

    @contextmanager
    def fail_on_publish() -> Iterator[None]:
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobKill):
            patch.setattr(files, "publish_text", kill_job)
            yield

    return fail_on_publish
