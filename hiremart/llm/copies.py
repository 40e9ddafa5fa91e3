"""Incremental exact deduplication of a Parquet directory using stateful streaming.

Two streams maintain an index. The first hashes each new file once into a **ledger** of digests,
ids and **locators** (file path and row index). The second aggregates the ledger into RocksDB state
that never expires, storing each digest's row count and the id and locator of its surviving row.
Partial aggregation means that even a heavily duplicated text reaches the state as one row per task.

Rows that share a digest are only candidate duplicates. Their texts are fetched by locator and
compared in full. Everything runs in the JVM, and only the candidates' texts are shuffled.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hiremart.llm.documents import (
    prefiltered_join,
    text_or_empty,
    prefiltered_anti_join,
    wrap_rows,
)
from hiremart.llm.words import fold_case
from hiremart.operators.joins import lookup
from hiremart.session import settings_held
from hiremart.sources import files
from hiremart.sources.scratch import brief_scratch, materialize, scratch_path

Transform = Callable[[Column], Column]

_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each run processes the whole backlog at once, so state stores needn't stay loaded afterwards.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _row_locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return F.struct(
        metadata.file_path.alias("file"), metadata.row_index.alias("row")
    ).alias("locator")


def _group_duplicates(rows: DataFrame, *keys: str) -> DataFrame:
    survivor = F.max(F.struct("doc_id", "locator")).alias("keeper")
    return rows.groupBy(*keys).agg(survivor, F.count("*").alias("group_size"))


def _run_stream_to_completion(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    writer.start().awaitTermination()


def _update_index(
    docs: DataFrame, path: str, index_dir: str, digest: Column
) -> tuple[DataFrame, DataFrame]:
    """Ingest new files from ``path`` into the index and return its ledger and state."""
    spark = docs.sparkSession
    ledger_dir = f"{index_dir}/ledger"
    state_dir = f"{index_dir}/state"
    docs_stream = spark.readStream.schema(docs.schema).parquet(
        files.to_stream_path(spark, path)
    )
    entries = docs_stream.select(
        digest.alias("digest"), "doc_id", _row_locator(docs_stream)
    )
    _run_stream_to_completion(
        entries.writeStream.option("path", ledger_dir), f"{index_dir}/progress"
    )

    ledger = spark.read.schema(entries.schema).parquet(ledger_dir)
    if ledger.isEmpty():
        return ledger, _group_duplicates(ledger, "digest")
    groups = _group_duplicates(
        spark.readStream.schema(entries.schema).parquet(ledger_dir), "digest"
    )
    with settings_held(spark, _STATE_ON_DISK):
        _run_stream_to_completion(
            groups.writeStream.outputMode("update").format("noop"), state_dir
        )
    state = spark.read.format("statestore").load(state_dir)
    return ledger, state.select("key.*", "value.*").toDF(*groups.columns)


def _resolve_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Return the ``candidates`` whose digest maps to multiple texts, regrouped by full text."""
    survivor_texts = candidates.filter("locator = keeper.locator").selectExpr(
        "digest", "text AS kept_text"
    )
    joined = lookup(candidates, survivor_texts, "digest", spread_by=["locator"])
    colliding_digests = materialize(
        joined.filter("text != kept_text").select("digest").distinct()
    )
    if colliding_digests.isEmpty():
        return candidates.limit(0).drop("text")
    rows = candidates.drop("keeper", "group_size")
    rows = materialize(lookup(rows, colliding_digests, "digest", spread_by=["locator"]))
    group_keys = ["digest", "text"]
    return lookup(
        rows, _group_duplicates(rows, *group_keys), group_keys, spread_by=["locator"]
    ).drop("text")


def find_copies(
    spark: SparkSession,
    path: str,
    index_dir: str | None = None,
    normalise: Transform = fold_case,
    digest: Transform = sha256,
) -> DataFrame:
    """Group the rows of the Parquet file or directory ``path`` by normalised text.

    For each row, return its ``doc_id``, the surviving row's id as ``keep_id``, the ``group_size``,
    a ``kept`` flag, its ``digest`` and its ``locator``. Calls that reuse ``index_dir`` hash only
    newly added files and resume any interrupted run. Files must not be modified once they are in
    the directory.

    The row with the largest id is kept. Null ids sort first, and among tied or identical rows only
    the last in file order is kept. Null text is treated as empty. Other columns are ignored.
    """
    docs = spark.read.parquet(path)
    text = normalise(text_or_empty())
    ledger, state = _update_index(
        docs, path, index_dir or scratch_path(spark), digest(text)
    )
    duplicate_groups = materialize(state.filter("group_size > 1"))
    assignments = materialize(
        lookup(ledger, duplicate_groups, "digest", "left", spread_by=["locator"])
    )
    with brief_scratch(spark) as materialize_temp:
        candidates = materialize_temp(assignments.filter("group_size > 1"))
        candidate_docs = prefiltered_join(
            docs.select(_row_locator(docs), "text"), candidates, "locator"
        )
        regrouped = materialize(
            _resolve_hash_collisions(
                materialize_temp(candidate_docs.withColumn("text", text))
            )
        )

    survivor = F.coalesce("keeper", F.struct("doc_id", "locator"))
    return (
        prefiltered_anti_join(assignments, regrouped, "locator")
        .unionByName(regrouped)
        .select(
            "doc_id",
            survivor.doc_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (survivor.locator == F.col("locator")).alias("kept"),
            "digest",
            "locator",
        )
    )


def _ensure_parquet_path(docs: DataFrame) -> str:
    """Return a Parquet path for ``docs``: its source if it is a plain scan, else a scratch copy."""
    spark = docs.sparkSession
    input_files = sorted(docs.inputFiles())
    is_scan = docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    if (
        is_scan
        and input_files
        and all(name.endswith(".parquet") for name in input_files)
    ):
        path = unquote(
            input_files[0]
            if len(input_files) == 1
            else posixpath.dirname(input_files[0])
        )
        source_df = spark.read.parquet(path)
        if (
            sorted(source_df.inputFiles()) == input_files
            and source_df.dtypes == docs.dtypes
        ):
            return path
    docs.write.parquet(path := scratch_path(spark))
    return path


def drop_copies(docs: DataFrame, normalise: Transform = fold_case) -> DataFrame:
    """Deduplicate ``docs``, keeping the one row per text that ``find_copies`` selects, unchanged."""
    spark = docs.sparkSession
    path = _ensure_parquet_path(docs)
    assignments = find_copies(spark, path, normalise=normalise)
    duplicate_locators = materialize(assignments.filter("NOT kept").select("locator"))
    source_df = spark.read.parquet(path)
    return prefiltered_anti_join(
        wrap_rows(source_df, _row_locator(source_df)), duplicate_locators, "locator"
    ).select("whole.*")
