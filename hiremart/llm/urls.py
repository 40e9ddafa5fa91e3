"""URL filtering with allow and block rules that may be far too large for a task's memory.

Spark builds an index of the rules, sorted by 64-bit xxHash, and distributes its files once to each
executor. Tasks memory-map those files, so all tasks on a machine share one copy and read only the
pages that their binary searches visit. The full key is stored with each digest and compared on
every hit, so a hash collision never changes a verdict. Index lookups don't shuffle the URLs.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.llm.arrays import ranges
from hiremart.llm.documents import text_or_empty
from hiremart.llm.words import fold_case
from hiremart.operators.joins import lookup
from hiremart.sources.files import ManagedFolder, data_files
from hiremart.sources.scratch import brief_scratch, shared_folder

VERDICTS = ("allow", "block")

# Approximate size of an index shard. A task builds one shard and holds only that much in memory.
SHARD_BYTES = 32 * 2**20
_ENTRY_BYTES = 32
# The seed of Spark's xxhash64.
_SEED = 42


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path. On a conflict, block takes precedence."""
    valid_verdict = F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
    verdict = valid_verdict.otherwise(
        F.raise_error(f"A rule's verdict must be one of {VERDICTS}.")
    )
    keys = fold_case(F.col("host")).alias("host"), text_or_empty("path").alias("path")
    non_null_rules = rules.dropna(subset=["host", "verdict"])
    return non_null_rules.groupBy(*keys).agg(F.max(verdict).alias("verdict"))


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Map each ``host?path`` key to its verdict, and each ``host`` to its rules' path lengths."""
    hosts = rules.groupBy(F.col("host").alias("key"))
    hosts = hosts.agg(F.collect_set(F.length("path")).alias("lengths"))
    paths = rules.selectExpr("concat(host, '?', path) AS key", "verdict")
    return hosts.unionByName(paths, allowMissingColumns=True)


def _serialize_shard(entries: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    # Arrow writes an end-of-stream marker, so the newline that Spark appends is harmless.
    with pa.ipc.new_stream(sink, entries.schema) as writer:
        writer.write_table(entries.sort_by("digest").combine_chunks())
    return pa.table(
        {"shard": entries["shard"][:1], "content": [sink.getvalue().to_pybytes()]}
    )


def _distribute_index(
    entries: DataFrame, n_shards: int, digest_bits: int
) -> list[str | None]:
    """Distribute the index to the executors and return each shard's file name (None if empty)."""
    spark = entries.sparkSession
    # Executors that start later fetch every added file, so keep the files for the whole session.
    folder = ManagedFolder(spark, shared_folder(spark), "hiremart-rules")
    folder.remove_at_exit()
    shards = (
        entries.withColumn("digest", F.shiftright(F.xxhash64("key"), 64 - digest_bits))
        .withColumn("shard", F.pmod("digest", n_shards))
        .groupBy("shard")
        .applyInArrow(_serialize_shard, "shard bigint, content binary")
    )
    # Write each shard in a separate task, which also gives it a unique file name.
    shards = shards.repartitionById(n_shards, F.expr("int(shard)"))
    writer = shards.selectExpr("shard", "string(content)").write.partitionBy("shard")
    writer.text(f"{folder.path}/index", compression="none")
    file_names: list[str | None] = [None] * n_shards
    for path in data_files(spark, f"{folder.path}/index"):
        partition_dir, file_name = posixpath.split(path)
        file_names[int(partition_dir.rpartition("=")[2])] = file_name
        spark.sparkContext.addFile(path)
    return file_names


def _probe_index(
    index: Sequence[str | None], keys: list[str], column: str, digest_bits: int
) -> dict:
    """Look up ``keys`` in the index and map each key found to its ``column`` value."""
    hashes = np.array(
        [xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys], np.uint64
    )
    digests = hashes.view(np.int64) >> (64 - digest_bits)
    key_array = pa.array(keys, pa.string())
    matches = {}
    for shard, file_name in enumerate(index):
        key_idx = np.flatnonzero(digests % len(index) == shard)
        if file_name is None or not len(key_idx):
            continue
        with pa.memory_map(SparkFiles.get(file_name)) as mapped:
            entries = pa.ipc.open_stream(mapped).read_next_batch()
            stored_digests = entries["digest"].to_numpy()
            starts = np.searchsorted(stored_digests, digests[key_idx])
            n_hits = (
                np.searchsorted(stored_digests, digests[key_idx], side="right") - starts
            )
            hits = entries.take(ranges(starts, n_hits))
            hits = hits.filter(
                pc.equal(hits["key"], key_array.take(np.repeat(key_idx, n_hits)))
            )
            matches.update(zip(hits["key"].to_pylist(), hits[column].to_pylist()))
    return matches


def _candidate_domains(max_length: int) -> Column:
    """Return the host and its parent domains, excluding any longer than ``max_length``."""
    labels = F.split(
        F.right(F.concat(F.lit("."), "host"), F.lit(max_length + 1)), r"\."
    )
    suffixes = F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 2, max_length + 1), ".")
    )
    return F.slice(suffixes, 1, F.size(labels) - 1)


def _match_by_index(
    urls: DataFrame, index: Sequence[str | None], digest_bits: int
) -> DataFrame:
    @F.arrow_udf("host string, path string, verdict string")
    def find_longest_match(domains: pa.Array, paths: pa.Array) -> pa.Array:
        lengths = _probe_index(
            index, domains.flatten().unique().to_pylist(), "lengths", digest_bits
        )
        candidates = [
            [
                (host, path[:length])
                for host in hosts
                for length in lengths.get(host, ())
            ]
            for hosts, path in zip(domains.to_pylist(), paths.to_pylist())
        ]
        keys = list({"?".join(rule) for rules in candidates for rule in rules})
        verdicts = _probe_index(index, keys, "verdict", digest_bits)
        matches = (
            [
                (*rule, verdicts[key])
                for rule in rules
                if (key := "?".join(rule)) in verdicts
            ]
            for rules in candidates
        )
        longest_matches = [
            max(
                rules,
                key=lambda rule: (len(rule[0] + rule[1]), len(rule[0])),
                default=None,
            )
            for rules in matches
        ]
        return pa.array(
            longest_matches,
            pa.struct(dict.fromkeys(["host", "path", "verdict"], pa.string())),
        )

    return urls.withColumn("best", find_longest_match("domains", "path"))


def _match_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Perform the same two lookups as ``_match_by_index`` using salted joins."""
    entries = _build_index_entries(rules)
    url_keys = ["host", "path"]
    candidates = urls.select(*url_keys, F.explode("domains").alias("key")).distinct()
    candidates = lookup(candidates, entries.drop("verdict"), "key", spread_by=url_keys)
    candidates = candidates.selectExpr(
        *url_keys, "key AS domain", "explode(lengths) AS length"
    )
    candidates = candidates.withColumn(
        "key", F.expr("concat(domain, '?', left(path, length))")
    )
    matches = lookup(candidates, entries.drop("lengths"), "key", spread_by=url_keys)
    rule = "struct(domain AS host, left(path, length) AS path, verdict)"
    longest_match = F.expr(
        f"max_by({rule}, struct(length(key), length(domain))) AS best"
    )
    return lookup(
        urls,
        matches.groupBy(*url_keys).agg(longest_match),
        url_keys,
        "left",
        spread_by=["spread"],
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_index_bytes: int = 4 * 2**30,
    digest_bits: int = 64,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching ``rule`` and ``verdict`` to ``pages``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (host, path, verdict) matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest match applies, with ties broken by the longer host. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Rules with a null host or verdict are ignored,
    a null path matches every path, and block overrides allow for the same host and path. All rows
    of ``pages`` are preserved, and existing columns with any of the four new names are replaced.

    Falls back to joins if the index would exceed ``max_index_bytes`` on each executor's disk.
    Lowering ``digest_bits`` only makes hash collisions more frequent.
    """
    rules, url, url_pattern = (
        _deduplicate_rules(rules),
        text_or_empty("url"),
        "://([^/?#]*)([^?#]*)",
    )
    urls = pages.select(
        F.struct("*").alias("whole"),
        F.xxhash64(F.struct("*").cast("string")).alias("spread"),
        fold_case(F.regexp_extract(url, url_pattern, 1)).alias("host"),
        F.regexp_extract(url, url_pattern, 2).alias("path"),
    )
    with brief_scratch(pages.sparkSession) as materialize:
        stored_rules = materialize(rules)
        index_bytes = F.sum(
            F.octet_length(F.concat("host", "host", "path")) + 2 * _ENTRY_BYTES
        )
        index_bytes, max_host_length = (
            value or 1
            for value in stored_rules.agg(index_bytes, F.max(F.length("host"))).first()
        )
        urls = urls.withColumn("domains", _candidate_domains(max_host_length))
        if index_bytes > max_index_bytes:
            matched_urls = _match_by_join(urls, rules)
        else:
            index = _distribute_index(
                _build_index_entries(stored_rules),
                math.ceil(index_bytes / SHARD_BYTES),
                digest_bits,
            )
            matched_urls = _match_by_index(urls, index, digest_bits)
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.concat("best.host", "best.path"),
        "verdict": F.coalesce("best.verdict", F.lit(default)),
    }
    passthrough_columns = (
        F.col("whole")[name].alias(name)
        for name in pages.columns
        if name.lower() not in new_columns
    )
    return matched_urls.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items()),
    )
