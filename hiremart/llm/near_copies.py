"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated into one **node**.
2. Each node is indexed by every (coordinate, value) key of its signature. Two nodes that collide on
   enough keys must collide among the rarest few of each, their **prefixes**. Most nodes share no
   prefix key with any other, and are filtered out here.
3. The rest are grouped by **anchor**, the highest-degree node in their prefix posting lists, into
   **cells** of bounded size. Each cell counts collisions and verifies pairs on their full sets.
4. If a posting list still has nodes that are neither compared nor connected, a second pass compares
   them in additional cells.

No posting list is truncated and no link is lost, yet candidate pairs are never materialized, and a
group of near-duplicates takes linear work. All-pairs comparison is only needed for nodes that are
similar but fall below the threshold.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.llm.arrays import build_list_array
from hiremart.llm.collisions import EDGE_SCHEMA, Resemblance, find_spanning_edges
from hiremart.llm.documents import (
    ORIGIN_TYPE,
    prefiltered_join,
    origin,
    select_texts,
    prefiltered_anti_join,
    wrap_rows,
)
from hiremart.llm.tasks import Batches, map_batches, map_groups, use_small_batches
from hiremart.llm.words import chunk_batches
from hiremart.operators.components import connected_components
from hiremart.operators.joins import lookup, split_by_key_bitmap
from hiremart.sources.scratch import Materialize, brief_scratch, materialize

# Approximate number of shingle and signature keys per tile. A cell holds one or two tiles.
TILE_KEYS = 1_500_000
# One in this many nodes is replicated to its anchor's next tile, to keep large groups connected.
GUEST_EVERY = 16
# Components of at least this size get their own tiles, which need not be compared with each other.
SETTLED_NODES = 32


def _compute_signatures(texts: DataFrame, resemblance: Resemblance) -> DataFrame:
    """Give each row a ``node`` id, shingle count, shingle set ``digest`` and ``signature``."""

    def minhash_batches(batches: Batches) -> Batches:
        for batch in chunk_batches(batches):
            shingle_sets = resemblance.sets(batch["text"])
            signatures = resemblance.signatures(shingle_sets)
            digests = [hashlib.sha256(shingles).digest() for shingles in shingle_sets]
            yield pa.record_batch(
                {
                    "origin": batch["origin"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "signature": build_list_array(
                        signatures.ravel(), list(map(len, signatures))
                    ),
                }
            )

    schema = f"origin {ORIGIN_TYPE}, n_shingles bigint, digest binary, signature array<bigint>"
    return map_batches(texts, minhash_batches, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _find_identical_sets(
    signatures: DataFrame, materialize_temp: Materialize
) -> DataFrame:
    """Map each ``node`` that duplicates an earlier shingle set to the ``first`` node with it."""
    df = signatures.filter("n_shingles > 0").select("digest", "node")
    first_nodes = df.groupBy("digest").agg(
        F.min("node").alias("first"), F.count("*").alias("n")
    )
    duplicates = lookup(
        df, materialize_temp(first_nodes.filter("n > 1")), "digest", spread_by=["node"]
    )
    return duplicates.filter("node != first").select("node", "first")


def _build_prefixes(
    nodes: DataFrame, min_collisions: int, materialize_temp: Materialize
) -> DataFrame:
    """Return the shared keys in each node's ``prefix`` and its collision count (``degree``)."""
    postings = nodes.select("node", F.explode("signature").alias("key"))
    key_counts = materialize_temp(
        postings.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    )
    prefiltered, _ = split_by_key_bitmap(postings, key_counts.select("key"))
    shared_postings = lookup(
        prefiltered, key_counts, "key", spread_by=["node"], sample_from=postings
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "key"))).key.alias(
        "keys"
    )
    return (
        shared_postings.groupBy("node")
        .agg(rarest_first, F.sum(F.col("length") - 1).alias("degree"))
        .filter(F.size("keys") >= min_collisions)
        .selectExpr(
            "node",
            "degree",
            f"slice(keys, 1, size(keys) - {min_collisions} + 1) AS prefix",
        )
    )


def _assign_anchors(prefixes: DataFrame, materialize_temp: Materialize) -> DataFrame:
    """Return nodes whose prefix overlaps another's, with the shared keys and their ``anchor``."""
    postings = prefixes.select("node", "degree", F.explode("prefix").alias("key"))
    top_node = F.max(F.struct("degree", "node")).alias("best")
    key_anchors = materialize_temp(
        postings.groupBy("key").agg(top_node, F.count("*").alias("n")).filter("n > 1")
    )
    return (
        lookup(postings, key_anchors, "key", spread_by=["node"])
        .groupBy("node", "degree")
        .agg(F.collect_list("key").alias("prefix"), F.max("best").node.alias("anchor"))
    )


def _with_shingles(
    texts: DataFrame, candidates: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Add a ``shingles`` column to the nodes in ``candidates``."""

    def add_shingles(batches: Batches) -> Batches:
        for batch in chunk_batches(batches):
            shingle_sets = resemblance.sets(batch["text"])
            shingles = build_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                list(map(len, shingle_sets)),
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    prefiltered, _ = split_by_key_bitmap(texts, candidates.select("origin"))
    df = (
        prefiltered.dropDuplicates(["origin"]).join(candidates, "origin").drop("origin")
    )
    schema = f"{df.drop('text').schema.toDDL()}, shingles array<bigint>"
    return map_batches(df, add_shingles, schema)


def _assign_tiles(
    nodes: DataFrame, group_col: str, tile_keys: int, materialize_temp: Materialize
) -> tuple[DataFrame, DataFrame]:
    """Return ``nodes`` with a ``tile`` within their group, and each group's ``n_tiles``."""
    tile_counts = materialize_temp(
        nodes.groupBy(group_col).agg(
            F.ceil(F.sum("n_keys") / tile_keys).alias("n_tiles")
        )
    )
    df = lookup(nodes, tile_counts, group_col, spread_by=["node"])
    return (
        df.withColumn("tile", F.pmod(F.xxhash64("node"), F.col("n_tiles"))),
        tile_counts,
    )


def _assign_initial_cells(tiled_nodes: DataFrame, tile_counts: DataFrame) -> DataFrame:
    """Assign one cell per tile, adding its anchor and a sample of nodes from the previous tile."""
    replicas = tiled_nodes.filter(
        f"n_tiles > 1 AND pmod(hash(node), {GUEST_EVERY}) = 0"
    )
    assignments = (
        tiled_nodes.select("node", "anchor", "tile")
        .union(replicas.selectExpr("node", "anchor", "(tile + 1) % n_tiles"))
        .union(
            tile_counts.selectExpr(
                "anchor", "anchor", "explode(sequence(0, n_tiles - 1))"
            )
        )
    )
    return assignments.selectExpr(
        "node", "array(anchor, tile) cell", "node side", "node component"
    )


def _find_unresolved_postings(
    tiled_nodes: DataFrame, components: DataFrame, materialize_temp: Materialize
) -> DataFrame:
    """Return the entries of posting lists that span multiple cells and multiple components."""
    postings = materialize_temp(
        tiled_nodes.join(components, "node", "left").selectExpr(
            "node",
            "n_keys",
            "array(anchor, tile) AS met_in",
            "coalesce(component, node) AS component",
            f"if(size >= {SETTLED_NODES}, array(component, 1L), array(anchor, 0L)) AS home",
            "explode(prefix) AS key",
        )
    )
    is_unresolved = F.expr(
        "min(met_in) != max(met_in) AND min(component) != max(component) AS open"
    )
    unresolved_keys = materialize_temp(
        postings.groupBy("key").agg(is_unresolved).filter("open").drop("open")
    )
    return lookup(postings, unresolved_keys, "key", spread_by=["node"])


def _later_seats(
    postings: DataFrame, tile_keys: int, materialize_temp: Materialize
) -> DataFrame:
    """Assign one cell per tile pair, limited to nodes sharing a key with the other tile's group."""
    nodes = postings.drop("key").distinct()
    tiled_nodes, tile_counts = _assign_tiles(
        materialize_temp(nodes), "home", tile_keys, materialize_temp
    )
    key_groups = materialize_temp(postings.selectExpr("key", "home AS host").distinct())
    probes = lookup(postings, key_groups, "key", spread_by=["node"])
    probes = materialize_temp(
        probes.filter("host != home OR home[1] = 0").select("node", "host").distinct()
    )
    probes = lookup(
        probes, tile_counts.toDF("host", "host_tiles"), "host", spread_by=["node"]
    )
    return (
        tiled_nodes.join(probes, "node")
        .selectExpr("*", "explode(sequence(0, host_tiles - 1)) AS host_tile")
        .selectExpr(
            "*", "array_append(home, tile) own", "array_append(host, host_tile) other"
        )
        .selectExpr(
            "node",
            "concat(least(own, other), greatest(own, other)) AS cell",
            "if(own = other, xxhash64(met_in), bigint(own < other)) AS side",
            "component",
        )
    )


def _compare_within_cells(
    shingled_nodes: DataFrame, assignments: DataFrame, resemblance: Resemblance
) -> DataFrame:
    df = shingled_nodes.select(
        "node", "degree", "signature", "prefix", "shingles"
    ).join(assignments, "node")
    return map_groups(
        df, "cell", lambda cell: find_spanning_edges(cell, resemblance), EDGE_SCHEMA
    )


def _find_components(
    shingled_nodes: DataFrame,
    resemblance: Resemblance,
    tile_keys: int,
    materialize_temp: Materialize,
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near-duplicate."""
    nodes = shingled_nodes.select("node", "anchor", "prefix", "n_keys")
    tiled_nodes, tile_counts = _assign_tiles(
        nodes, "anchor", tile_keys, materialize_temp
    )
    tiled_nodes = materialize_temp(tiled_nodes)
    edges = materialize_temp(
        _compare_within_cells(
            shingled_nodes,
            _assign_initial_cells(tiled_nodes, tile_counts).distinct(),
            resemblance,
        )
    )
    components = materialize_temp(connected_components(edges))
    postings = materialize_temp(
        _find_unresolved_postings(tiled_nodes, components, materialize_temp)
    )
    if postings.isEmpty():
        return components
    extra_edges = _compare_within_cells(
        shingled_nodes, _later_seats(postings, tile_keys, materialize_temp), resemblance
    )
    return connected_components(edges.union(extra_edges))


def find_near_copies(
    docs: DataFrame,
    resemblance: Resemblance = Resemblance(),
    tile_keys: int = TILE_KEYS,
) -> DataFrame:
    """Group documents that are near-duplicates, directly or transitively.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. Each output row has
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group), ``kept`` (whether
    the row has that id), ``group_size`` and ``origin``.

    Null texts and texts without words have no shingles and match nothing. Duplicate rows fall into
    one group and get the same result. Rows that share only an id are separate documents. A null id
    is the smallest only if its group has no other id. Other columns are ignored.
    """
    texts = select_texts(docs)
    with use_small_batches(docs.sparkSession), brief_scratch(
        docs.sparkSession
    ) as materialize_temp:
        signatures = materialize_temp(_compute_signatures(texts, resemblance))
        duplicates = materialize_temp(
            _find_identical_sets(signatures, materialize_temp)
        )
        nodes = prefiltered_anti_join(
            signatures.filter("n_shingles > 0"), duplicates, "node"
        )
        prefixes = materialize_temp(
            _build_prefixes(nodes, resemblance.min_collisions, materialize_temp)
        )
        n_keys = (F.col("n_shingles") + 2 * resemblance.coordinates).alias("n_keys")
        node_attrs = signatures.select("node", "origin", "signature", n_keys)
        candidates = materialize_temp(
            prefiltered_join(
                node_attrs,
                materialize_temp(_assign_anchors(prefixes, materialize_temp)),
                "node",
            )
        )
        shingled_nodes = materialize_temp(
            _with_shingles(texts, candidates, resemblance)
        )
        components = _find_components(
            shingled_nodes, resemblance, tile_keys, materialize_temp
        )

        df = signatures.select("node", "origin", "n_shingles").join(
            duplicates, "node", "left"
        )
        df = materialize_temp(df.withColumn("first", F.coalesce("first", "node")))
        component_lookup = materialize_temp(
            components.selectExpr("node AS first", "component")
        )
        df = lookup(df, component_lookup, "first", "left", spread_by=["node"])
        df = materialize_temp(
            df.withColumn("component", F.coalesce("component", "first"))
        )
        aggregates = F.min("origin.doc_id").alias("component_id"), F.count("*").alias(
            "group_size"
        )
        groups = df.groupBy("component").agg(*aggregates)
        df = lookup(df, groups, "component", spread_by=["node"])
        kept_expr = "origin.doc_id <=> component_id AS kept"
        columns = (
            "origin.doc_id",
            "n_shingles",
            "component_id",
            kept_expr,
            "group_size",
            "origin",
        )
        return materialize(df.selectExpr(*columns))


def drop_near_copies(
    docs: DataFrame, resemblance: Resemblance = Resemblance()
) -> DataFrame:
    """Return the original rows of ``docs`` that ``find_near_copies`` keeps, deduplicated."""
    duplicates = materialize(
        find_near_copies(docs, resemblance).filter("group_size > 1")
    )
    representatives = materialize(duplicates.filter("kept").select("origin").distinct())
    df = wrap_rows(docs, origin())
    deduplicated = prefiltered_join(df, representatives).dropDuplicates(["origin"])
    return (
        prefiltered_anti_join(df, duplicates)
        .unionByName(deduplicated)
        .select("whole.*")
    )
