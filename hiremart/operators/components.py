"""Connected components by iterative graph contraction.

After Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
Each iteration merges every node into one neighbour, which shrinks even a long chain by a constant
factor, and is materialized before the next. Components and adjacency lists are never collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.operators.joins import lookup
from hiremart.sources.scratch import materialize

# Once the graph has at most this many edges (16 MB of ids), it is solved in a single task.
MAX_FINAL_EDGES = 1_000_000


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct())


def _contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract the graph once, returning the node-to-target mapping and the new edges.

    A node's ``target`` is the node with the lowest hash among itself and its neighbours.
    """
    neighbours = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, target)")
    min_hash_target = F.expr(f"min_by(target, xxhash64(target, {seed})) AS target")
    targets = materialize(neighbours.groupBy("node").agg(min_hash_target))
    remapped = edges
    for endpoint, other in ("ab", "ba"):
        mapping = targets.withColumnRenamed("node", endpoint)
        remapped = lookup(
            remapped, mapping, endpoint, spread_by=[other], sample_from=edges
        )
        remapped = remapped.withColumnRenamed("target", f"new_{endpoint}")
    return targets, _normalize_edges(remapped.selectExpr("new_a AS a", "new_b AS b"))


def _assign_roots(edges: DataFrame) -> DataFrame:
    """Label each node with its component's ``root``. The graph must fit in a single task."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [np.stack([batch["a"], batch["b"]]) for batch in batches]
        if not chunks:
            return
        nodes, endpoints = np.unique(np.hstack(chunks), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})

    return edges.coalesce(1).mapInArrow(find_roots, "node bigint, root bigint")


def connected_components(
    edges: DataFrame, final_edges: int = MAX_FINAL_EDGES
) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest node id) and the component's ``size``.

    ``edges`` has the bigint columns ``a`` and ``b``. Edges are undirected and may be duplicated.
    Nodes that only have self-loops are omitted.
    """
    edges = _normalize_edges(edges)
    contractions = []
    while edges.count() > final_edges:
        targets, edges = _contract(edges, seed=len(contractions))
        contractions.append(targets)
    roots = materialize(_assign_roots(edges))
    for targets in reversed(contractions):
        target_roots = roots.withColumnRenamed("node", "target")
        joined = lookup(targets, target_roots, "target", "left", spread_by=["node"])
        roots = materialize(joined.selectExpr("node", "coalesce(root, target) AS root"))
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, components, "root", spread_by=["node"]).drop("root")
