"""Distributed connected components by repeated graph contraction.

Each task contracts its local edges into stars: rows of (``node``, ``leader``). When tasks assign different leaders
to the same node, those leaders are connected by edges, and the resulting much smaller graph is processed recursively.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.workers import Batches, map_batches
from dockline.operators.joins import Lookup, join_lookups
from dockline.session import materialize

STAR_SCHEMA = "node long, leader long"
EDGES_PER_CONTRACTION = 1_000_000


def contract_to_stars(
    nodes: np.ndarray, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Run union-find on edges that index into ``nodes``. A component's first node is its leader; singletons are omitted."""
    parents = np.arange(len(nodes))
    for left, right in edges:
        while True:
            left = _find_roots(left, parents)
            right = _find_roots(right, parents)
            unmerged = left != right
            if not unmerged.any():
                break
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    parents = _find_roots(np.arange(len(nodes)), parents)
    is_connected = np.bincount(parents, minlength=len(nodes))[parents] > 1
    return pa.record_batch(
        {"node": nodes[is_connected], "leader": nodes[parents[is_connected]]}
    )


def connected_components(memberships: DataFrame, depth: int = 0) -> DataFrame:
    """Merge overlapping stars into one (``node``, ``component``) row per node. A component's ID is one of its nodes."""
    # The set stays small: a node has at most one leader per contraction that included it, not one per edge.
    leaders = F.sort_array(F.collect_set("leader")).alias("leaders")
    nodes = materialize(memberships.groupBy("node").agg(leaders))
    assignments = nodes.selectExpr("node", "leaders[0] AS component")
    conflicts = nodes.filter("size(leaders) > 1")
    if conflicts.isEmpty():
        return assignments
    edges = conflicts.selectExpr(
        "leaders[0] AS low", "explode(slice(leaders, 2, size(leaders))) AS high"
    ).distinct()
    contracted = map_batches(
        edges.hint("rebalance", "low"), partial(_contract_batches, depth), STAR_SCHEMA
    )
    component_mapping = connected_components(contracted, depth + 1).toDF(
        "component", "merged"
    )
    joined = join_lookups(
        assignments, [Lookup(component_mapping, ["component"])], "node"
    )
    return materialize(
        joined.selectExpr("node", "coalesce(merged, component) AS component")
    )


def _find_roots(indices: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Return the root of each index, applying path compression to ``parents`` in place."""
    while True:
        current_parents = parents[indices]
        grandparents = parents[current_parents]
        if (grandparents == current_parents).all():
            return grandparents
        parents[indices] = grandparents


def _contract_batches(depth: int, batches: Batches) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_CONTRACTION:
            yield _contract_edges(pa.concat_batches(buffer), depth)
            buffer = []
    if buffer:
        yield _contract_edges(pa.concat_batches(buffer), depth)


def _contract_edges(edges: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Contract edges, picking leaders by a hash seeded with ``depth`` so even long chains shrink by a constant factor."""
    endpoints = np.concatenate([edges["low"].to_numpy(), edges["high"].to_numpy()])
    _, first_indices, inverse = np.unique(
        _splitmix64(endpoints, depth), return_index=True, return_inverse=True
    )
    return contract_to_stars(
        endpoints[first_indices], [(inverse[: len(edges)], inverse[len(edges) :])]
    )


def _splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(multiplier)
    return mixed ^ mixed >> np.uint64(31)
