"""Connected components of a near-duplicate graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from panelcast.operators.lookups import Lookup
from panelcast.sources.scratch import checkpoint

LINK_SCHEMA = "node long, other long"

_LINKS_PER_TASK = 2_000_000
_MAX_PENDING_LINKS = 1_000_000


class LocalForest:
    """Union-find that reduces a batch's edges to a spanning forest, with fewer edges than rows."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = nodes
        self._root = np.arange(len(nodes))
        self._pending: list[np.ndarray] = []
        self._waiting = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge between each pair of row indices in ``left`` and ``right``."""
        self._pending.append(np.stack([left, right]))
        self._waiting += len(left)
        if self._waiting > _MAX_PENDING_LINKS:
            self._merge()

    def unconnected(self, pairs: np.ndarray) -> np.ndarray:
        """Return the index pairs (one per column) that are not yet in the same component."""
        self._merge()
        return pairs[:, self._root[pairs[0]] != self._root[pairs[1]]]

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the component's first row."""
        self._merge()
        non_roots = np.flatnonzero(self._root != np.arange(len(self._root)))
        endpoints = {
            "node": self._nodes[non_roots],
            "other": self._nodes[self._root[non_roots]],
        }
        return pa.record_batch(endpoints)

    def _merge(self) -> None:
        root = self._root
        pairs = root[
            np.concatenate([np.empty((2, 0), np.int64), *self._pending], axis=1)
        ]
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            pairs = root[pairs]
        self._root, self._pending, self._waiting = root, [], 0


def connected_components(links: DataFrame) -> Lookup:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    In each iteration, a node takes its smallest neighbour as its parent. That edge is redirected
    to the grandparent, and every other edge to the parents of its endpoints, halving path lengths
    until only star graphs remain. No task collects a whole component: parents are computed by
    partial aggregation, and edges of high-degree nodes use a broadcast or salted join. Every
    iteration is checkpointed.
    """
    node, other = col("node"), col("other")
    ordered = [greatest(node, other).alias("node"), least(node, other).alias("other")]
    edges = checkpoint(links.filter(node != other).select(*ordered))
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, edges.count() // _LINKS_PER_TASK)
    edges = edges.coalesce(n_tasks)
    while True:
        parents = Lookup.of(
            edges.groupBy("node").agg(F.min(other).alias("root")).coalesce(n_tasks)
        )
        joined = parents.attach(edges.select("node", "other"), ["node"], ["other"])
        joined = parents.named("other", "above").attach(joined, ["other"], ["node"])
        is_parent_edge = other == col("root")
        if joined.filter(~is_parent_edge | col("above").isNotNull()).count() == 0:
            return parents
        rewired = joined.select(
            when(is_parent_edge, node).otherwise(col("root")).alias("node"),
            coalesce("above", "other").alias("other"),
        )
        edges = checkpoint(
            rewired.filter(node != other).select(*ordered).distinct().coalesce(n_tasks)
        )
