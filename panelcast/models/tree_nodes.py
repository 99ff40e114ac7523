"""Node data for fitted trees, which MLlib exposes to Python only through a saved model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from panelcast.sources import files
from panelcast.sources.scratch import ensure_checkpoint_dir

_NODE_FIELDS = (
    "id",
    "leftChild",
    "rightChild",
    "split.featureIndex",
    "rawCount",
    "prediction",
)


@dataclass(frozen=True)
class Tree:
    """A tree's nodes, stored as parallel arrays in preorder.

    The root is its own ``parent``, and a leaf's ``split_input`` is -1. ``rows`` counts the training
    rows that reached a node. A leaf's ``value`` is its contribution to the prediction.
    """

    parent: np.ndarray
    split_input: np.ndarray
    rows: np.ndarray
    value: np.ndarray

    @property
    def leaves(self) -> np.ndarray:
        """The node ids of the leaves, in MLlib's leaf index order."""
        return np.flatnonzero(self.split_input < 0)

    def expectations(self, leaf_values: np.ndarray) -> np.ndarray:
        """Compute the mean leaf value under each node, weighted by training row count."""
        totals = np.zeros((len(self.parent), 2))
        weights = np.maximum(self.rows[self.leaves], 1)
        totals[self.leaves] = np.stack([weights * leaf_values, weights], axis=1)
        for node in range(len(totals) - 1, 0, -1):
            totals[self.parent[node]] += totals[node]
        return totals[:, 0] / totals[:, 1]


def read_trees(spark: SparkSession, model: GBTRegressionModel) -> list[Tree]:
    """Collect the model's trees. Their size is bounded by hyperparameters, not by the data."""
    with files.temporary_folder(spark, ensure_checkpoint_dir(spark)) as temp_dir:
        model.save(f"{temp_dir}/trees")
        nodes_df = spark.read.parquet(f"{temp_dir}/trees/data")
        table = nodes_df.select(
            "treeID", *(f"nodeData.{name}" for name in _NODE_FIELDS)
        ).toArrow()
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")]).drop_columns(
        "treeID"
    )
    roots = np.flatnonzero(table["id"].to_numpy() == 0)
    by_tree = zip(*(np.split(column.to_numpy(), roots[1:]) for column in table.columns))
    return [
        _build_tree(weight, nodes)
        for weight, nodes in zip(model.treeWeights, by_tree, strict=True)
    ]


def _build_tree(weight: float, nodes: tuple[np.ndarray, ...]) -> Tree:
    node_id, left, right, split_input, row_count, prediction = nodes
    parent = np.zeros_like(node_id)
    is_split = left >= 0
    parent[left[is_split]] = parent[right[is_split]] = node_id[is_split]
    return Tree(
        parent, np.where(is_split, split_input, -1), row_count, weight * prediction
    )
