"""Per-feature contributions to boosted tree predictions, based on each row's decision paths.

A node's expected value is the mean leaf value of the training rows that reached it. Each split on a
row's path changes that value, and the change is attributed to the split feature. The roots'
expected values plus all contributions therefore sum exactly to the prediction. MLlib computes the
leaf indices; tasks receive three numbers per node, and no shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, get, lit

from panelcast.models.fitting import Model
from panelcast.models.leaf_values import LeafValueModel, get_leaf_indices
from panelcast.models.tree_nodes import read_trees
from panelcast.operators.lookups import get_unused_column_name


def contribution_column(feature: str) -> str:
    """Return the name of the column holding a feature's contribution to the prediction."""
    return f"from_{feature}"


def with_contributions(model: Model, rows: DataFrame) -> DataFrame:
    """Add ``base``, ``main_input`` and a ``contribution_column`` per feature of a boosted model.

    ``base`` is constant across rows. It and the contributions sum to the model's prediction, even
    with leaf penalties. ``main_input`` is the feature with the largest absolute contribution. Ties
    go to the earlier feature, and it is null if all contributions are zero.
    """
    trees = read_trees(rows.sparkSession, model.trees)
    features = model.layout.columns
    leaf_model = model.leaves or LeafValueModel.as_grown(trees)
    n_features = len(features)
    node_means = [
        tree.expectations(values)
        for tree, values in zip(trees, leaf_model.by_tree, strict=True)
    ]
    # For each node: its parent, the parent's split feature, and the change in expected value.
    paths = [
        (
            tree.leaves,
            tree.parent,
            tree.split_input[tree.parent],
            means - means[tree.parent],
        )
        for tree, means in zip(trees, node_means, strict=True)
    ]

    @arrow_udf("each array<double>, main int")
    def compute_contributions(leaf_indices: pa.Array) -> pa.Array:
        leaf_matrix = leaf_indices.flatten().to_numpy().reshape(-1, len(paths))
        contributions = np.zeros(len(leaf_matrix) * n_features)
        offsets = np.arange(len(leaf_matrix) + 1) * n_features
        for leaf_idx, (leaf_nodes, parent, split_feature, delta) in zip(
            leaf_matrix.T, paths
        ):
            nodes = leaf_nodes[leaf_idx]
            while nodes.any():
                contributions[offsets[:-1] + split_feature[nodes]] += delta[nodes]
                nodes = parent[nodes]
        magnitudes = np.abs(contributions).reshape(-1, n_features)
        top_feature = pa.array(
            magnitudes.argmax(axis=1), pa.int32(), mask=~magnitudes.any(axis=1)
        )
        row_contributions = pa.ListArray.from_arrays(offsets, contributions)
        return pa.StructArray.from_arrays(
            [row_contributions, top_feature], ["each", "main"]
        )

    temp_col = get_unused_column_name(rows, "credits")
    contributions_col = col(temp_col)["each"]
    top_feature_col = col(temp_col)["main"]
    return (
        model.with_leaves(rows)
        .withColumn(temp_col, compute_contributions(get_leaf_indices()))
        .select(
            *rows.columns,
            lit(float(leaf_model.base + sum(means[0] for means in node_means))).alias(
                "base"
            ),
            get(lit([*features]), top_feature_col).alias("main_input"),
            *(
                contributions_col[i].alias(contribution_column(feature))
                for i, feature in enumerate(features)
            ),
        )
    )
