"""Gradient boosting for datasets too large for MLlib to keep in memory.

MLlib caches several objects per row for each fit. This module grows trees by the same rules from
stored ``BinnedRows``, with one pass per level, then loads them as a standard MLlib model. Only the
random sampling of rows and features differs, as it does in MLlib when the partitioning changes.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import replace
from typing import Any

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql.functions import array_repeat, lit

from panelcast.models.binned_rows import BinnedRows, Node
from panelcast.models.presets import BoostingParams
from panelcast.sources import files
from panelcast.sources.scratch import ensure_checkpoint_dir
from panelcast.sources.tables import create_single_partition_df

# Trees between residual checkpoints. Each pass evaluates the trees added since the last checkpoint.
TREES_PER_STORE = 8

# Relative tolerance below which a difference between two means is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12


def fit_boosted_trees(
    rows: BinnedRows,
    features: Sequence[int],
    params: BoostingParams,
    regressor: GBTRegressor,
    loss_callback: Callable[[float], None] | None = None,
) -> GBTRegressionModel:
    """Fit trees using ``params`` and return a model with the regressor's columns and parameters.

    ``features`` holds the indices of the model's features in ``rows``, which may contain others.
    After each tree, ``loss_callback`` receives the sum of squared residuals over all rows.
    """
    trees = []
    num_applied = 0
    best_error = math.inf
    best_num_trees = params.n_estimators
    with ExitStack() as stack:
        for tree_index in range(params.n_estimators):
            if tree_index - num_applied == TREES_PER_STORE:
                with stack.pop_all():
                    rows, num_applied = (
                        stack.enter_context(rows.after(trees[num_applied:])),
                        tree_index,
                    )
            trees.append(
                _grow_tree(rows, features, trees[num_applied:], params, tree_index)
            )
            if loss_callback:
                loss_callback(rows.error(trees[num_applied:]))
            if params.validation_fraction:
                error = rows.held_back_error(trees[num_applied:])
                if error > best_error:
                    break
                if error < best_error:
                    best_error, best_num_trees = error, len(trees)
    return _to_mllib_model(trees[:best_num_trees], rows, features, regressor)


def _grow_tree(
    rows: BinnedRows,
    features: Sequence[int],
    prior_trees: Sequence[Node],
    params: BoostingParams,
    tree_index: int,
) -> Node:
    """Grow the next tree, deriving each larger child's histogram by histogram subtraction."""
    # Trees after the first fit the squared-error gradient: twice the residual, four times the gain.
    root = Node(2 * params.learning_rate if tree_index else 1.0)
    seed = [params.seed % 2**64, tree_index]
    params = replace(
        params, min_split_gain=params.min_split_gain / (4 if tree_index else 1)
    )
    rng = np.random.default_rng([0, *seed])
    num_features = len(features)

    def compute_histograms(leaves: Sequence[Node]) -> np.ndarray:
        return rows.histograms(
            [*prior_trees, root], leaves, params.subsample, [1, *seed]
        )

    (root_hist,) = compute_histograms([root])
    root.rows, total = root_hist[:, : rows.sizes[0]].sum(axis=1)
    root.mean, level = total / max(root.rows, 1), [(root, root_hist)]
    for depth in range(1, params.max_depth + 1):
        for node, hist in level:
            sampled = rng.permutation(num_features)[
                : math.ceil(params.colsample_bytree * num_features)
            ]
            _split_node(
                node, hist, [features[i] for i in sorted(sampled)], rows, params
            )
        parents = [(node, hist) for node, hist in level if node.children]
        if not parents or depth == params.max_depth:
            break
        pairs = [
            sorted(node.children, key=lambda child: child.rows) for node, _ in parents
        ]
        smaller_hists, level = compute_histograms([smaller for smaller, _ in pairs]), []
        for pair, (_, hist), smaller_hist in zip(
            pairs, parents, smaller_hists, strict=True
        ):
            level += zip(pair, (smaller_hist, hist - smaller_hist))
    return root


def _split_node(
    node: Node,
    histogram: np.ndarray,
    features: Sequence[int],
    rows: BinnedRows,
    params: BoostingParams,
) -> None:
    """Apply the valid split, if any, that most reduces the node's mean squared error."""
    feature_hists = np.split(histogram, np.cumsum(rows.sizes)[:-1], axis=1)
    min_child_rows = max(1, math.ceil(params.min_child_weight))
    for feature in features:
        (counts, sums), order = feature_hists[feature], np.arange(rows.sizes[feature])
        if feature not in rows.thresholds:
            means = np.where(counts > 0, sums / np.maximum(counts, 1), np.inf)
            order = means.argsort(kind="stable")
        left = feature_hists[feature][:, order].cumsum(axis=1)
        sizes, totals = np.stack([left, left[:, -1:] - left], axis=1)
        means = totals / np.maximum(sizes, 1)
        mean_diff = np.abs(means[0] - means[1])
        gains = sizes.prod(axis=0) * (mean_diff / max(node.rows, 1)) ** 2
        is_valid = (counts[order] > 0) & (sizes.min(axis=0) >= min_child_rows)
        is_valid &= (gains >= params.min_split_gain) & (
            mean_diff > _ROUNDING_TOLERANCE * np.abs(means[0])
        )
        best_split = np.where(is_valid, gains, -1).argmax()
        if is_valid[best_split] and gains[best_split] > node.gain:
            node.gain, node.split_input = gains[best_split], feature
            node.goes_left = order.argsort() <= best_split
            child_stats = zip(sizes[:, best_split], means[:, best_split])
            node.children = tuple(Node(node.rate, *stats) for stats in child_stats)


def _to_mllib_model(
    trees: Sequence[Node],
    rows: BinnedRows,
    features: Sequence[int],
    regressor: GBTRegressor,
) -> GBTRegressionModel:
    """Convert the trees via a template model, since MLlib only loads trees from a saved model."""
    spark = rows.blocks.sparkSession
    step_size = regressor.getStepSize()
    zeros = array_to_vector(array_repeat(lit(0.0), len(features)))
    columns = {regressor.getFeaturesCol(): zeros, regressor.getLabelCol(): lit(0.0)}
    template = regressor.fit(
        spark.range(0, 2, 1, 1).withColumns(columns), {regressor.maxIter: 1}
    )
    with files.temporary_folder(spark, ensure_checkpoint_dir(spark)) as folder:
        template.save(f"{folder}/blank")
        metadata = json.loads(spark.read.text(f"{folder}/blank/metadata").first()[0])
        metadata["numTrees"] = len(trees)
        metadata["paramMap"]["maxIter"] = regressor.getMaxIter()
        metadata_df = create_single_partition_df(
            spark, [{"value": json.dumps(metadata)}], "value string"
        )
        metadata_df.write.text(f"{folder}/grown/metadata")

        trees_df = spark.read.parquet(f"{folder}/blank/treesMetadata")
        tree_metadata, node_rows, tree_rows = trees_df.first()[1], [], []
        for tree_id, tree in enumerate(trees):
            tree_rows.append(
                dict(
                    zip(
                        trees_df.columns,
                        (tree_id, tree_metadata, step_size if tree_id else 1.0),
                    )
                )
            )
            records = _iter_node_records(tree, rows, features, 2 if tree_id else 1)
            node_rows += [{"treeID": tree_id, "nodeData": record} for record in records]
        for name, records in (("treesMetadata", tree_rows), ("data", node_rows)):
            schema = spark.read.parquet(f"{folder}/blank/{name}").schema.toDDL()
            create_single_partition_df(spark, records, schema).write.parquet(
                f"{folder}/grown/{name}"
            )
        return GBTRegressionModel.load(f"{folder}/grown")


def _iter_node_records(
    root: Node, rows: BinnedRows, features: Sequence[int], scale: int
) -> Iterator[dict[str, Any]]:
    """Yield node records breadth-first. Impurity is NaN because gains are computed without it."""
    nodes = [root]
    for node_id, node in enumerate(nodes):
        feature = node.split_input
        left = -1
        right = -1
        split_values = []
        num_categories = -1
        if node.children:
            left, right = len(nodes), len(nodes) + 1
            nodes += node.children
            if feature in rows.thresholds:
                split_values = [rows.thresholds[feature][node.goes_left.sum() - 1]]
            else:
                split_values = np.flatnonzero(node.goes_left)
                num_categories = rows.sizes[feature]
        yield {
            "id": node_id,
            "prediction": scale * node.mean,
            "impurity": math.nan,
            "impurityStats": [node.rows, scale * node.mean * node.rows, math.nan],
            "rawCount": int(node.rows),
            "gain": scale**2 * node.gain if node.children else -1.0,
            "leftChild": left,
            "rightChild": right,
            "split": {
                "featureIndex": features.index(feature) if node.children else -1,
                "leftCategoriesOrThreshold": [*map(float, split_values)],
                "numCategories": num_categories,
            },
        }
