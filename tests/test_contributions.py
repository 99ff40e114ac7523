"""Tests for feature contributions, checked against a traversal of MLlib's tree debug strings."""

import re
from dataclasses import replace

import numpy as np
import pytest

from panelcast.models.contributions import with_contributions
from panelcast.models.fitting import fit_model
from panelcast.models.presets import BoostingParams
from tests.support import column

FEATURE_COLUMNS = ["a", "b", "unused"]
BOOSTING_PARAMS = BoostingParams(
    n_estimators=3, max_depth=3, learning_rate=0.3, min_child_weight=25
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 200, 1, 2).selectExpr(
        "id",
        "id % 17 AS a",
        "sin(id) AS b",
        "0 AS unused",
        "a * a + 90 * b + 3 * a * b AS sales",
    )


def parse_tree_splits(tree):
    """Yield (feature index, threshold) for each split and None for each leaf, in preorder."""
    for split in re.finditer(
        r"If \(feature (\d+) <= (\S+)\)|Predict", tree.toDebugString
    ):
        yield split[1] and (int(split[1]), float(split[2]))


def reference_leaf_masks(splits, x, node_mask):
    """Return a boolean row mask for each leaf of the next subtree in ``splits``."""
    if not (split := next(splits)):
        return [node_mask]
    goes_left = x[:, split[0]] <= split[1]
    return reference_leaf_masks(
        splits, x, node_mask & goes_left
    ) + reference_leaf_masks(splits, x, node_mask & ~goes_left)


def reference_contributions(splits, x, values, node_mask):
    """Sum the changes in mean leaf value over the next subtree, per row and split feature."""
    contributions = np.zeros_like(x)
    if split := next(splits):
        goes_left = x[:, split[0]] <= split[1]
        for child_mask in (node_mask & goes_left, node_mask & ~goes_left):
            contributions[child_mask, split[0]] += (
                values[child_mask].mean() - values[node_mask].mean()
            )
            contributions += reference_contributions(splits, x, values, child_mask)
    return contributions


@pytest.mark.parametrize("reg_lambda", [None, 40])
def test_contributions_match_change_in_mean_at_each_split(rows, reg_lambda):
    model = fit_model(
        rows, FEATURE_COLUMNS, "sales", replace(BOOSTING_PARAMS, reg_lambda=reg_lambda)
    )
    result = with_contributions(model, model.predict(rows, "p")).toArrow().to_pandas()
    x, expected = result[FEATURE_COLUMNS].to_numpy(float), 0
    for tree_index, (tree, weight) in enumerate(
        zip(model.trees.trees, model.trees.treeWeights)
    ):
        leaf_masks = reference_leaf_masks(
            parse_tree_splits(tree), x, np.ones(len(x), bool)
        )
        mllib_values = weight * np.array(
            re.findall(r"Predict: (\S+)", tree.toDebugString), float
        )
        values = np.transpose(leaf_masks) @ (
            model.leaves.by_tree[tree_index] if model.leaves else mllib_values
        )
        expected += reference_contributions(
            parse_tree_splits(tree), x, values, np.ones(len(x), bool)
        )
    contributions = result[[f"from_{name}" for name in FEATURE_COLUMNS]]
    np.testing.assert_allclose(contributions, expected, atol=1e-9)
    np.testing.assert_allclose(
        result.base + contributions.sum(axis=1), result.p, atol=1e-9
    )
    assert [*result.main_input] == [
        FEATURE_COLUMNS[index] for index in np.abs(expected).argmax(axis=1)
    ]
    assert set(result.main_input) == {"a", "b"}


def test_contributions_handle_single_leaf_trees_and_empty_input(rows):
    model = fit_model(
        rows, ["unused"], "sales", replace(BOOSTING_PARAMS, n_estimators=1)
    )
    result = (
        with_contributions(model, rows)
        .select("base", "main_input", "from_unused")
        .distinct()
    )
    assert result.collect() == [
        (pytest.approx(rows.selectExpr("avg(sales)").first()[0]), None, 0)
    ]
    assert with_contributions(model, rows.limit(0)).collect() == []


def test_main_input_is_computed_without_higher_order_functions(rows):
    result = with_contributions(
        fit_model(rows, FEATURE_COLUMNS, "sales", BOOSTING_PARAMS), rows
    )
    assert (
        "lambdafunction" not in result._jdf.queryExecution().optimizedPlan().toString()
    )
    for row in result.collect():
        assert row.main_input == max(
            FEATURE_COLUMNS, key=lambda name: abs(row[f"from_{name}"])
        )
