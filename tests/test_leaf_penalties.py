"""Tests for leaf values, checked against closed-form ridge regression and optimality conditions."""

import json
import subprocess
import sys
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.linalg import Vectors

from panelcast.models import leaf_moves, leaf_values
from panelcast.models.fitting import Model, fit_model, refresh_leaves
from panelcast.models.presets import BoostingParams
from tests.support import column

BOOSTING_PARAMS = BoostingParams(
    n_estimators=3, max_depth=2, learning_rate=0.5, joint_leaves=True
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 200, 1, 2).selectExpr(
        "id",
        "id % 17 AS a",
        "sin(id) AS b",
        "500 + a * a + 40 * b + hash(id) % 9 AS sales",
    )


@pytest.fixture(params=["one pass", "a pass per step"])
def either_solver(request, monkeypatch):
    if request.param != "one pass":
        monkeypatch.setattr(leaf_values, "NORMAL_EQUATION_LEAVES", 0)


def build_design_matrix(model, df):
    """Return the leaf indicator matrix, in the model's leaf value order, and the centred labels."""
    trees = model.pipeline.stages[-1]
    records = df.orderBy("id").collect()
    leaf_indices = np.array(
        [trees.predictLeaf(Vectors.dense(row.a, row.b)) for row in records]
    )
    leaves = [
        (tree, leaf)
        for tree, tree_leaves in enumerate(leaf_indices.T)
        for leaf in np.unique(tree_leaves)
    ]
    labels = np.array([row.sales for row in records])
    indicators = np.array(
        [leaf_indices[:, tree] == leaf for tree, leaf in leaves], float
    ).T
    assert indicators.shape[1] == (trees.totalNumNodes + model.n_trees) / 2
    return indicators, labels - labels.mean()


def test_l2_penalty_matches_closed_form_ridge_after_reload(
    spark, rows, either_solver, tmp_path
):
    fit_model(rows, ["a", "b"], "sales", replace(BOOSTING_PARAMS, reg_lambda=30)).save(
        spark, str(tmp_path)
    )
    model = Model.load(spark, str(tmp_path))
    x, y = build_design_matrix(model, rows)
    ridge = np.linalg.solve(x.T @ x + 30 * np.eye(x.shape[1]), x.T @ y)
    np.testing.assert_allclose(model.leaves.values, ridge, atol=1e-3)
    predicted = column(model.predict(rows, "p"), "p", "id")
    np.testing.assert_allclose(predicted, model.leaves.base + x @ ridge, atol=1e-3)


def test_l1_penalty_zeroes_only_leaves_with_gradient_within_threshold(
    rows, either_solver
):
    model = fit_model(
        rows, ["a", "b"], "sales", replace(BOOSTING_PARAMS, reg_alpha=400, reg_lambda=5)
    )
    (x, y), values = build_design_matrix(model, rows), model.leaves.values
    neg_gradient = x.T @ (y - x @ values) - 5 * values
    is_zero = values == 0
    assert (
        0 < is_zero.sum() < len(values) and (np.abs(neg_gradient[is_zero]) <= 400).all()
    )
    np.testing.assert_allclose(
        neg_gradient[~is_zero], 400 * np.sign(values[~is_zero]), rtol=1e-3
    )


def test_zero_penalty_gives_minimum_norm_least_squares_solution(rows):
    model = fit_model(rows, ["a", "b"], "sales", replace(BOOSTING_PARAMS, reg_lambda=0))
    min_norm_solution = np.linalg.lstsq(*build_design_matrix(model, rows))[0]
    np.testing.assert_allclose(model.leaves.values, min_norm_solution, atol=1e-2)


def test_sequential_fit_matches_closed_form_on_residuals_with_shrinkage(
    rows, monkeypatch
):
    monkeypatch.setattr(leaf_values, "TREES_PER_CHECKPOINT", 2)
    params = replace(
        BOOSTING_PARAMS,
        learning_rate=0.25,
        joint_leaves=False,
        reg_alpha=600,
        reg_lambda=5,
    )
    model = fit_model(rows, ["a", "b"], "sales", params)
    (x, residuals), expected = build_design_matrix(model, rows), []
    for indicators, rate in zip(np.split(x, 3, axis=1), (1, 0.5, 0.5), strict=True):
        residual_sums = indicators.T @ residuals
        expected.append(
            rate
            * (residual_sums - residual_sums.clip(-600, 600))
            / (indicators.sum(axis=0) + 5)
        )
        residuals = residuals - indicators @ expected[-1]
    np.testing.assert_allclose(model.leaves.by_tree, expected, atol=1e-9)
    errors_df = model.predict(rows, "p").selectExpr("id", "sales - p AS error")
    assert column(errors_df, "error", "id") == pytest.approx(residuals)


@pytest.mark.parametrize(("leaves_per_pass", "passes"), [(1024, 1), (21, 3), (1, 7)])
def test_leaf_updates_batched_over_trees_and_penalties_match_sequential_updates(
    spark, monkeypatch, leaves_per_pass, passes
):
    rng = np.random.default_rng(3)
    leaf_counts = [5, 1, 7, 2, 7, 3, 4]
    rates = rng.uniform(0.1, 1, 7)
    penalties = [(0, 0), (0, 30), (9, 2)]
    # Leave the last leaf of each seven-leaf tree empty.
    leaves = rng.integers(0, np.minimum(leaf_counts, 6), (300, 7))
    residuals = rng.normal(leaves[:, :3] - leaves[:, 4:], 1)
    records = [*zip(leaves.tolist(), residuals.tolist())]
    df = spark.createDataFrame(
        records, "leaves array<int>, residuals array<double>"
    ).coalesce(3)
    monkeypatch.setattr(leaf_moves, "LEAVES_PER_PASS", leaves_per_pass)
    monkeypatch.setattr(df, "mapInArrow", Mock(wraps=df.mapInArrow))
    updates = leaf_moves.compute_leaf_updates(df, leaf_counts, rates, penalties)
    assert df.mapInArrow.call_count == passes
    for penalty_index, ((reg_alpha, reg_lambda), residual) in enumerate(
        zip(penalties, residuals.T, strict=True)
    ):
        for tree, leaf in (
            (tree, leaf)
            for tree, n_leaves in enumerate(leaf_counts)
            for leaf in range(n_leaves)
        ):
            mask = leaves[:, tree] == leaf
            thresholded_sum = np.sign(residual[mask].sum()) * max(
                abs(residual[mask].sum()) - reg_alpha, 0
            )
            update = (
                rates[tree] * thresholded_sum / (mask.sum() + reg_lambda)
                if mask.any()
                else 0
            )
            assert updates[tree][leaf, penalty_index] == pytest.approx(
                update, abs=1e-10
            )
            residual[mask] -= update


def test_executor_functions_unpickle_without_package_installed():
    script = "import pickle, sys; sys.modules['panelcast'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps([leaf_moves.path_sums, leaf_moves.by_position])
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)


def test_sequential_fit_with_zero_penalty_preserves_original_predictions(rows):
    params = replace(BOOSTING_PARAMS, joint_leaves=False, reg_alpha=0)
    model = fit_model(rows, ["a", "b"], "sales", params)
    predictions_df = replace(model, leaves=None).predict(
        model.predict(rows, "p"), "grown"
    )
    assert predictions_df.selectExpr("max(abs(p - grown))").first()[0] < 1e-9


def test_learning_curve_uses_regularized_leaf_values(rows):
    model = fit_model(
        rows,
        ["a", "b"],
        "sales",
        replace(BOOSTING_PARAMS, joint_leaves=False, reg_lambda=90),
    )
    x, y = build_design_matrix(model, rows)
    staged_preds = np.cumsum(
        [
            indicators @ w
            for indicators, w in zip(np.split(x, 3, axis=1), model.leaves.by_tree)
        ],
        0,
    )
    assert model.rmse_by_tree_count(rows) == pytest.approx(
        ((y - staged_preds) ** 2).mean(axis=1) ** 0.5
    )


@pytest.mark.parametrize("grown_under", [None, 20])
def test_refresh_leaves_matches_closed_form_update_on_new_rows(rows, grown_under):
    params = replace(
        BOOSTING_PARAMS, learning_rate=0.25, joint_leaves=False, reg_lambda=grown_under
    )
    model = fit_model(rows, ["a", "b"], "sales", params)
    before = np.array(
        model.predict(rows, "p").orderBy("id").select("a", "sales", "p").collect()
    )
    (a, sales, expected), (x, _) = before.T, build_design_matrix(model, rows)
    for indicators, rate in zip(np.split(x, 3, axis=1), (1, 0.5, 0.5), strict=True):
        residual_sums = indicators[a < 6].T @ (1.1 * sales - expected)[a < 6]
        expected += indicators @ (
            rate
            * (residual_sums - residual_sums.clip(-40, 40))
            / (indicators[a < 6].sum(axis=0) + 5)
        )
    new_df = rows.filter("a < 6").withColumn("sales", rows.sales * 1.1)
    refreshed = refresh_leaves(
        model, new_df, replace(params, reg_alpha=40, reg_lambda=5)
    )
    assert column(refreshed.predict(rows, "p"), "p", "id") == pytest.approx(expected)
    assert refreshed.n_train == 200 + (a < 6).sum()
    unchanged = refresh_leaves(refreshed, rows.limit(0), params)
    np.testing.assert_array_equal(unchanged.leaves.values, refreshed.leaves.values)


@pytest.mark.parametrize("size", [1, 30])
def test_constant_target_is_predicted_by_intercept_only(spark, size):
    constant_df = spark.range(size).selectExpr("id", "0.1d AS sales")
    model = fit_model(
        constant_df,
        ["id"],
        "sales",
        replace(BOOSTING_PARAMS, reg_alpha=1, reg_lambda=1),
    )
    assert column(model.predict(constant_df, "p"), "p", "id") == pytest.approx(
        [0.1] * size
    )


def test_penalty_params_accept_aliases_and_reject_negative_values():
    params = BOOSTING_PARAMS.override({"lambda_l1": 0.5, "l2_leaf_reg": 3})
    assert (
        params == replace(BOOSTING_PARAMS, reg_alpha=0.5, reg_lambda=3)
        and not BOOSTING_PARAMS.has_leaf_penalties
    )
    with pytest.raises(ValueError, match="negative"):
        BOOSTING_PARAMS.override({"reg_alpha": -1})


def test_penalty_grid_stores_one_residual_per_row(rows, monkeypatch):
    model = fit_model(rows, ["a", "b"], "sales", BOOSTING_PARAMS)
    monkeypatch.setattr(leaf_values, "staged", Mock(wraps=leaf_values.staged))
    grid = [(0, reg_lambda) for reg_lambda in range(20)]
    leaf_models = leaf_values.LeafValueModel.fit_each(
        model.trees, model.layout.assemble(rows), grid
    )
    (staged_df,) = leaf_values.staged.call_args.args
    assert staged_df.selectExpr("max(size(residuals))").first()[0] == 1
    assert len({leaf_model.values[0] for leaf_model in leaf_models}) == 20


def test_joint_solver_input_does_not_grow_with_duplicate_training_rows(
    rows, monkeypatch
):
    model = fit_model(rows, ["a", "b"], "sales", BOOSTING_PARAMS)
    row_counts = []
    original_fit = leaf_values.LinearRegression.fit

    def count_rows_and_fit(estimator, df):
        row_counts.append(df.count())
        return original_fit(estimator, df)

    monkeypatch.setattr(leaf_values.LinearRegression, "fit", count_rows_and_fit)
    model_1x, model_10x = (
        leaf_values.LeafValueModel.fit(
            model.trees,
            model.layout.assemble(
                rows.selectExpr("*", f"explode(sequence(1, {copies}))")
            ),
            replace(BOOSTING_PARAMS, reg_lambda=3 * copies),
        )
        for copies in (1, 10)
    )
    assert row_counts[0] == row_counts[1] < 200
    np.testing.assert_allclose(model_10x.values, model_1x.values, atol=1e-6)
