"""Tests for gradient boosting on staged, pre-binned data, using MLlib as the reference."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from panelcast.models import binned_boosting, binned_rows
from panelcast.models.fitting import (
    FIT_CACHE_BYTES,
    InputLayout,
    Model,
    fit_model,
    training_set,
)
from panelcast.models.presets import BoostingParams
from panelcast.models.tree_nodes import read_trees
from tests.support import session_conf

FEATURE_COLUMNS = ["a", "b", "family", "unused"]
BOOSTING_PARAMS = BoostingParams(
    n_estimators=3, max_depth=3, learning_rate=0.3, min_child_weight=25, max_bins=32
)
NO_CACHE_CONF = {FIT_CACHE_BYTES: "0"}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 900, 1, 2).selectExpr(
        "id",
        "id % 17 AS a",
        "sin(id) AS b",
        "format_string('F%02d', id % 11) AS family",
        "0 AS unused",
        "a * a + 90 * b + 3 * a * b + hash(family) % 99 + hash(id) % 30 AS sales",
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"max_bins": 300, "min_split_gain": 300.0},
        {"unordered_categories": True, "reg_lambda": 20.0},
        {"validation_fraction": 0.3, "learning_rate": 1.0},
    ],
)
def test_binned_boosting_matches_mllib(spark, rows, changes, monkeypatch, tmp_path):
    monkeypatch.setattr(binned_boosting, "TREES_PER_STORE", 2)
    monkeypatch.setattr(binned_rows, "BLOCK_ROWS", 200)
    params = replace(BOOSTING_PARAMS, **changes)
    expected = fit_model(rows, FEATURE_COLUMNS, "sales", params)
    with session_conf(
        spark, NO_CACHE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        fit_model(rows, FEATURE_COLUMNS, "sales", params).save(spark, str(tmp_path))
    model = Model.load(spark, str(tmp_path))
    assert (model.n_trees, model.n_train) == (expected.n_trees, 900)
    assert model.importances() == pytest.approx(expected.importances())
    scoring_df = rows.union(
        rows.withColumns({"b": col("b") + 0.03, "family": lit("unseen")})
    )
    predictions = np.array(
        expected.predict(model.predict(scoring_df, "p"), "q").select("p", "q").collect()
    )
    np.testing.assert_allclose(*predictions.T, atol=1e-9)


def test_large_training_set_is_binned_once_and_not_cached(spark, rows, monkeypatch):
    monkeypatch.setattr(binned_rows, "staged", Mock(wraps=binned_rows.staged))
    params = replace(
        BOOSTING_PARAMS,
        n_estimators=1,
        max_depth=2,
        subsample=0.5,
        colsample_bytree=0.5,
    )
    layout = InputLayout.learn(rows, FEATURE_COLUMNS)
    with session_conf(spark, NO_CACHE_CONF), training_set(
        rows, layout, "sales"
    ) as training:
        (first_tree,), (second_tree,) = (
            read_trees(spark, training.fit(params).trees) for _ in range(2)
        )
        assert not training.vectors.is_cached and binned_rows.staged.call_count == 1
    np.testing.assert_allclose(first_tree.value, second_tree.value)
    assert 390 < first_tree.rows[0] == first_tree.rows[first_tree.leaves].sum() < 510


def test_binned_boosting_rejects_missing_values(spark, rows):
    df_with_nulls = rows.withColumn("b", when(col("id") > 0, col("b")))
    with session_conf(spark, NO_CACHE_CONF), pytest.raises(
        Exception, match="missing or infinite"
    ):
        fit_model(df_with_nulls, ["a", "b"], "sales", BOOSTING_PARAMS)


def test_feature_subsets_reuse_binned_data(spark, rows, monkeypatch):
    feature_subset = ["family", "b"]
    params = replace(
        BOOSTING_PARAMS,
        n_estimators=2,
        max_depth=2,
        subsample=0.8,
        unordered_categories=True,
    )
    with session_conf(spark, NO_CACHE_CONF):
        expected = fit_model(rows, feature_subset, "sales", params)
        monkeypatch.setattr(binned_rows, "staged", Mock(wraps=binned_rows.staged))
        with training_set(
            rows, InputLayout.learn(rows, FEATURE_COLUMNS), "sales"
        ) as training:
            training.only(["a", "family"]).fit(replace(params, n_estimators=1))
            model = training.only(feature_subset).fit(params)
    assert binned_rows.staged.call_count == 1
    assert model.importances() == pytest.approx(expected.importances())
    predictions = np.array(
        expected.predict(model.predict(rows, "p"), "q").select("p", "q").collect()
    )
    np.testing.assert_allclose(*predictions.T, atol=1e-9)


def test_row_subsets_share_binned_data_but_use_separate_thresholds(
    spark, rows, monkeypatch
):
    conditions = [col("id") < 500, when(col("id") >= 200, True), lit(False)]
    params = replace(BOOSTING_PARAMS, n_estimators=2, max_bins=200)
    layout = InputLayout.learn(rows, FEATURE_COLUMNS)
    monkeypatch.setattr(binned_rows, "BLOCK_ROWS", 200)
    with session_conf(
        spark, NO_CACHE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        baselines = [
            fit_model(rows.filter(condition), FEATURE_COLUMNS, "sales", params)
            for condition in conditions[:2]
        ]
        monkeypatch.setattr(binned_rows, "staged", Mock(wraps=binned_rows.staged))
        with training_set(rows, layout, "sales", keep=["id"]) as training:
            first_subset, second_subset, _ = training.subsets(conditions)
            subset_models = [first_subset.fit(params), second_subset.fit(params)]
            assert binned_rows.staged.call_count == 1
            monkeypatch.setattr(binned_boosting, "TREES_PER_STORE", 1)
            restaged_model = second_subset.fit(params)
    for model, expected in zip(
        [*subset_models, restaged_model], [*baselines, baselines[1]], strict=True
    ):
        predictions = np.array(
            expected.predict(model.predict(rows, "p"), "q").select("p", "q").collect()
        )
        np.testing.assert_allclose(*predictions.T, atol=1e-9)


@pytest.mark.parametrize("changes", [{"subsample": 0.7}, {"validation_fraction": 0.3}])
def test_training_rmse_is_computed_from_binned_data(spark, rows, changes, monkeypatch):
    monkeypatch.setattr(binned_boosting, "TREES_PER_STORE", 2)
    compute_rmse = Model.rmse_by_tree_count
    layout = InputLayout.learn(rows, FEATURE_COLUMNS)
    monkeypatch.delattr(Model, "rmse_by_tree_count")
    with session_conf(spark, NO_CACHE_CONF), training_set(
        rows, layout, "sales"
    ) as training:
        model, errors = training.fit_with_errors(
            replace(BOOSTING_PARAMS, max_depth=2, **changes)
        )
    assert errors == pytest.approx(compute_rmse(model, rows), rel=1e-9)


def test_previous_trees_are_evaluated_only_for_rows_in_histograms():
    bins = np.array([[0, 1, 1, 0, 1, 1]], np.uint8)
    labels = np.arange(6.0)
    block = binned_rows._pack_block(labels, bins, np.zeros(6, np.uint8)).append_column(
        "number", [0]
    )
    previous_tree = Mock(wraps=binned_rows.Node(0.5, mean=2.0))
    leaves = (binned_rows.Node(0.5), binned_rows.Node(0.5))
    root = binned_rows.Node(
        0.5, split_input=0, goes_left=np.array([True, False]), children=leaves
    )
    view = binned_rows._View([2], 0, {})
    (histograms,) = binned_rows._build_histograms(
        view, [2], [previous_tree, root], leaves[:1], 1.0, [0], [block]
    )
    assert histograms["sums"].to_pylist() == [[2, 0, 1, 0]]
    assert previous_tree.deal.call_args.args[1].tolist() == [0, 3]
