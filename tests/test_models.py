"""Tests for model presets, fitting and persistence."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import lit
from panelcast.models.fitting import (
    InputLayout,
    Model,
    fit_model,
    load_if_readable,
    training_set,
)
from panelcast.models.presets import (
    PRESETS,
    BoostingParams,
    resolve_boosting_params,
    resolve_kind,
)
from panelcast.operators.checks import DataValidationError
from panelcast.operators.lookups import BROADCAST_LIMIT
from panelcast.settings import ModelSpec
from tests.support import column, make_panel, session_conf

STUMP_PARAMS = BoostingParams(n_estimators=1, max_depth=1, learning_rate=0.1)


@pytest.fixture(scope="module")
def alternating(spark):
    """Return 200 families (more than max_bins) with sales alternating between 0 and 100."""
    return spark.range(1000).selectExpr(
        "format_string('F%03d', id % 200) AS family",
        "id % 7 AS dow",
        "id % 2 * 100d AS sales",
    )


def test_resolve_kind_is_case_insensitive_and_rejects_unknown_kinds():
    assert list(map(resolve_kind, ["XGBoost", "LGBM", "catboost"])) == [
        "xgb",
        "lgbm",
        "cat",
    ]
    with pytest.raises(ValueError, match="unknown model kind"):
        resolve_kind("forest")


def test_overrides_merge_by_precedence_without_clamping():
    spec = ModelSpec(
        kind="LightGBM",
        params={"learning_rate": 0.2},
        params_lgbm={
            "learning_rate": 0.1,
            "max_depth": -1,
            "num_leaves": 31,
            "n_jobs": -1,
        },
        params_cat={
            "iterations": 40,
            "depth": 8,
            "random_seed": 1,
            "loss_function": "RMSE",
        },
    )
    tuned = {
        "lgbm": {"subsample": 0.7, "learning_rate": 0.15},
        "xgb": {"n_estimators": 900},
    }
    expected = {
        "lgbm": dict(max_depth=5, learning_rate=0.2, subsample=0.7),
        "cat": dict(n_estimators=40, max_depth=8, seed=1),
        "xgb": dict(n_estimators=900),
    }
    for kind, overrides in expected.items():
        assert resolve_boosting_params(spec, kind, tuned.get(kind)) == replace(
            PRESETS[kind], **overrides
        )


def test_early_stopping_and_min_split_gain_limit_model_size(spark):
    noise_df = spark.range(300).selectExpr("id", "double(hash(id) % 10) AS sales")
    params = BoostingParams(n_estimators=30, max_depth=3, learning_rate=1.0)
    assert (
        fit_model(
            noise_df, ["id"], "sales", replace(params, validation_fraction=0.3)
        ).n_trees
        < 5
    )
    pruned_model = fit_model(
        noise_df, ["id"], "sales", replace(STUMP_PARAMS, min_split_gain=100.0)
    )
    assert pruned_model.predict(noise_df, "p").select("p").distinct().count() == 1


def test_unsupported_params_raise():
    for params in ({"learningrate": 0.1}, {"objective": "poisson"}):
        with pytest.raises(ValueError, match="unsupported"):
            STUMP_PARAMS.override(params)


def test_subset_splits_require_unordered_categories(alternating):
    def max_abs_error(params):
        model = fit_model(alternating, ["dow", "family"], "sales", params)
        return (
            model.predict(alternating, "p").selectExpr("max(abs(sales - p))").first()[0]
        )

    assert max_abs_error(replace(STUMP_PARAMS, unordered_categories=True)) == 0
    assert max_abs_error(STUMP_PARAMS) > 40


def test_reloaded_model_handles_schema_drift_and_unseen_categories(
    spark, alternating, tmp_path
):
    params = replace(STUMP_PARAMS, n_estimators=12, unordered_categories=True)
    model = fit_model(alternating, ["dow", "family"], "sales", params)
    model.save(spark, str(tmp_path))
    loaded = Model.load(spark, str(tmp_path))
    assert (loaded.layout.columns, loaded.n_train) == (("dow", "family"), 1000)
    assert loaded.importances() == {"dow": 0.0, "family": 1.0}

    input_df = spark.createDataFrame(
        [("extra", "F001"), ("extra", "unseen")], ["note", "family"]
    )
    predictions = column(loaded.predict(input_df, "p"), "p", "family")
    filled_df = input_df.withColumn("dow", lit(0))
    assert predictions == column(model.predict(filled_df, "p"), "p", "family")
    assert predictions[0] == 100 and np.isfinite(predictions[1])


def test_fit_on_feature_subset_matches_standalone_fit(alternating):
    params = replace(STUMP_PARAMS, max_depth=2, unordered_categories=True)
    layout = InputLayout.learn(alternating, ["dow", "family"])
    with training_set(alternating, layout, "sales") as train_set:
        for feature_cols in (["dow"], ["family"]):
            subset_model = train_set.only(feature_cols).fit(params)
            baseline = fit_model(alternating, feature_cols, "sales", params)
            assert (
                baseline.predict(subset_model.predict(alternating, "p"), "q")
                .filter("p != q")
                .isEmpty()
            )


def test_fit_handles_vocabulary_above_broadcast_limit(spark):
    df = spark.range(18_000).selectExpr(
        "if(id % 3 = 0, 'hot', format_string('F%05d', id)) AS family",
        "if(id % 3 = 0, 9d, 1d) AS y",
    )
    with session_conf(spark, {BROADCAST_LIMIT: "-1"}):
        model = fit_model(df, ["family"], "y", replace(STUMP_PARAMS, max_bins=13_000))
        assert model.layout.category_counts() == {"family": 12_001}
        assert model.predict(df, "p").filter("p != y").isEmpty()


def test_load_if_readable_returns_none_for_missing_or_corrupt_model(spark, tmp_path):
    assert load_if_readable(spark, str(tmp_path)) is None
    with pytest.raises(FileNotFoundError):
        Model.load(spark, str(tmp_path))
    # Both corrupt metadata samples are synthetic.
    for metadata in (
        '{"version": "cut of',
        '{"version": "gone", "columns": [], "categories": {}}',
    ):
        (tmp_path / "model.json").write_text(metadata)
        assert load_if_readable(spark, str(tmp_path)) is None


def test_fit_accepts_mllib_regressor(spark):
    df = spark.range(20).selectExpr("id", "3d * id + 1 AS sales")
    model = fit_model(df, ["id"], "sales", LinearRegression())
    assert column(model.predict(df, "p"), "p", "id") == pytest.approx(range(1, 60, 3))


def test_fit_rejects_empty_input_and_unsupported_feature_types(spark):
    df = make_panel(spark, {(1, "A"): [1, 2]})
    with pytest.raises(DataValidationError, match="no rows"):
        fit_model(df.filter("sales > 5"), ["store_nbr"], "sales", STUMP_PARAMS)
    with pytest.raises(TypeError, match="date"):
        fit_model(df, ["date"], "sales", STUMP_PARAMS)
