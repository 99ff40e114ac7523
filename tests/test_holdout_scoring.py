"""Tests that all ensemble members are scored in a single pass over the holdout set."""

from unittest.mock import Mock

from panelcast.models.fitting import Model
from panelcast.plans import training
from panelcast.run import Run
from tests.support import assert_same_rows, make_settings

MODEL_PARAMS = {
    "params_xgb": {"n_estimators": 1, "max_depth": 2},
    "params_lgbm": {"n_estimators": 1, "max_depth": 1},
}


def test_scores_all_members_in_single_pass(
    spark, sample_dir, stored_features, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "checkpoint", Mock(wraps=training.checkpoint))
    run = Run(
        spark,
        sample_dir,
        make_settings(tmp_path, features=stored_features, model=MODEL_PARAMS),
    )
    with training.training_table(run) as df:
        for model_type, scored_df in training.train_and_log(
            run, df, ["xgb", "lgbm"]
        ).items():
            model = Model.load(spark, training.get_model_path(run, model_type))
            expected_df = model.predict(df.filter(df.date > run.cutoff), "p")
            assert_same_rows(
                scored_df.select("id", "p").toArrow(),
                expected_df.select("id", "p").toArrow(),
            )
    assert training.checkpoint.call_count == 1
