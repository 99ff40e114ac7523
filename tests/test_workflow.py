"""End-to-end workflow tests, including interruption and restart."""

import pytest

from panelcast.plans.workflow import configured_run, configured_run_with_restart
from panelcast.sources import files
from tests import made_up
from tests.support import run_sql, make_settings

TINY_MODEL_PARAMS = {
    f"params_{kind}": {"n_estimators": 1, "max_depth": 3} for kind in ("xgb", "lgbm")
}


def test_restart_skips_completed_stages(spark, awkward_dir, tmp_path):
    settings = make_settings(tmp_path, model=TINY_MODEL_PARAMS)
    labeled_count_sql = """
        SELECT count(*) FROM daily_sales
        WHERE NOT isnan(sales) AND date > (SELECT max(date) - 28 FROM daily_sales)"""
    assert configured_run_with_restart(spark, awkward_dir, settings).collect() == [
        (1, "backtest", True, 4, 1),
        (2, "train", True, 2, 2),
        (3, "report", False, run_sql(labeled_count_sql, awkward_dir)[0][0].as_py(), 0),
        (4, "forecast", False, len(made_up.make_edge_case_tables()["future_days"]), 0),
    ]
    with pytest.raises(ValueError, match="other settings"):
        configured_run(spark, awkward_dir, make_settings(tmp_path))


def test_interrupted_stage_is_rerun_but_logged_once(
    spark, sample_dir, stored_features, tmp_path, monkeypatch
):
    settings = make_settings(
        tmp_path, model=TINY_MODEL_PARAMS, features=stored_features
    )
    original_publish = files.publish_json

    def interrupt_before_marker(session, path, value):
        if path.endswith("workflow/train.json"):
            raise KeyboardInterrupt
        original_publish(session, path, value)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish_json", interrupt_before_marker)
        configured_run(spark, sample_dir, settings, stages=["train"])
    result_df = configured_run(spark, sample_dir, settings, stages=["train"])
    assert result_df.collect() == [(2, "train", False, 2, 2)]


def test_direct_forecast_runs_without_upstream_stages(spark, awkward_dir, tmp_path):
    settings = make_settings(
        tmp_path, model=TINY_MODEL_PARAMS, forecast={"strategy": "direct"}
    )
    result_df = configured_run(spark, awkward_dir, settings, stages=["forecast"])
    n_future = len(made_up.make_edge_case_tables()["future_days"])
    assert result_df.collect() == [(4, "forecast", False, n_future, 0)]
    with pytest.raises(ValueError, match="strategy"):
        make_settings(forecast={"strategy": "guess"})


def test_rejects_unknown_stages(spark, sample_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown stages"):
        configured_run(spark, sample_dir, make_settings(tmp_path), stages=["deploy"])
