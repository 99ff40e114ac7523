"""Tests for settings files and the CLI."""

from dataclasses import asdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import yaml

from panelcast import Settings, load_settings
from panelcast.__main__ import main
from panelcast.models.presets import PRESETS
from panelcast.plans.training import get_boosting_params
from panelcast.run import Run
from tests.support import SMALL_CONFIG_PATH

FULL_CONFIG_PATH = Path(__file__).parents[1] / "configs" / "full.yaml"


def test_full_config_lists_all_defaults():
    assert load_settings(FULL_CONFIG_PATH) == Settings()
    raw_config = yaml.safe_load(FULL_CONFIG_PATH.read_text())
    for section, values in asdict(Settings()).items():
        assert not isinstance(values, dict) or set(values) == set(raw_config[section])


def test_defaults_load_without_config_and_small_config_overrides_only_model_and_tuning():
    small = asdict(load_settings(SMALL_CONFIG_PATH))
    defaults = asdict(load_settings())
    assert defaults == asdict(Settings())
    assert {section for section in defaults if small[section] != defaults[section]} == {
        "model",
        "tuning",
    }


def test_output_dir_does_not_affect_boosting_params(spark, tmp_path):
    for settings in (None, Settings(output_dir=str(tmp_path))):
        assert {
            kind: get_boosting_params(Run(spark, "unused", settings), kind)
            for kind in PRESETS
        } == PRESETS


def test_default_output_dir_is_logged(spark, caplog):
    assert Run(spark, "unused").output_dir in caplog.text


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ({"features": {"lag": [1]}}, "unknown keys in settings.features: lag"),
        ({"features": {"lags": 7}}, "must be a list"),
        ({"cv": {"splits": 0}}, "cv.splits"),
        ({"data": {"freq": "W"}}, "daily"),
        ({"data": {"id_cols": ["id"]}}, "cannot be a series key"),
        ({"tuning": {"tuner": 2}}, "tuning.tuner"),
        ({"tuning": {"space": {"subsample": {"low": 1, "high": 0.5}}}}, "no values"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(values, complaint):
    with pytest.raises(ValueError, match=complaint):
        assert Settings.from_dict(values).panel


def test_disabling_blend_uses_only_configured_model_kind(spark):
    settings = Settings.from_dict(
        {"blend": {"enabled": False}, "model": {"kind": "CatBoost"}}
    )
    assert Run(spark, "unused", settings).settings.blend.members == ("cat",)


def test_cli_runs_job_from_settings_file(spark, awkward_dir, tmp_path, capsys):
    (tmp_path / "mine.yaml").write_text("features: {lags: [2, 3]}")
    path_args = [
        "--data",
        awkward_dir,
        "--settings",
        tmp_path / "mine.yaml",
        "--output",
        tmp_path,
    ]
    main(["sales_lags", "--save", *map(str, path_args)])
    assert pq.read_table(tmp_path / "results/sales_lags").column_names == [
        "id",
        "lag_2",
        "lag_3",
    ]
    assert "lag_3" in capsys.readouterr().out


def test_cli_rejects_stages_option_for_job_without_stages():
    with pytest.raises(SystemExit):
        main(["sales_lags", "--data", "unused", "--stages", "train"])
