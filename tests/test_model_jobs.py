"""Tests for model training jobs, using holdout accuracy and recomputed metrics."""

import datetime as dt
import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from panelcast.catalog import equivalent_sql
from panelcast.operators.checks import (
    DataValidationError,
    checkpoint_and_validate_forecast,
)
from panelcast.plans import training
from panelcast.plans.diagnostics import model_comparison
from panelcast.plans.experiments import experiment_leaderboard
from tests.support import run_sql, make_settings


def to_pandas(df):
    return df.toArrow().to_pandas()


def rmse(actual, forecast):
    return np.sqrt(((actual - forecast) ** 2).mean())


@pytest.fixture(scope="module")
def expected(sample_dir):
    """Build the reference training table in DuckDB; ``trains`` flags rows up to the cutoff."""
    table = run_sql(equivalent_sql()["training_feature_table"], sample_dir).to_pandas()
    max_date = run_sql("SELECT max(date) FROM daily_sales", sample_dir)[0][0].as_py()
    return table.assign(trains=table.date <= max_date - dt.timedelta(days=28))


@pytest.fixture(scope="module")
def bar(expected):
    """Return the holdout RMSE of a baseline that always predicts the mean training sales."""
    return rmse(
        expected.sales[~expected.trains], expected.sales[expected.trains].mean()
    )


@pytest.fixture(scope="module")
def members(spark, sample_dir, stored_features, tmp_path_factory):
    """Return the holdout predictions and saved model paths for all three model types."""
    output_dir = tmp_path_factory.mktemp("members")
    settings = make_settings(output_dir, features=stored_features)
    predictions = to_pandas(
        training.member_holdout_predictions(spark, sample_dir, settings)
    )
    return predictions, {
        model_type: str(output_dir / "models" / model_type)
        for model_type in ("xgb", "lgbm", "cat")
    }


@pytest.fixture
def settings(stored_features, tmp_path):
    return make_settings(tmp_path, features=stored_features)


def with_models(settings, model_paths, **overrides):
    return replace(
        settings, blend=replace(settings.blend, model_paths=model_paths, **overrides)
    )


def test_model_comparison_reads_saved_member_predictions(spark, sample_dir, members):
    predictions, model_paths = members
    predictions_path = str(Path(model_paths["cat"]).parents[1] / "member_predictions")
    metrics_df = model_comparison(
        spark, sample_dir, make_settings(data={"predictions_path": predictions_path})
    )
    rmse_by_model = dict(metrics_df.select("model", "rmse").collect())
    assert rmse_by_model["cat"] == pytest.approx(
        rmse(predictions.sales, predictions.pred_cat)
    )


@pytest.mark.parametrize("value", ["NULL", "'NaN'", "-0.1"])
def test_rejects_invalid_forecasts(spark, value):
    with pytest.raises(DataValidationError):
        checkpoint_and_validate_forecast(
            spark.sql(f"VALUES (0d), (double({value}))"), "col1"
        )


def test_forecast_is_computed_and_validated_in_one_spark_job(spark):
    sc = spark.sparkContext
    df = spark.range(100).selectExpr("double(id) AS sales")
    sc.setJobGroup("checked", "a forecast and its check")
    validated_df = checkpoint_and_validate_forecast(df, "sales")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        validated_df.count() == 100
        and len(sc.statusTracker().getJobIdsForGroup("checked")) == 1
    )
    for empty_df in (df.limit(0), df.join(df.where("sin(sales) > 1"), "sales")):
        assert checkpoint_and_validate_forecast(empty_df, "sales").isEmpty()
