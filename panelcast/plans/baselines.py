"""Jobs that generate or evaluate the baseline forecasts used to benchmark models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.functions.metrics import round_for_ranking, build_metric_columns
from panelcast.operators import recursion
from panelcast.operators.baselines import (
    fit_exponential_smoothing,
    compute_horizon_errors,
)
from panelcast.operators.cold_start import forecast_from_peers
from panelcast.operators.ordering import add_row_index
from panelcast.operators.scoring import FOLD_METRICS, compute_fold_scores
from panelcast.operators.splits import split_at_cutoff
from panelcast.operators.windows import (
    add_trailing_features,
    lags,
    build_rolling_features,
)
from panelcast.run import Run
from panelcast.settings import SettingsSource


def seasonal_naive_family_errors(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Rank families by the holdout MAE of a weekly seasonal naive forecast, highest first."""
    run = Run(spark, data_dir, settings)
    panel = run.panel
    errors_df = (
        add_trailing_features(
            run.history, panel, lags(panel.target, [7]), after=run.cutoff
        )
        .dropna(subset=[panel.target, "lag_7"])
        .groupBy(panel.family)
        .agg(
            *build_metric_columns(
                panel.target, "lag_7", "n_rows", "rmse", "mae", "smape"
            )
        )
    )
    sortable_df = errors_df.withColumn("_order", -round_for_ranking("mae"))
    ranked_df = add_row_index(sortable_df, ["_order", panel.family], "_position")
    return ranked_df.select(
        *errors_df.columns, (col("_position") + 1).cast("int").alias("place")
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Backtest the naive, seasonal naive and 28-row rolling mean baselines on the model's folds.

    All three are scored on the same rows: those where the target and all forecasts are non-null.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    baselines = lags(panel.target, [1, 7]) + build_rolling_features(panel.target, [28])
    forecasts = {baseline.name: col(baseline.name) for baseline in baselines}
    features_df = add_trailing_features(
        run.history, panel, baselines, after=run.folds[0].train_end
    )
    scores_df = compute_fold_scores(
        features_df.dropna(subset=[panel.target, *forecasts]),
        panel,
        forecasts,
        run.folds,
        "baseline",
    )
    return scores_df.select(
        "fold", "baseline", "train_end", "val_end", "n_val", *FOLD_METRICS
    )


def error_by_horizon(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Measure how much one-step-ahead evaluation understates multi-step error at each horizon."""
    run = Run(spark, data_dir, settings)
    return compute_horizon_errors(run.history, run.panel, run.cutoff)


def smoothing_baseline_fit(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Fit simple exponential smoothing to each series as a local baseline."""
    run = Run(spark, data_dir, settings)
    return fit_exponential_smoothing(run.history, run.panel)


def recursive_baseline_forecast(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Forecast recursively using the previous week's mean, including earlier forecasts."""
    run = Run(spark, data_dir, settings)
    panel = run.panel
    timelines_df = recursion.build_timelines(
        run.stack, panel, run.origin, carry=[panel.row_id]
    )
    forecasts_df = recursion.explode_future_rows(
        recursion.forecast_weekly_mean(timelines_df), panel
    )
    return forecasts_df.select(panel.row_id, *panel.row_key, "step", panel.target)


def cold_start_forecast(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Forecast new and reopened series from the sales of peers in the same family or store.

    Their lags are all null, so a model or baseline would forecast near-zero sales for them.
    Covers the future rows of series with no observed sales in the holdout period.
    """
    run = Run(spark, data_dir, settings)
    _, holdout_df = split_at_cutoff(run.history, run.panel.date, run.cutoff)
    return forecast_from_peers(run.future, holdout_df, run.panel)
