"""Jobs that evaluate stored predictions against actual sales."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from panelcast.functions.blending import prediction_column
from panelcast.operators import scoring
from panelcast.operators.audits import compute_correlations
from panelcast.operators.checks import DataValidationError
from panelcast.operators.distributions import (
    approximate_quantiles,
    histogram,
    sample_per_group,
)
from panelcast.operators.splits import get_forecast_origin, split_at_cutoff
from panelcast.operators.windows import build_day_lags
from panelcast.run import Run
from panelcast.settings import SettingsSource
from panelcast.sources.scratch import checkpoint
from panelcast.sources.tables import write_csv
from panelcast.threads import map_concurrently


def model_comparison(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Score the ensemble members and blend on all four metrics, each over the rows it predicts."""
    run = Run(spark, data_dir, settings)
    forecasts = {member: col(prediction_column(member)) for member in run.members}
    metric_names = ["n_rows", "rmse", "mae", "smape", "smape_eps"]
    return scoring.compare_forecasts(
        run.pairs, run.panel.target, forecasts | {"blend": run.blend}, metric_names
    )


def blend_gain_significance(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Test whether the blend significantly outperforms each member, and so is worth running.

    A ``t_statistic`` above 2 means the blend is better; below -2, the member alone is better.
    """
    run = Run(spark, data_dir, settings)
    baselines = {member: col(prediction_column(member)) for member in run.members}
    return scoring.compute_gain_significance(run.blended, run.panel, "p", baselines)


def fold_metrics_summary(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Score the blend on rolling folds, average the fold scores, and write ``fold_log/``."""
    run = Run(spark, data_dir, settings)
    predictions_df = checkpoint(
        run.blended.select(run.panel.date, run.panel.target, "p")
    )
    scores_df = scoring.compute_fold_scores(
        predictions_df, run.panel, {"blend": col("p")}, run.folds_of(predictions_df)
    )
    summary_df = checkpoint(
        scoring.add_fold_means(scores_df.drop("model")).orderBy("fold")
    )
    write_csv(summary_df, run.output("fold_log"))
    return summary_df


def errors_by_segment(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Break down the blend's errors by family, store and weekday.

    Writes a CSV per dimension, such as ``errors_by_family/``, sorted by descending MAE.
    """
    run = Run(spark, data_dir, settings)
    metric_names = ["n_rows", "bias", "mae", "smape_eps"]
    errors_df = scoring.compute_segment_errors(
        run.blended, run.panel, "p", metric_names
    )
    errors_df = checkpoint(errors_df.withColumnRenamed("mae", "abs_mae_resid"))

    def write_dimension(dimension: str) -> None:
        dimension_df = errors_df.filter(col("dimension") == dimension).drop("dimension")
        sorted_df = dimension_df.orderBy(desc("abs_mae_resid"), "segment")
        write_csv(sorted_df, run.output(f"errors_by_{dimension}"))

    map_concurrently(spark, write_dimension, ["family", "store", "dow"])
    return errors_df


def worst_segments(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None, top: int = 10
) -> DataFrame:
    """List the families, stores and series with the largest error and the largest bias."""
    run = Run(spark, data_dir, settings)
    return scoring.find_largest_errors(run.blended, run.panel, "p", top)


def hierarchy_level_errors(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Roll series forecasts up to the store, family and chain levels, and score each level."""
    run = Run(spark, data_dir, settings)
    return scoring.compute_hierarchy_errors(run.blended, run.panel, "p")


def residual_histogram(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None, bins: int = 40
) -> DataFrame:
    """Compute a histogram of the blend's residuals with equal-width bins."""
    return histogram(
        _compute_residuals(Run(spark, data_dir, settings)), "residual", bins
    )


def residual_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsSource = None,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of the blend's residuals for each family."""
    run = Run(spark, data_dir, settings)
    group_cols = [run.panel.family]
    quantiles_df = approximate_quantiles(
        _compute_residuals(run), group_cols, "residual", percents, out_of=100
    )
    return quantiles_df.withColumnsRenamed({"point": "pct", "n": "n_rows"})


def residual_autocorrelation(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsSource = None,
    offsets: Sequence[int] = (1, 2, 7, 14),
) -> DataFrame:
    """Compute each family's within-series residual autocorrelation at the given day lags.

    A correlation far from 0 indicates a pattern that the models miss and suggests a feature to add.
    """
    run = Run(spark, data_dir, settings)
    lag_cols = build_day_lags(replace(run.panel, target="residual"), offsets)
    residuals_df = _compute_residuals(run).withColumns(lag_cols)
    correlations_df = compute_correlations(
        residuals_df, run.panel.family, "residual", list(lag_cols)
    )
    return correlations_df.withColumnRenamed("feature", "lag")


def residual_scatter_sample(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsSource = None,
    size: int = 200,
    seed: int = 42,
) -> DataFrame:
    """Draw a reproducible sample from each family for plotting residuals against predictions."""
    run = Run(spark, data_dir, settings)
    family_col = run.panel.family
    row_id = run.panel.row_id
    residuals_df = _compute_residuals(run).select(family_col, row_id, "p", "residual")
    sample_df = sample_per_group(residuals_df, family_col, row_id, size, seed)
    return sample_df.select(
        family_col, "draw_nbr", row_id, "p", "residual", col("n").alias("n_family")
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Add 90% intervals to recent forecasts, calibrated on each family's earlier residuals."""
    run = Run(spark, data_dir, settings)
    return _build_prediction_intervals(run).select(
        run.panel.row_id,
        run.panel.family,
        "p",
        "n_calibration",
        "lower_bound",
        "upper_bound",
    )


def interval_coverage(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Compute the empirical coverage of the 90% prediction intervals for each family."""
    run = Run(spark, data_dir, settings)
    return scoring.compute_interval_coverage(
        _build_prediction_intervals(run), run.panel
    )


def scaled_series_errors(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Score the blend on each series relative to a seasonal naive baseline.

    Errors are scaled by the same-day-last-week error on the history before the first scored date.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    predictions_df = checkpoint(run.blended.select(*panel.row_key, panel.target, "p"))
    history_df, _ = split_at_cutoff(
        run.history, panel.date, get_forecast_origin(predictions_df, panel.date)
    )
    return scoring.compute_scaled_errors(predictions_df, history_df, panel, "p")


def forecast_validation(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Check each ensemble member for missing, negative and unmatched predictions.

    In strict mode, the job fails if any member fails validation.
    """
    run = Run(spark, data_dir, settings)
    results_df = scoring.validate_predictions(
        run.predictions, run.history, run.panel, run.members
    )
    if run.settings.strict and (
        failures := results_df.filter(~col("passed")).collect()
    ):
        raise DataValidationError(
            f"predictions failed validation: {[row.asDict() for row in failures]}"
        )
    return results_df


def _compute_residuals(run: Run) -> DataFrame:
    residual = col(run.panel.target) - col("p")
    return run.blended.select(
        run.panel.row_id, *run.panel.row_key, "p", residual.alias("residual")
    )


def _build_prediction_intervals(run: Run) -> DataFrame:
    panel = run.panel
    columns = [panel.row_id, panel.family, panel.date, panel.target, "p"]
    predictions_df = checkpoint(run.blended.select(*columns))
    return scoring.add_prediction_intervals(
        predictions_df, panel, "p", run.cutoff_of(predictions_df)
    )
