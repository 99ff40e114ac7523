"""Data profiling jobs: data quality, coverage and feature screening."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panelcast.operators import audits
from panelcast.operators.covariates import CovariateTables, add_transactions
from panelcast.operators.distributions import approximate_quantiles
from panelcast.operators.features import (
    build_features,
    fill_incomplete,
    model_inputs,
    get_promotion_count,
)
from panelcast.operators.splits import get_holdout_role
from panelcast.operators.windows import (
    add_trailing_features,
    lags,
    build_rolling_features,
)
from panelcast.run import Run
from panelcast.settings import SettingsSource
from panelcast.sources.tables import TRANSACTIONS_COLUMN
from panelcast.threads import run_concurrently


def series_quality_audit(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Find series whose date gaps, nulls or zero-sales runs would distort lags and windows."""
    run = Run(spark, data_dir, settings)
    return audits.audit_series_quality(run.history, run.panel)


def series_demand_patterns(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Classify each series' demand pattern as smooth, erratic, intermittent, lumpy or dead.

    Percentage errors are inherently large for non-smooth series, regardless of the model.
    """
    run = Run(spark, data_dir, settings)
    return audits.classify_demand_patterns(run.history, run.panel)


def store_outages(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """List periods of store-wide zero or missing sales, with the estimated lost sales.

    Outages look like a collapse in demand in every lag and window feature of the store's series.
    """
    run = Run(spark, data_dir, settings)
    return audits.find_store_outages(run.history, run.panel, run.last_date)


def future_coverage_check(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Classify series as continuing, new or ended, and find unseen stores and families."""
    run = Run(spark, data_dir, settings)
    return audits.audit_future_coverage(run.stack, run.panel)


def incomplete_row_audit(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Count the history rows dropped from training for missing values, by family and reason."""
    run = Run(spark, data_dir, settings)
    return audits.count_incomplete_reasons(
        run.history, run.oil, run.panel, run.settings.features
    )


def active_series_approx(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Compute approximate monthly counts of active series, active stores and promoted series."""
    run = Run(spark, data_dir, settings)
    return audits.estimate_monthly_activity(run.history, run.panel)


def promotion_holiday_lift(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Measure each family's sales lift over baseline on promotion days and holidays."""
    run = Run(spark, data_dir, settings)
    return audits.compute_event_lift(run.history, run.holidays, run.panel)


def feature_target_correlation(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Screen candidate features by their correlation with sales in each family."""
    run = Run(spark, data_dir, settings)
    panel = run.panel
    trailing = lags(panel.target, [1, 7, 28]) + build_rolling_features(
        panel.target, [7]
    )
    df = add_transactions(run.history, run.transactions, panel)
    df = add_trailing_features(df, panel, trailing).withColumn(
        panel.promotion, get_promotion_count(panel)
    )
    candidates = [
        *(feature.name for feature in trailing),
        panel.promotion,
        TRANSACTIONS_COLUMN,
    ]
    return audits.compute_correlations(df, panel.family, panel.target, candidates)


def feature_serving_skew(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Find features with training-serving skew and the first forecast day affected.

    Holdout features are built twice: as in training, and with holdout sales and transactions
    masked. A feature that differs on day 1 leaks data from the day being predicted. A feature
    that first differs on day n is safe for horizons shorter than n days.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    cutoff = run.cutoff
    covariates = run.sides

    def build_holdout_features(
        history_df: DataFrame, tables: CovariateTables
    ) -> DataFrame:
        features_df = build_features(
            history_df, panel, run.settings.features, tables, after=cutoff
        )
        return fill_incomplete(features_df, panel)

    is_past = col(panel.date) <= cutoff
    masked_df = run.history.withColumn(panel.target, when(is_past, col(panel.target)))
    past_txns_df = (
        None
        if covariates.transactions is None
        else covariates.transactions.filter(is_past)
    )
    training_df, serving_df = run_concurrently(
        spark,
        lambda: build_holdout_features(run.history, covariates),
        lambda: build_holdout_features(
            masked_df, replace(covariates, transactions=past_txns_df)
        ),
    )
    feature_cols = [
        name for name in training_df.columns if name not in run.history.columns
    ]
    skew_df = audits.compute_serving_skew(
        training_df, serving_df, panel, cutoff, feature_cols
    )
    return skew_df.withColumn(
        "is_model_input", col("feature").isin(model_inputs(training_df, panel))
    )


def feature_quantiles_approx(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Estimate the deciles of key model inputs in training and holdout rows to detect drift."""
    run = Run(spark, data_dir, settings)
    panel = run.panel
    trailing = lags(panel.target, [7]) + build_rolling_features(panel.target, [28])
    long_df = (
        add_trailing_features(run.history, panel, trailing)
        .withColumn(panel.promotion, get_promotion_count(panel))
        .withColumn("role", get_holdout_role(panel.date, run.cutoff))
        .unpivot(
            "role", [*(f.name for f in trailing), panel.promotion], "feature", "edge"
        )
    )
    deciles_df = approximate_quantiles(
        long_df, ["feature", "role"], "edge", range(1, 10), out_of=10
    )
    return deciles_df.select(
        "feature",
        "role",
        col("point").alias("decile"),
        col("n").alias("n_values"),
        "edge",
    )
