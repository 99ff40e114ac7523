"""Target encoding jobs for categorical features of any cardinality.

The categories and their priors come from the parameters of the 'cat' model kind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, greatest, lit, row_number, when

from panelcast.functions.metrics import METRICS, round_for_ranking, build_metric_columns
from panelcast.functions.values import explode_variants
from panelcast.models.presets import BoostingParams
from panelcast.operators import feed
from panelcast.operators.splits import get_holdout_role, split_at_cutoff
from panelcast.operators.target_statistics import TargetStatistics, get_past_row_count
from panelcast.plans.training import get_category_boosting_params
from panelcast.run import Run
from panelcast.settings import SettingsSource
from panelcast.sources import files
from panelcast.sources.scratch import checkpoint
from panelcast.sources.tables import write_table

PRIOR_WEIGHTS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)

# Bin lower bounds for a category value's past row count: unseen, a day, a week and four weeks.
PAST_ROW_BANDS = (0, 1, 7, 28)


def ordered_category_codes(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Target-encode every history and future row using training sales from earlier dates.

    Exposes the inputs of a model with target statistics so that any other model can use them.
    Holdout and future rows are encoded as of the end of training, so holdout sales never leak.
    """
    run = Run(spark, data_dir, settings)
    columns = [run.panel.row_id, *run.panel.row_key]
    statistics = _fit_target_statistics(
        run, split_at_cutoff(run.history, run.panel.date, run.cutoff)[0]
    )
    columns += [name for name in statistics.source_columns if name not in columns]
    history_df = run.history.select(
        get_holdout_role(run.panel.date, run.cutoff).alias("role"), *columns
    )
    return statistics.encode(
        history_df.union(run.future.select(lit("future"), *columns))
    )


def category_smoothing_search(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsSource = None,
    weights: Sequence[float] = PRIOR_WEIGHTS,
) -> DataFrame:
    """Find the best weight for smoothing each category's encoding towards the global mean.

    An encoding uses only earlier dates, so it can be scored as a forecast of its own training row
    without cross-validation or model fitting. All ``weights`` are scored in one pass and ranked by
    RMSE, with ties broken by the lowest ``step``. Pass the best one to a model as ``prior_weight``.
    """
    run = Run(spark, data_dir, settings)
    train_df, _ = split_at_cutoff(run.history, run.panel.date, run.cutoff)
    statistics = _fit_target_statistics(run, train_df)
    actual = col(run.panel.target)

    def score_candidate(category: str, step: int) -> dict:
        encoding = replace(statistics, prior_weight=weights[step]).code(category)
        candidate = {
            "category": category,
            "step": step,
            "prior_weight": float(weights[step]),
        }
        return candidate | {
            name: METRICS[name](actual, encoding) for name in ("n_rows", "rmse", "mae")
        }

    candidates = [
        score_candidate(*pair)
        for pair in product(statistics.categories, range(len(weights)))
    ]
    rank_window = Window.partitionBy("category").orderBy(
        round_for_ranking("rmse"), "step"
    )
    past_stats_df = statistics.with_past(train_df, own_label=run.panel.target)
    scores_df = past_stats_df.agg(explode_variants(candidates)).filter("n_rows > 0")
    return scores_df.withColumn("is_best", row_number().over(rank_window) == 1)


def category_prior_comparison(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Compare family and global-mean priors for encoding series with little history.

    Each category that has a parent is encoded with both priors, and the encodings are scored as
    forecasts of their own training rows. ``drawn_to`` is 'overall' or the parent category. A
    prior's influence decays quickly, so rows are binned by their category value's past row count,
    with ``min_past_rows`` as the lower bound. If the parent prior scores better, enable
    ``nested_priors`` on the model.
    """
    run = Run(spark, data_dir, settings)
    train_df, _ = split_at_cutoff(run.history, run.panel.date, run.cutoff)
    statistics = _fit_target_statistics(run, train_df)
    flat_stats, nested_stats = (
        replace(statistics, nested_priors=enabled) for enabled in (False, True)
    )

    def bin_past_row_count(category: str) -> Column:
        return greatest(
            *(
                when(get_past_row_count(category) >= bound, bound)
                for bound in PAST_ROW_BANDS
            )
        )

    candidates = [
        {
            "category": name,
            "min_past_rows": bin_past_row_count(name),
            "drawn_to": prior,
            "code": encoder.code(name),
        }
        for name in filter(nested_stats.parent, nested_stats.categories)
        for prior, encoder in (
            ("overall", flat_stats),
            (nested_stats.parent(name), nested_stats),
        )
    ]
    if not candidates:
        raise ValueError(
            f"none of the categories {[*statistics.categories]} divides another"
        )
    labeled_df = statistics.with_past(
        train_df.dropna(subset=run.panel.target), own_label=run.panel.target
    )
    encoded_df = labeled_df.select(
        col(run.panel.target).alias("actual"), explode_variants(candidates)
    )
    return encoded_df.groupBy("category", "min_past_rows", "drawn_to").agg(
        *build_metric_columns("actual", "code", "n_rows", "rmse", "mae")
    )


def category_statistics_refresh(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Incrementally update the target encodings of all category values from the feed.

    Aggregates over the full history are saved to ``category_statistics/`` on the first run, and
    rebuilt if the categories or the history's sales on the delivered dates have changed. Other runs
    read only those dates, subtracting the values that the feed replaces and adding the new ones.
    Returns each value's ``n_rows`` of non-null sales and its ``code``, written to ``category_codes/``.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    deliveries_df = checkpoint(feed.get_latest_deliveries(run.feed, panel))
    affected_history_df = feed.build_date_filter(deliveries_df, panel.date)(run.history)
    replaced_df = affected_history_df.join(deliveries_df, panel.row_key, "semi")
    updated_stats = _stored(run, affected_history_df).revised(
        deliveries_df, replaced_df, panel.target
    )
    return write_table(updated_stats.latest_codes(), run.output("category_codes"))


def _fit_target_statistics(run: Run, df: DataFrame) -> TargetStatistics:
    params = get_category_boosting_params(run)
    panel = run.panel
    categories = params.target_statistics
    return TargetStatistics.learn(
        df, categories, panel.target, panel, **_get_prior_params(params)
    )


def _get_prior_params(params: BoostingParams) -> dict[str, float | bool]:
    return {"prior_weight": params.prior_weight, "nested_priors": params.nested_priors}


def _stored(run: Run, history_subset_df: DataFrame) -> TargetStatistics:
    """Load saved statistics if they match the settings and history subset, else refit and save."""
    spark = run.spark
    stats_dir = run.output("category_statistics")
    params = get_category_boosting_params(run)
    if files.exists(spark, f"{stats_dir}/current.json"):
        version = files.read_json(spark, f"{stats_dir}/current.json")["version"]
        saved_stats = TargetStatistics.load(spark, f"{stats_dir}/{version}")
        expected_categories = {
            name: [*columns] for name, columns in params.target_statistics.items()
        }
        if saved_stats.categories == expected_categories and saved_stats.sums_up(
            history_subset_df, run.panel.target
        ):
            return replace(saved_stats, **_get_prior_params(params))
    fitted_stats = _fit_target_statistics(run, run.history)
    version = uuid4().hex
    fitted_stats.save(spark, f"{stats_dir}/{version}")
    files.write_json(spark, f"{stats_dir}/current.json", {"version": version})
    return fitted_stats
