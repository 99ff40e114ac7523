"""Jobs that train, validate and save models.

Holdout and fold scores are one step ahead: each row's features use actual sales from earlier days.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from panelcast.functions.blending import ENSEMBLE_MEMBERS, prediction_column
from panelcast.functions.metrics import build_metric_columns
from panelcast.models.backtest import FOLD_SCHEMA, fold_means, prepared_backtest
from panelcast.models.fitting import (
    InputLayout,
    Model,
    fit_model,
    prepare_training_set,
    predict_members,
    training_set,
)
from panelcast.models.presets import (
    BoostingParams,
    resolve_boosting_params,
    params_file,
    resolve_kind,
)
from panelcast.operators.features import (
    build_features,
    model_inputs,
    find_duplicate_features,
)
from panelcast.operators.scoring import FOLD_METRICS
from panelcast.operators.slices import is_long_history
from panelcast.operators.splits import last_day, split_at_cutoff
from panelcast.operators.stored_series import can_store_series
from panelcast.operators.target_statistics import (
    PRIOR,
    TargetStatistics,
    exceeds_broadcast_limit,
)
from panelcast.plans.features import training_features
from panelcast.run import Run
from panelcast.settings import SettingsSource
from panelcast.sources import files
from panelcast.sources.experiment_log import RECORD_SCHEMA
from panelcast.sources.scratch import checkpoint, staged
from panelcast.sources.tables import (
    COMPRESSION_OPTIONS,
    create_single_partition_df,
    write_csv,
    write_table,
)
from panelcast.threads import map_concurrently

# Name suffix for models fitted on the full history.
FULL_REFIT_SUFFIX = "_full"


@contextmanager
def training_table(run: Run, single_pass: bool = False) -> Iterator[DataFrame]:
    """Yield the complete feature rows, read from the configured table or materialized once.

    With ``single_pass``, features are computed lazily and never materialized. For a long history,
    only the series are materialized, and each consumer computes the features from them.
    """
    spec = run.settings.features
    if spec.table_path:
        yield run.spark.read.parquet(run.output(spec.table_path)).drop(*spec.exclude)
    elif single_pass:
        yield training_features(run)
    elif can_store_series(run.history, run.panel) and is_long_history(
        run.spark, run.history.count()
    ):
        with ExitStack() as stack:
            yield training_features(run, stack)
    else:
        with _stage_features(run, training_features(run)) as features_df:
            yield features_df


@contextmanager
def coded_training_table(
    run: Run, learner: BoostingParams
) -> Iterator[tuple[DataFrame, InputLayout]]:
    """Yield the target-encoded training table and its input layout.

    The encoding and layout are fitted on rows up to the cutoff. Encoding may require a shuffle, so
    categories based on series keys are encoded on the narrow history before features are built.
    """
    panel, spec = run.panel, run.settings.features
    with training_table(run, single_pass=True) as features_df:
        string_cols = [name for name, dtype in features_df.dtypes if dtype == "string"]
        category_cols = [
            name for columns in learner.target_statistics.values() for name in columns
        ]
        narrow_df = features_df.select(
            *dict.fromkeys([panel.date, panel.target, *string_cols, *category_cols])
        )
        with staged(split_at_cutoff(narrow_df, panel.date, run.cutoff)[0]) as train_df:
            layout = InputLayout.learn(train_df, model_inputs(features_df, panel))
            categories = learner.coded_categories(layout.category_counts())
            priors = (learner.prior_weight, learner.nested_priors)
            statistics = TargetStatistics.learn(
                train_df, categories, panel.target, panel, *priors
            )
        if spec.table_path or not set(statistics.source_columns) <= set(panel.keys):
            encoded_df = statistics.encode(features_df)
        else:
            history_df = statistics.encode(run.history)
            encoded_df = build_features(
                history_df, panel, spec, run.sides, complete_only=True
            )
        with _stage_features(run, encoded_df) as staged_df:
            yield staged_df, layout.with_statistics(statistics)


@contextmanager
def _stage_features(run: Run, rows: DataFrame) -> Iterator[DataFrame]:
    duplicates = find_duplicate_features(rows.columns, run.panel, run.settings.features)
    output_cols = [col(duplicates.get(name, name)).alias(name) for name in rows.columns]
    with staged(rows.drop(*duplicates)) as staged_df:
        yield staged_df.select(*output_cols)


def get_boosting_params(run: Run, kind: str | None = None) -> BoostingParams:
    """Return the hyperparameters for a model kind, defaulting to the configured kind."""
    spec = run.settings.model
    path = params_file(spec, kind or spec.kind)
    tuned_params = files.read_json(run.spark, run.output(path)) if path else None
    return resolve_boosting_params(spec, kind or spec.kind, tuned_params)


def get_category_boosting_params(run: Run) -> BoostingParams:
    """Return the 'cat' hyperparameters; ``target_statistics`` defaults to family and series."""
    learner = get_boosting_params(run, "cat")
    defaults = {"family": [run.panel.family], "series": run.panel.keys}
    return replace(learner, target_statistics=learner.target_statistics or defaults)


def get_feature_settings(run: Run) -> dict[str, Any]:
    """Return the feature settings and column roles that define a model's inputs."""
    return asdict(replace(run.settings.features, table_path=None)) | asdict(run.panel)


def add_model_metadata(
    run: Run, model: Model, learner: BoostingParams, train_end: dt.date
) -> Model:
    """Return the model with the provenance metadata that later runs use to validate it."""
    provenance = {
        "train_end": train_end.isoformat(),
        "features": get_feature_settings(run),
        "params": asdict(learner),
    }
    return replace(model, provenance=provenance)


def find_changed_feature_settings(run: Run, model: Model) -> list[str]:
    """Return the feature settings that have changed since the model was trained."""
    return files.find_changed_keys(
        model.provenance.get("features", {}), get_feature_settings(run)
    )


def train_end(model: Model) -> dt.date:
    """Return the training end date recorded by ``add_model_metadata``."""
    return dt.date.fromisoformat(model.provenance["train_end"])


def fit_configured_model(run: Run, rows: DataFrame) -> Model:
    """Fit the configured model kind on the given rows of the training table."""
    panel = run.panel
    return fit_model(
        rows, model_inputs(rows, panel), panel.target, get_boosting_params(run), panel
    )


def get_model_path(run: Run, kind: str) -> str:
    """Return the save path for a model kind."""
    return run.output(run.settings.blend.model_paths.get(kind, f"models/{kind}"))


def publish_blend(
    run: Run, name: str, weights: Mapping[str, float], suffix: str = ""
) -> str:
    """Write a settings file that configures forecasts to blend the ``<member><suffix>`` models.

    Returns the file path.
    """
    paths = {kind: get_model_path(run, f"{kind}{suffix}") for kind in weights}
    config = {
        section: asdict(getattr(run.settings, section))
        for section in ("data", "features")
    }
    config["blend"] = {
        "members": [*paths],
        "weights": [*weights.values()],
        "model_paths": paths,
    }
    files.write_json(run.spark, run.output(name), config)
    return run.output(name)


def fit_and_save(
    run: Run,
    rows: DataFrame,
    learners: Mapping[str, BoostingParams],
    train_end: dt.date,
    layout: InputLayout | None = None,
) -> dict[str, Model]:
    """Fit each learner on the same rows and save it under its name with provenance metadata."""
    panel = run.panel
    with (
        training_set(rows, layout, panel.target, panel)
        if layout
        else prepare_training_set(rows, model_inputs(rows, panel), panel.target, panel)
    ) as train_set:

        def fit(name: str) -> Model:
            model = add_model_metadata(
                run, train_set.fit(learners[name]), learners[name], train_end
            )
            model.save(run.spark, get_model_path(run, name))
            return model

        models = map_concurrently(
            run.spark, fit, [*learners], run.settings.model.parallel_fits
        )
    return dict(zip(learners, models, strict=True))


def train_members(
    run: Run, features_df: DataFrame, kinds: Sequence[str]
) -> dict[str, Model]:
    """Fit each model kind on the rows up to the cutoff and save it under its own name."""
    train_df, _ = split_at_cutoff(features_df, run.panel.date, run.cutoff)
    return fit_and_save(
        run,
        train_df,
        {kind: get_boosting_params(run, kind) for kind in kinds},
        run.cutoff,
    )


def refit_on_all(
    run: Run, features_df: DataFrame, learners: Mapping[str, BoostingParams]
) -> dict[str, Model]:
    """Fit each model kind on all rows, including the holdout, and save it as ``<kind>_full``."""
    refit_learners = {
        f"{kind}{FULL_REFIT_SUFFIX}": learner for kind, learner in learners.items()
    }
    models = fit_and_save(
        run, features_df, refit_learners, last_day(features_df, run.panel.date)
    )
    return dict(zip(learners, models.values(), strict=True))


def train_and_log(
    run: Run, features_df: DataFrame, kinds: Sequence[str], stage: str | None = None
) -> dict[str, DataFrame]:
    """Train, save, score and log each model kind, returning its holdout predictions and scores."""
    panel = run.panel
    models = train_members(run, features_df, kinds)
    _, holdout_df = split_at_cutoff(features_df, panel.date, run.cutoff)
    base_cols = [panel.row_id, panel.date, panel.target]
    predictions_df = predict_members(holdout_df, models).select(
        *base_cols, *map(prediction_column, models)
    )
    predictions_df = checkpoint(predictions_df)

    def score_and_log(kind: str) -> DataFrame:
        model = models[kind]
        member_df = predictions_df.select(
            *base_cols, col(prediction_column(kind)).alias("p")
        )
        scores = (
            member_df.agg(*build_metric_columns(panel.target, "p", *FOLD_METRICS))
            .first()
            .asDict()
        )
        log_scores(
            run, kind, scores | {"holdout_days": run.settings.data.holdout_days}, stage
        )
        summary_cols = {"n_train": lit(model.n_train).cast("bigint")}
        summary_cols |= {
            name: lit(score).cast("double") for name, score in scores.items()
        }
        return member_df.withColumns(summary_cols)

    return dict(
        zip(kinds, map_concurrently(run.spark, score_and_log, kinds), strict=True)
    )


def backtest_and_log(
    run: Run, features_df: DataFrame, stage: str | None = None
) -> DataFrame:
    """Backtest the configured model kind, write the fold log and log the mean scores."""
    spec = run.settings.model
    learner = get_boosting_params(run)
    with prepared_backtest(
        features_df, run.panel, run.folds, spec.parallel_fits
    ) as backtest:
        scores = backtest.score(learner)
    fold_scores_df = create_single_partition_df(run.spark, scores, FOLD_SCHEMA)
    path = run.output("fold_log")
    write_csv(fold_scores_df, path)
    log_scores(
        run, resolve_kind(spec.kind), fold_means(scores) | {"cv_log_path": path}, stage
    )
    return fold_scores_df


def train_holdout_evaluate(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Train one global model, score it on the holdout, save it and log the run.

    Returns the holdout rows with their prediction ``p`` and the run's scores.
    """
    run = Run(spark, data_dir, settings)
    kind = resolve_kind(run.settings.model.kind)
    with training_table(run) as features_df:
        return train_and_log(run, features_df, [kind])[kind]


def rolling_backtest(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Backtest the model on expanding-window folds, write ``fold_log/`` and log the mean scores."""
    run = Run(spark, data_dir, settings)
    with training_table(run) as features_df:
        return backtest_and_log(run, features_df)


def member_holdout_predictions(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Train and save all three model kinds, returning one holdout prediction column for each.

    Predictions are written to ``member_predictions/``. Point ``data.predictions_path`` there to run
    the blending and diagnostic jobs on these models.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    with training_table(run) as features_df:
        models = train_members(run, features_df, ENSEMBLE_MEMBERS)
        _, holdout_df = split_at_cutoff(features_df, panel.date, run.cutoff)
        output_cols = [
            panel.row_id,
            panel.date,
            panel.target,
            *map(prediction_column, ENSEMBLE_MEMBERS),
        ]
        predictions_df = predict_members(holdout_df, models).select(*output_cols)
        return write_table(predictions_df, run.output("member_predictions"))


def full_refit_and_reload(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Fit and save the final model on all history, and predict before and after reloading it.

    The model is saved to ``models/<kind>_full``, which forecasts can use via ``blend.model_paths``.
    The reloaded model receives its columns in reverse order to show that inputs are matched by
    name. Both predictions, which should be equal, are written to ``refit_predictions/``.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    kind = resolve_kind(run.settings.model.kind)
    with training_table(run) as features_df:
        model = refit_on_all(run, features_df, {kind: get_boosting_params(run)})[kind]
        reloaded = Model.load(spark, get_model_path(run, f"{kind}{FULL_REFIT_SUFFIX}"))
        scored_df = model.predict(features_df, "p")
        rescored_df = reloaded.predict(
            scored_df.select(*reversed(scored_df.columns)), "p_reloaded"
        )
        output_df = rescored_df.select(panel.row_id, panel.target, "p", "p_reloaded")
        predictions_df = write_table(
            output_df, run.output("refit_predictions"), COMPRESSION_OPTIONS
        )
    return predictions_df.withColumn("n_inputs", lit(len(reloaded.layout.columns)))


def many_category_training(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Train on high-cardinality categories, target-encoded using sales from earlier dates.

    The categories come from the ``target_statistics`` parameter of the 'cat' model kind and default
    to family and series. The model and its statistics are saved to ``models/cat``, then reloaded to
    encode the holdout and predict. Returns the training and holdout rows with their encodings and
    the prediction ``p``, which are also written to ``category_predictions/``.
    """
    run = Run(spark, data_dir, settings)
    panel = run.panel
    learners = {"cat": get_category_boosting_params(run)}
    role = (
        when(col(panel.date) <= run.cutoff, "train").otherwise("holdout").alias("role")
    )
    with ExitStack() as stack:
        if exceeds_broadcast_limit(run.history):
            features_df, layout = stack.enter_context(
                coded_training_table(run, learners["cat"])
            )
        else:
            features_df, layout = stack.enter_context(training_table(run)), None
        train_df, holdout_df = split_at_cutoff(features_df, panel.date, run.cutoff)
        fit_and_save(run, train_df, learners, run.cutoff, layout)
        model = Model.load(spark, get_model_path(run, "cat"))
        encode = model.layout.statistics.encode
        encoded_df = (
            train_df.unionByName(encode(holdout_df)) if layout else encode(features_df)
        )
        scored_df = model.predict(encoded_df, "p")
        value_cols = [panel.target, PRIOR, *model.layout.statistics.columns, "p"]
        output_df = scored_df.select(panel.row_id, *panel.row_key, role, *value_cols)
        return write_table(
            output_df, run.output("category_predictions"), COMPRESSION_OPTIONS
        )


def log_scores(
    run: Run, kind: str, scores: Mapping[str, Any], stage: str | None = None
) -> None:
    """Append one record to the experiment log. Keys in ``scores`` can override any field.

    Logging is idempotent for a workflow ``stage``: a rerun adds no duplicate record.
    """
    settings = run.settings
    record = {
        "run_id": time.time_ns(),
        "project": settings.log.project,
        "dataset": run.input(settings.data.train_path),
        "target": run.panel.target,
        "model": kind,
        "model_params": json.dumps(asdict(get_boosting_params(run, kind))),
        "cv_splits": settings.cv.splits,
        "cv_step": settings.cv.step,
        "cv_horizon": settings.cv.horizon,
        "git": settings.log.git,
        "notes": settings.log.notes,
        "stage": stage,
        **scores,
    }
    record_df = create_single_partition_df(run.spark, [record], RECORD_SCHEMA)
    run.log.append(record_df, name=f"{stage}-{kind}" if stage else None)
