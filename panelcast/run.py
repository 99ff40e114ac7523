"""Run context used by every job: input tables, settings and output location."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from panelcast.functions.blending import blend, get_available_members, prediction_column
from panelcast.functions.values import replace_nan_with_null
from panelcast.models.presets import resolve_kind
from panelcast.operators.covariates import CovariateTables
from panelcast.operators.scoring import join_with_actuals
from panelcast.operators.splits import (
    Fold,
    get_forecast_origin,
    get_holdout_cutoff,
    last_day,
    build_rolling_folds,
    union_history_and_future,
)
from panelcast.settings import Settings, SettingsSource, load_settings
from panelcast.sources import files
from panelcast.sources.experiment_log import ExperimentLog
from panelcast.sources.reading import read_table
from panelcast.sources.scratch import ensure_checkpoint_dir

_log = logging.getLogger(__name__)


class Run:
    """Context for a single job run. Tables and dates are resolved lazily, and only once."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: SettingsSource = None
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.settings = _resolve_blend_settings(load_settings(settings))
        self.panel = self.settings.panel
        self._name = f"panelcast-{uuid4().hex}"

    @cached_property
    def output_dir(self) -> str:
        """The configured output directory, or a run-specific directory on shared storage."""
        if self.settings.output_dir:
            return str(self.settings.output_dir)
        default_dir = files.resolve_path(ensure_checkpoint_dir(self.spark), self._name)
        _log.warning("no output_dir is set, so outputs go to %s", default_dir)
        return default_dir

    def with_settings(self, **sections: object) -> Run:
        """Return a new run with the same directories and the given settings sections replaced."""
        settings = replace(self.settings, output_dir=self.output_dir, **sections)
        return Run(self.spark, self.data_dir, settings)

    def input(self, path: str) -> str:
        """Resolve a path against the data directory."""
        return files.resolve_path(self.data_dir, path)

    def output(self, path: str) -> str:
        """Resolve a path against the output directory."""
        return files.resolve_path(self.output_dir, path)

    @property
    def log(self) -> ExperimentLog:
        """The experiment log that records this run's scores."""
        return ExperimentLog(self.spark, self.output(self.settings.log.path))

    def table(self, path: str) -> DataFrame:
        """Read a table from the data directory, replacing NaN with null."""
        return replace_nan_with_null(
            read_table(self.spark, self.input(path), self.panel)
        )

    @cached_property
    def history(self) -> DataFrame:
        """The historical panel with observed target values."""
        return self.table(self.settings.data.train_path)

    @cached_property
    def future(self) -> DataFrame:
        """The rows to forecast."""
        return self.table(self.settings.data.test_path)

    @cached_property
    def oil(self) -> DataFrame:
        """Oil prices by date."""
        return self.table(self.settings.data.oil_path)

    @cached_property
    def holidays(self) -> DataFrame:
        """Holidays and events by date."""
        return self.table(self.settings.data.hol_path)

    @cached_property
    def transactions(self) -> DataFrame:
        """Transaction counts by store and date."""
        return self.table(self.settings.data.trans_path)

    @cached_property
    def feed(self) -> DataFrame:
        """The raw sales feed from the stores."""
        return self.table(self.settings.data.feed_path)

    @cached_property
    def predictions(self) -> DataFrame:
        """Stored predictions by row id, one column per member. Other columns are ignored."""
        stored_df = self.table(self.settings.data.predictions_path)
        return stored_df.select(
            self.panel.row_id,
            *map(prediction_column, get_available_members(stored_df.columns)),
        )

    @property
    def members(self) -> list[str]:
        """The ensemble members that have stored predictions."""
        return get_available_members(self.predictions.columns)

    @cached_property
    def sides(self) -> CovariateTables:
        """The covariate tables enabled in the feature settings; the others need not exist."""
        spec = self.settings.features
        return CovariateTables(
            oil=self.oil if spec.use_oil else None,
            holidays=self.holidays if spec.use_holidays else None,
            transactions=self.transactions if spec.use_transactions else None,
        )

    @cached_property
    def last_date(self) -> dt.date:
        """The latest date in the history."""
        return last_day(self.history, self.panel.date)

    @property
    def cutoff(self) -> dt.date:
        """The history's last training date; later rows are the holdout."""
        return get_holdout_cutoff(self.last_date, self.settings.data.holdout_days)

    @property
    def folds(self) -> list[Fold]:
        """The history's backtest folds."""
        return build_rolling_folds(self.last_date, self.settings.cv)

    @cached_property
    def origin(self) -> dt.date:
        """The forecast origin: the day before the first future row."""
        return get_forecast_origin(self.future, self.panel.date)

    @cached_property
    def stack(self) -> DataFrame:
        """The union of history and future rows."""
        return union_history_and_future(
            self.history, self.future, self.panel, self.origin
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Stored predictions joined with their actuals from the history."""
        return join_with_actuals(self.predictions, self.history, self.panel)

    @property
    def blend(self) -> Column:
        """The configured blend of member predictions."""
        return blend(self.settings.blend.members, self.settings.blend.weights)

    @cached_property
    def blended(self) -> DataFrame:
        """Rows of ``pairs`` with a non-null target and a non-null blended prediction ``p``."""
        return self.pairs.withColumn("p", self.blend).dropna(
            subset=[self.panel.target, "p"]
        )

    def cutoff_of(self, df: DataFrame) -> dt.date:
        """Return the holdout cutoff for any DataFrame with the panel's date column."""
        return get_holdout_cutoff(
            last_day(df, self.panel.date), self.settings.data.holdout_days
        )

    def folds_of(self, df: DataFrame) -> list[Fold]:
        """Return the backtest folds for any DataFrame with the panel's date column."""
        return build_rolling_folds(last_day(df, self.panel.date), self.settings.cv)


def _resolve_blend_settings(settings: Settings) -> Settings:
    if settings.blend.enabled:
        return settings
    single_model_blend = replace(
        settings.blend, members=(resolve_kind(settings.model.kind),), weights=(1.0,)
    )
    return replace(settings, blend=single_model_blend)
