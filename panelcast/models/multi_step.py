"""Multi-step forecasting strategies for horizons where short lags are not yet observed.

The recursive strategy fills those lags with its own forecasts. The direct strategy omits them and
uses only sales that are at least one horizon old.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, weekday, zeroifnull

from panelcast.functions.arrays import array_mean
from panelcast.functions.values import floor_at_zero
from panelcast.models.fitting import Model, fit_model
from panelcast.models.presets import BoostingParams
from panelcast.operators import recursion
from panelcast.operators.covariates import add_holiday_flags
from panelcast.operators.features import (
    add_horizon_safe_features,
    get_promotion_count,
    build_horizon_lags,
)
from panelcast.operators.slices import split_by_series
from panelcast.operators.windows import (
    add_trailing_features,
    lags,
    build_rolling_features,
)
from panelcast.panel import Panel
from panelcast.sources.scratch import staged_parts


def recursive_forecast(
    combined_df: DataFrame, panel: Panel, origin: dt.date, params: BoostingParams
) -> DataFrame:
    """Fit on the historical rows with a one-week lookback, then forecast future rows recursively.

    Returns each future row with its forecast and the three trailing features used to produce it.
    """
    day_features = {
        "dow": weekday(panel.date),
        panel.promotion: get_promotion_count(panel),
    }
    last_week = col(recursion.LAST_WEEK)
    lag_features = {
        "lag_1": zeroifnull(last_week[6]),
        "lag_7": zeroifnull(last_week[0]),
        "rmean_7": zeroifnull(array_mean(last_week)),
    }
    feature_cols = [*lag_features, *day_features, *panel.keys]
    trailing_features = lags(panel.target, [1, 7]) + build_rolling_features(
        panel.target, [7]
    )

    def build_training_rows(series_df: DataFrame) -> DataFrame:
        features_df = add_trailing_features(
            series_df, panel, trailing_features
        ).withColumns(day_features)
        return features_df.select(*feature_cols, panel.date, panel.target).dropna()

    with staged_parts(
        [
            *map(
                build_training_rows,
                split_by_series(combined_df, panel.keys, combined_df.count()),
            )
        ]
    ) as train_df:
        model = fit_model(train_df, feature_cols, panel.target, params, panel)

    def predict(step_df: DataFrame, output_col: str) -> DataFrame:
        return model.predict_encoded(
            step_df.withColumns(day_features | lag_features), output_col
        )

    timelines = recursion.build_timelines(
        combined_df, panel, origin, carry=[panel.row_id, panel.promotion]
    )
    timelines = recursion.forecast_with_model(model.layout.encode(timelines), predict)
    forecasts_df = recursion.explode_future_rows(timelines, panel).withColumns(
        lag_features
    )
    return forecasts_df.select(
        panel.row_id, *panel.row_key, *lag_features, panel.target
    )


@dataclass(frozen=True)
class DirectForecaster:
    """Forecasts any day within ``horizon`` days of the history, independently of other days."""

    history: DataFrame
    holidays: DataFrame | None
    panel: Panel
    horizon: int

    def fit(self, params: BoostingParams) -> Model:
        """Fit on all historical rows with a non-null target, filling missing features with 0."""
        date, target = self.panel.date, self.panel.target

        def build_training_rows(series_df: DataFrame) -> DataFrame:
            labelled_df = series_df.withColumns(self._lags()).dropna(subset=target)
            return self._completed(labelled_df).select(*self._inputs(), date, target)

        slices = split_by_series(self.history, self.panel.keys, self.history.count())
        with staged_parts([*map(build_training_rows, slices)]) as train_df:
            return fit_model(train_df, self._inputs(), target, params, self.panel)

    def forecast(self, model: Model, future_df: DataFrame) -> DataFrame:
        """Return future rows with their features and the prediction, floored at 0, as the target."""
        features_df = add_horizon_safe_features(
            future_df, self.history, self.panel, self.horizon
        )
        predictions_df = model.predict(self._completed(features_df), self.panel.target)
        return predictions_df.withColumn(
            self.panel.target, floor_at_zero(col(self.panel.target))
        )

    def _lags(self) -> dict[str, Column]:
        return build_horizon_lags(self.panel, self.horizon)

    def _inputs(self) -> list[str]:
        return [
            *self.panel.keys,
            "dow",
            self.panel.promotion,
            "is_holiday",
            *self._lags(),
        ]

    def _completed(self, rows: DataFrame) -> DataFrame:
        flagged_df = add_holiday_flags(rows, self.holidays, self.panel.date)
        return flagged_df.withColumn("dow", weekday(self.panel.date)).fillna(
            0, self._inputs()
        )
