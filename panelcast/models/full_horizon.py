"""Multi-week forecasting using only the data available at the forecast origin.

The history is split into four-week periods ending at the origin. Each period is treated as a
forecast made from the previous one, which avoids training/serving skew and future data leakage.
Sales are normalized by the recent scale of their series, so low- and high-volume series can share
weekday, promotion and trend effects.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    lead,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    stddev_pop,
    when,
)

from panelcast.functions.blending import prediction_column
from panelcast.functions.calendar import calendar_fields
from panelcast.models.fitting import InputLayout, Model, predict_members, training_set
from panelcast.models.presets import BoostingParams
from panelcast.operators import covariates
from panelcast.operators.covariates import CovariateTables
from panelcast.operators.features import model_inputs, get_promotion_count
from panelcast.operators.lookups import Lookup, join_by_date
from panelcast.operators.slices import is_long_history, split_by_series
from panelcast.operators.windows import WEEK
from panelcast.panel import Panel
from panelcast.settings import FeatureSpec
from panelcast.sources.scratch import staged, staged_parts
from panelcast.sources.tables import OIL_PRICE_COLUMN
from panelcast.threads import map_concurrently

PERIOD = 4 * WEEK

_FUTURE_PERIOD = 0
_MAX_PRICE_AGE_DAYS = 366

# Columns holding the previous period's sales on the same weekday, most recent first.
_WEEKDAYS = [f"_weekday_{week}" for week in range(PERIOD // WEEK)]


@dataclass(frozen=True)
class AnchoredForecaster:
    """Trains on a history ending at ``origin`` and forecasts from that date."""

    history: DataFrame
    origin: dt.date
    panel: Panel
    spec: FeatureSpec
    sides: CovariateTables

    @property
    def recent(self) -> DataFrame:
        """The rows in the last period of the history."""
        return self.history.filter(
            col(self.panel.date) > self.origin - dt.timedelta(days=PERIOD)
        )

    def fit(self, params_by_name: Mapping[str, BoostingParams]) -> dict[str, Model]:
        """Fit one model per parameter set on all rows with non-null sales and features."""
        with self.training_rows() as train_df:
            layout = InputLayout.learn(train_df, model_inputs(train_df, self.panel))
            with training_set(
                train_df, layout, self.panel.target, self.panel
            ) as training:
                models = map_concurrently(
                    train_df.sparkSession, training.fit, [*params_by_name.values()]
                )
        return dict(zip(params_by_name, models, strict=True))

    @contextmanager
    def training_rows(self) -> Iterator[DataFrame]:
        """Yield the features, dates and scaled sales of complete rows, staged until exit.

        For a long history, the underlying statistics are staged instead. Unlike the ratios derived
        from them, they repeat across rows and compress well.
        """
        panel, n_rows = self.panel, self.history.count()
        df = self._with_store_figures(self._in_periods(self.history).drop(panel.row_id))
        if is_long_history(df.sparkSession, n_rows):
            slices = split_by_series(df, panel.keys, n_rows)
            with staged_parts([*map(self._with_series_figures, slices)]) as stats_df:
                yield self._labelled(stats_df)
        else:
            with staged(self._labelled(self._with_series_figures(df))) as train_df:
                yield train_df

    def predict(self, models: Mapping[str, Model], future_df: DataFrame) -> DataFrame:
        """Return future rows with each model's prediction, for series with a recent ``level``."""
        horizon_df = future_df.drop(self.panel.target).withColumn(
            "_period", lit(_FUTURE_PERIOD)
        )
        combined_df = self._in_periods(self.recent).unionByName(
            horizon_df, allowMissingColumns=True
        )
        stats_df = self._with_series_figures(self._with_store_figures(combined_df))
        predictions_df = predict_members(self._featured(stats_df).fillna(0), models)
        columns = map(prediction_column, models)
        return predictions_df.withColumns(
            {name: col(name) * col("scale") for name in columns}
        )

    def _in_periods(self, df: DataFrame) -> DataFrame:
        age_days = datediff(lit(self.origin), self.panel.date)
        labelled_df = df.dropna(subset=self.panel.target)
        return labelled_df.withColumn(
            "_period", _FUTURE_PERIOD - 1 - floor(age_days / PERIOD)
        )

    def _labelled(self, stats_df: DataFrame) -> DataFrame:
        features_df = self._featured(stats_df)
        target = self.panel.target
        feature_cols = model_inputs(features_df.drop("scale"), self.panel)
        scaled_target = (col(target) / col("scale")).alias(target)
        return features_df.select(
            *feature_cols, self.panel.date, scaled_target
        ).dropna()

    def _with_store_figures(self, df: DataFrame) -> DataFrame:
        """Add each row's day within its period and its store's previous-period statistics."""
        panel = self.panel
        sales = col(self.panel.target)
        days_ahead = datediff(panel.date, lit(self.origin)) - col("_period") * PERIOD
        promotions = get_promotion_count(panel) if self.spec.use_onpromotion else lit(0)
        df = df.withColumns({"days_ahead": days_ahead, panel.promotion: promotions})
        trend = _scale_with_fallback(
            avg(_last_week_sales(sales)), avg(sales), avg(F.abs(sales)) + 1
        )
        store_stats_df = df.groupBy(
            panel.store, (col("_period") + 1).alias("_period")
        ).agg(
            avg(sales).alias("store_level"),
            trend.alias("store_trend"),
        )
        # Join early so the rows are still narrow if the lookup is too large to broadcast.
        return Lookup.of(store_stats_df).attach(
            df, [panel.store, "_period"], panel.keys
        )

    def _with_series_figures(self, df: DataFrame) -> DataFrame:
        """Add previous-period series statistics, dropping rows with no sales data for it."""
        panel = self.panel
        sales = col(self.panel.target)
        day_bit = call_function("shiftleft", lit(1), col("days_ahead").cast("int"))
        prior_period = (
            Window.partitionBy(*panel.keys).orderBy("_period").rangeBetween(-1, -1)
        )
        stats = {
            "level": avg(sales).over(prior_period),
            "scale": avg(F.abs(sales)).over(prior_period) + 1,
            "promotion_level": avg(panel.promotion).over(prior_period),
            "_spread": stddev_pop(sales).over(prior_period),
            "_last_week": avg(_last_week_sales(sales)).over(prior_period),
            "_days": collect_list(when(sales.isNotNull(), col("days_ahead"))).over(
                prior_period
            ),
            "_sales": collect_list(sales).over(prior_period),
            "_n_days": bit_count(bit_or(day_bit).over(prior_period)),
        }
        df = df.withColumns(stats).filter(col("level").isNotNull())
        same_weekday = PERIOD - pmod(-col("days_ahead"), lit(WEEK))
        lags = {
            name: _prior_period_sales(same_weekday - WEEK * week)
            for week, name in enumerate(_WEEKDAYS)
        }
        return df.withColumns(lags).drop("_period", "_days", "_sales", "_n_days")

    def _featured(self, stats_df: DataFrame) -> DataFrame:
        """Build model features from the store and series statistics."""
        panel = self.panel
        level = col("level")
        scale = col("scale")
        weekday_lags = [
            _scale_with_fallback(col(name), level, scale) for name in _WEEKDAYS
        ]
        features_df = stats_df.select(
            *(name for name in stats_df.columns if name == panel.row_id),
            *panel.row_key,
            panel.target,
            panel.promotion,
            *[
                "days_ahead",
                "level",
                "scale",
                "promotion_level",
                "store_level",
                "store_trend",
            ],
            (col("_spread") / scale).alias("spread"),
            _scale_with_fallback(col("_last_week"), level, scale).alias("last_week"),
            *[
                lag.alias(f"weekday_lag_{week}")
                for week, lag in enumerate(weekday_lags, start=1)
            ],
            (sum(weekday_lags) / len(weekday_lags)).alias("weekday_mean"),
        )
        return self._with_date_features(features_df)

    def _with_date_features(self, df: DataFrame) -> DataFrame:
        """Add calendar fields, holiday flags and the forward-filled oil price."""
        date, spec = self.panel.date, self.spec
        if self.sides.oil is not None:
            next_price_date = lead(date).over(Window.orderBy(date))
            valid_until = coalesce(
                date_sub(next_price_date, 1), date_add(date, _MAX_PRICE_AGE_DAYS)
            )
            prices_df = covariates.interpolate_oil_prices(
                self.sides.oil, date
            ).withColumn("_until", valid_until)
            daily_df = prices_df.select(
                explode(sequence(date, "_until")).alias(date), OIL_PRICE_COLUMN
            )
            df = join_by_date(df, daily_df, date)
        flag_offsets = (
            covariates.HOLIDAY_FLAG_OFFSETS
            | covariates.build_holiday_offsets(spec.prepost_holiday)
        )
        df = covariates.add_holiday_flags(df, self.sides.holidays, date, flag_offsets)
        calendar = (
            calendar_fields(date, spec.calendar_extras) if spec.add_calendar else {}
        )
        # With about a year of history, each week and month occurs once, so these would overfit.
        return df.withColumns(calendar).drop("week", "month", "year")


def _last_week_sales(sales: Column) -> Column:
    return when(col("days_ahead") > PERIOD - WEEK, sales)


def _prior_period_sales(day: Column) -> Column:
    """Look up the sales on a day of the previous period, failing if it has duplicate days."""
    duplicate_error = raise_error("the panel repeats a day of a series")
    sales = get("_sales", array_position("_days", day).cast("int") - 1)
    return when(size("_days") > col("_n_days"), duplicate_error).otherwise(sales)


def _scale_with_fallback(value: Column, fallback: Column, scale: Column) -> Column:
    return coalesce(value, fallback) / scale
